"""Property checks against brute force."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickloom.functions import signals as S
from tickloom.operators.ordered import number_bucket, trailing_window


@settings(max_examples=8, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(1, 50)), min_size=1, max_size=120),
    width=st.integers(1, 40),
    size=st.integers(1, 6),
)
def test_trailing_window_matches_brute_force(spark, rows, width, size):
    data = [(seq, sym, float(v)) for seq, (sym, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, symbol string, v double")
    got = trailing_window(df, "symbol", ["seq"], number_bucket("seq", width), size=size, sums=["v"], lags=["v"])
    seen: dict[str, list[float]] = {}
    want = {}
    for seq, sym, v in data:
        tail = seen.setdefault(sym, [])[-size:]
        want[seq] = (len(tail), sum(tail) if tail else None, list(reversed(tail)) + [None] * (size - len(tail)))
        seen[sym].append(v)
    out = got.collect()
    assert len(out) == len(data)
    for r in out:
        n, total, lags = want[r.seq]
        assert r.hist_n == n
        assert (total is None and r.sum_v is None) or math.isclose(r.sum_v, total)
        assert [r[f"lag_v_{k}"] for k in range(1, size + 1)] == lags


@settings(max_examples=10, deadline=None)
@given(closes=st.lists(st.floats(0.01, 1e5), min_size=10, max_size=20))
def test_regression_matches_polyfit(spark, closes):
    w = len(closes)
    lags = list(reversed(closes)) + [None] * (20 - w)
    cols = ", ".join(f"CAST({'NULL' if x is None else repr(x)} AS DOUBLE) AS l{k}" for k, x in enumerate(lags, 1))
    df = spark.sql(f"SELECT {w} AS w, {cols}")
    first, names = S.regression_inputs(F.col("w"), [F.col(f"l{k}") for k in range(1, 21)])
    df = df.withColumns(first).withColumns(S.centred([F.col(f"l{k}") for k in range(1, 21)], F.col("reg_y0")))
    df = df.withColumns(S.regression_sums(F.col("w"), [F.col(n) for n in names]))
    pred, r2 = S.regression(F.col("w"), F.col("reg_y0"), F.col("reg_sz"), F.col("reg_szz"), F.col("reg_sxz"))
    row = df.select(pred.alias("p"), r2.alias("r2")).collect()[0]
    x = np.arange(w)
    if np.ptp(closes) == 0:
        assert row.p == closes[0] and row.r2 == 1.0
        return
    slope, icept = np.polyfit(x, closes, 1)
    assert math.isclose(row.p, icept + slope * w, rel_tol=1e-7, abs_tol=1e-7 * max(closes))
    fitted = icept + slope * x
    ss_res = float(((np.array(closes) - fitted) ** 2).sum())
    ss_tot = float(((np.array(closes) - np.mean(closes)) ** 2).sum())
    if ss_tot > 1e-6 * max(closes) ** 2:
        assert math.isclose(row.r2, 1 - ss_res / ss_tot, abs_tol=1e-6)


@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 3), st.integers(1, 50)),
                  min_size=1, max_size=150),
    max_rows=st.integers(2, 8),
)
def test_heavy_buckets_are_cut_without_changing_results(spark, rows, max_rows):
    from tickloom.operators.ordered import split_heavy_buckets

    # Many rows share a bucket and even a time (copies), so cuts must fall between them.
    data = [(seq, sym, t, float(v)) for seq, (sym, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, symbol string, t long, v double")
    got = trailing_window(df, "symbol", ["t", "seq"], F.lit(0), size=4, sums=["v"], lags=["v"],
                          max_bucket_rows=max_rows, split_samples=3)
    seen: dict[str, list[float]] = {}
    want = {}
    for seq, sym, _, v in sorted(data, key=lambda r: (r[1], r[2], r[0])):
        tail = seen.setdefault(sym, [])[-4:]
        want[seq] = (len(tail), list(reversed(tail)) + [None] * (4 - len(tail)))
        seen[sym].append(v)
    cut = split_heavy_buckets(df, "symbol", ["t", "seq"], F.lit(0), max_rows, 3).collect()
    if max_rows <= 3 and any(len([r for r in data if r[1] == s]) > 3 for s in ("A", "B")):
        # Every row is sampled at this size, so a heavy symbol is always cut.
        assert len({r._bucket for r in cut}) > 1
    out = got.collect()
    assert len(out) == len(data)
    for r in out:
        n, lags = want[r.seq]
        assert r.hist_n == n
        assert [r[f"lag_v_{k}"] for k in range(1, 5)] == lags


@settings(max_examples=6, deadline=None)
@given(
    rows=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 40)), min_size=1, max_size=100),
    width=st.integers(1, 15),
)
def test_running_max_before_matches_brute_force(spark, rows, width):
    from tickloom.operators.ordered import running_max_before

    data = [(seq, sym, t) for seq, (sym, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, symbol string, t long")
    got = {r.seq: r.m for r in running_max_before(df, "symbol", "seq", "t", number_bucket("seq", width), "m").collect()}
    best: dict[str, int] = {}
    for seq, sym, t in data:
        assert got[seq] == best.get(sym), seq
        best[sym] = max(best.get(sym, t), t)
