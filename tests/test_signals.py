import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickloom.operators import quality, signals
from tickloom.operators.ordered import number_bucket, trailing_window

from .helpers import bar, bars_df


def _wide(df, bucket=None):
    scored = signals.scored_bars(quality.enrich_bars(df))
    return signals.score_bars(signals.with_history(scored, bucket=bucket))


@pytest.mark.parametrize("body,rng,bull,direction,conf", [
    (16, 20, True, "STRONG_BULLISH", 0.8),
    (8, 0, True, "NEUTRAL", 0.0),
    (8, 20, True, "NEUTRAL", 0.4),
    (14, 20, True, "WEAK_BULLISH", 0.7),
    (16, 20, False, "STRONG_BEARISH", 0.8),
    (10, 20, False, "WEAK_BEARISH", 0.5),
])
def test_trend_reads_feature_columns(spark, body, rng, bull, direction, conf):
    # Feature columns are overridden without changing prices, as a caller may do.
    df = signals.scored_bars(quality.candle_features(bars_df(spark, [bar(1)]))).withColumns({
        "body_size": F.lit(float(body)), "price_range": F.lit(float(rng)), "is_bullish": F.lit(bull)})
    row = signals.trend_rows(df).collect()[0]
    assert row.direction == direction
    assert math.isclose(row.confidence, conf)


def _history_bars(history, current, kind):
    rows = []
    for i, value in enumerate(history + [current]):
        if kind == "anomaly":
            vol, rng = float(value[0]), float(value[1])
            rows.append(bar(i, minute=i, o=100.0, h=100.0 + rng, l=100.0, c=100.0 + rng / 2, v=vol))
        else:
            value = float(value)
            rows.append(bar(i, minute=i, o=value, h=value, l=value, c=value))
    return rows


@pytest.mark.parametrize("history,current,direction,kind,conf", [
    ((100, 2), (300, 5), "NORMAL", None, 3.0),
    ((100, 2), (301, 2), "ANOMALY", "volume", 3.01),
    ((100, 2), (100, 5.5), "ANOMALY", "price", 2.75),
    ((100, 2), (400, 6), "ANOMALY", "volume_and_price", 4.0),
    ((100, 0), (100, 5), "NORMAL", None, 1.0),
])
def test_anomaly_cases(spark, history, current, direction, kind, conf):
    wide = _wide(bars_df(spark, _history_bars([history] * 10, current, "anomaly")))
    rows = {r.seq: r for r in signals.anomaly_rows(wide).collect()}
    for i in range(10):
        assert rows[i].direction == "INSUFFICIENT_DATA" and rows[i].candles_seen == i + 1
        assert rows[i].confidence == 0.0 and rows[i].volume_ratio is None
    r = rows[10]
    assert (r.direction, r.anomaly_type) == (direction, kind)
    assert math.isclose(r.confidence, conf, rel_tol=1e-12)


@pytest.mark.parametrize("history,current,predicted,direction,conf", [
    ([100 + i for i in range(10)], 105, 110, "UP", 1.0),
    ([100 + i for i in range(10)], 110, 110, "DOWN", 1.0),
    ([0.1] * 10, 0.1, 0.1, "DOWN", 1.0),
    ([100, 102] * 5, 100, 101.333333, "UP", 0.030303),
])
def test_prediction_cases(spark, history, current, predicted, direction, conf):
    wide = _wide(bars_df(spark, _history_bars(history, current, "prediction")))
    r = [x for x in signals.prediction_rows(wide).collect() if x.seq == 10][0]
    assert math.isclose(r.predicted_price, predicted, rel_tol=1e-6)
    assert r.direction == direction
    assert math.isclose(r.confidence, conf, rel_tol=1e-4)
    assert r.window_size == 10


def test_history_evicts_after_twenty_bars(spark):
    rows = [bar(i, minute=i, v=1000.0 if i else 100000.0) for i in range(23)]
    wide = _wide(bars_df(spark, rows))
    avg = {r.seq: r.average_volume for r in signals.anomaly_rows(wide).collect()}
    assert avg[20] > 1000.0          # the spike in bar 0 is still in bar 20's window
    assert avg[21] == 1000.0         # and gone from bar 21's


def test_symbols_keep_separate_histories(spark):
    rows = []
    for i in range(30):
        rows.append(bar(2 * i, symbol="AAA", minute=i, v=1000.0))
        rows.append(bar(2 * i + 1, symbol="BBB", minute=i, v=50.0 if i < 29 else 500.0))
    out = {r.seq: r for r in signals.anomaly_rows(_wide(bars_df(spark, rows))).collect()}
    assert out[59].anomaly_type == "volume" and math.isclose(out[59].volume_ratio, 10.0)
    assert out[58].direction == "NORMAL"


def _brute_force(seq_sym_val, size):
    out = {}
    by_sym = {}
    for seq, sym, val in sorted(seq_sym_val):
        hist = by_sym.setdefault(sym, [])
        tail = hist[-size:]
        out[seq] = (len(tail), sum(tail) if tail else None, list(reversed(tail)))
        hist.append(val)
    return out


def test_trailing_window_repairs_bucket_edges(spark):
    # Tiny buckets (width 3) force most rows through the edge repair; a skewed
    # symbol ("HOT") spans many buckets, others are sparse.  Made-up values.
    rng = np.random.default_rng(7)
    rows = []
    for seq in range(400):
        sym = "HOT" if rng.random() < 0.6 else f"S{rng.integers(0, 5)}"
        rows.append((seq, sym, float(rng.integers(1, 100))))
    df = spark.createDataFrame(rows, "seq long, symbol string, v double")
    got = trailing_window(df, "symbol", ["seq"], number_bucket("seq", 3), size=5, sums=["v"], lags=["v"]).collect()
    want = _brute_force(rows, 5)
    assert len(got) == len(rows)
    for r in got:
        n, total, lags = want[r.seq]
        assert r.hist_n == n
        assert (r.sum_v is None and total is None) or math.isclose(r.sum_v, total)
        assert [r[f"lag_v_{k}"] for k in range(1, 6)] == lags + [None] * (5 - len(lags))


def test_signal_rows_details_keep_null_anomaly_type(spark):
    rows = [bar(i, minute=i) for i in range(12)]
    out = signals.signal_rows(_wide(bars_df(spark, rows))).collect()
    kinds = {}
    for r in out:
        kinds.setdefault(r.signal_type, []).append(r)
    assert len(kinds["trend"]) == 12 and len(kinds["anomaly"]) == 2 and len(kinds["prediction"]) == 2
    details = json.loads(kinds["anomaly"][0].details)
    assert "anomaly_type" in details and details["anomaly_type"] is None
    pred = json.loads(kinds["prediction"][0].details)
    assert pred["model"] == "linear_regression" and pred["window_size"] == 10
    assert all(r.predicted_price is None for r in kinds["trend"] + kinds["anomaly"])


def test_scored_bars_skip_forming_unparsable_and_non_finite(spark):
    rows = [bar(1), bar(2, closed=False), bar(3, timestamp="  2026-07-02T14:00:00Z"),
            bar(4, timestamp="2026-02-30T14:31:00Z"), bar(5, v=math.nan),
            bar(6, timestamp="2026-07-02T14:00:00.250000+00:00")]
    df = bars_df(spark, rows)
    df = df.withColumn("closed", F.when(F.col("seq") == 6, F.lit(None)).otherwise(F.col("closed")))
    kept = {r.seq for r in signals.scored_bars(quality.enrich_bars(df)).collect()}
    assert kept == {1, 6}


def test_prediction_error_summary_matches_brute_force(spark, small_dir):
    from tickloom.plans import bars

    got = {r.symbol: r for r in bars.prediction_error_summary(spark, small_dir).collect()}
    preds = bars.price_predictions(spark, small_dir).filter("window_size IS NOT NULL").toPandas()
    closes = bars.trend_signals(spark, small_dir).select("seq").join(
        bars.enrich_bars(spark, small_dir).select("seq", "close"), "seq").toPandas()
    merged = preds.merge(closes, on="seq")
    for sym, g in merged.groupby("symbol"):
        r = got[sym]
        assert r.estimates == len(g)
        assert math.isclose(r.mean_abs_error, g.price_delta.abs().mean(), rel_tol=1e-9)
        assert math.isclose(r.mean_abs_relative_error, (g.price_delta.abs() / g.close).mean(), rel_tol=1e-9)
        assert math.isclose(r.up_share, (g.direction == "UP").mean(), rel_tol=1e-9)


def test_trend_classifier_is_pluggable(spark):
    rows = [bar(i, minute=i) for i in range(3)]
    scored = signals.scored_bars(quality.enrich_bars(bars_df(spark, rows)))
    wide = signals.score_bars(signals.with_history(scored),
                              trend=lambda ratio: F.when(ratio > 0.3, F.lit("UP")).otherwise(F.lit("FLAT")))
    assert {r.trend_direction for r in wide.collect()} == {"UP"}


def test_symbol_overview_classes_are_the_newest_signals(spark, small_dir):
    from pyspark.sql import Window

    from tickloom.plans import bars

    newest = Window.partitionBy("symbol").orderBy(F.col("time").desc(), F.col("seq").desc())

    def last(df, name):
        return (df.withColumn("_rn", F.row_number().over(newest)).filter("_rn = 1")
                .select("symbol", F.col("direction").alias(name), *(["predicted_price"] if name == "prediction" else [])))

    want = (last(bars.trend_signals(spark, small_dir), "trend")
            .join(last(bars.anomaly_signals(spark, small_dir), "anomaly"), "symbol")
            .join(last(bars.price_predictions(spark, small_dir), "prediction"), "symbol"))
    got = bars.symbol_overview(spark, small_dir).select(*want.columns).dropna(subset=["trend"])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
