"""Reports on price moves against plain Python over whole tables."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.helpers import bar, bars_df
from tickloom.operators import moves, quality, signals
from tickloom.plans import bars as bar_plans
from tickloom.plans import moves as plans

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def scored(spark, folder):
    """All scored bars, ascending by time and seq."""
    found = signals.scored_bars(quality.enrich_bars(spark.read.parquet(f"{folder}/market_bars.parquet"))).collect()
    return sorted(found, key=lambda r: (r.time, r.seq))


@pytest.fixture(scope="module")
def anomalous(spark, folder):
    return {r.seq: r for r in bar_plans.anomalous_bars(spark, folder).collect()}


def test_daily_movers(spark, folder, scored):
    last = defaultdict(dict)
    for r in scored:
        last[r.symbol][r.time.date()] = r
    sides = defaultdict(list)
    for symbol, days in last.items():
        rows = list(days.values())
        for before, r in zip(rows, rows[1:]):
            if before.close > 0 and r.close != before.close:
                up = r.close > before.close
                ratio = r.close / before.close
                sides[r.time.date(), r.market, "gainer" if up else "loser"].append((-ratio if up else ratio, (symbol or "").encode(), symbol, r.close, before.close, ratio))
    want = {(*key, k + 1, *row[2:]) for key, rows in sides.items() for k, row in enumerate(sorted(rows, key=lambda x: x[:2])[:3])}
    found = [tuple(r) for r in plans.daily_movers(spark, folder, top=3).collect()]
    assert found and len(found) == len(want) and set(found) == want


def test_watchlist_performance(spark, folder, scored):
    by_symbol = defaultdict(list)
    for r in scored:
        by_symbol[r.symbol].append(r)
    found = plans.watchlist_performance(spark, folder).collect()
    entries = spark.read.parquet(f"{folder}/watchlist.parquet").collect()
    assert len(found) == len(entries)
    started = 0
    want = []
    for e in entries:
        symbol = e.symbol.upper()
        own = by_symbol.get(symbol, [])
        first = sum(r.time <= e.added_at for r in own) - 1
        row = [None] * 7
        if own:
            row[2:4] = own[-1].time, own[-1].close
        if first >= 0:
            started += 1
            closes = [r.close for r in own[first:]]
            row[:2], row[4:] = (own[first].time, closes[0]), (closes[-1] / closes[0] - 1 if closes[0] > 0 else None, max(closes), min(closes))
        want.append((e.entry_id, e.list_name, symbol, e.added_at, *row))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_watched_between_bars_of_one_day(spark):
    rows = [bar(k, minute=10 * k, c=c, h=200.0, l=1.0) for k, c in enumerate([100.0, 105.0, 90.0, 120.0])]
    rows.append(bar(9, minute=3 * 1440, c=95.0))
    at = lambda minute: dt.datetime(2026, 7, 2, 14, 0) + dt.timedelta(minutes=minute)
    listed = [(1, "x", "aaa", at(10)), (2, "x", "AAA", at(25)), (3, "x", "AAA", at(-1)), (4, "x", "AAA", at(2000)), (5, "x", "AAA ", at(0)), (6, "x", "AAA", at(10)), (7, "x", "AAA", None)]
    found = moves.since_watched(signals.scored_bars(quality.enrich_bars(bars_df(spark, rows))), spark.createDataFrame(listed, "entry_id long, list_name string, symbol string, added_at timestamp"))
    got = {r.entry_id: (r.start_close, r.latest_close, r.highest_close, r.lowest_close) for r in found.collect()}
    assert got == {1: (105, 95, 120, 90), 2: (90, 95, 120, 90), 3: (None, 95, None, None), 4: (120, 95, 120, 95), 5: (None,) * 4, 6: (105, 95, 120, 90), 7: (None,) * 4}


@pytest.mark.parametrize("quiet", [60, 3600, 40 * 3600])
def test_anomaly_incidents(spark, folder, scored, anomalous, quiet):
    want, last = [], {}
    for r in scored:
        if r.seq in anomalous:
            case = last.get(r.symbol)
            if case is None or r.time - case["ended"] > dt.timedelta(seconds=quiet):
                case = last[r.symbol] = {"symbol": r.symbol, "started": r.time, "bars": set(), "peak": -math.inf}
                want.append(case)
            case["ended"], case["peak"] = r.time, max(case["peak"], anomalous[r.seq].confidence)
            case["bars"].add((r.interval, r.time))
    found = sorted(map(tuple, plans.anomaly_incidents(spark, folder, quiet).collect()), key=repr)
    assert found == sorted(((c["symbol"], c["started"], c["ended"], len(c["bars"]), c["peak"]) for c in want), key=repr)


@pytest.mark.parametrize("horizon", [600, 86_400, 10 * 86_400])
def test_pump_and_dump(spark, folder, scored, anomalous, horizon):
    by_series = defaultdict(dict)
    for r in scored:
        by_series[r.symbol, r.interval][r.time] = r
    want = {}
    for found in by_series.values():
        rows = list(found.values())
        for k, r in enumerate(rows):
            if r.close > r.open and r.seq in anomalous and anomalous[r.seq].anomaly_type != "price":
                end = next((j for j in range(k + 1, len(rows)) if rows[j].close <= r.open), None)
                if end and (rows[end].time - r.time).total_seconds() <= horizon:
                    want[r.seq] = (r.symbol, r.interval, r.time, anomalous[r.seq].volume_ratio, r.open, max(x.high for x in rows[k : end + 1]), rows[end].seq, rows[end].time, rows[end].close)
    found = plans.pump_and_dump(spark, folder, horizon).collect()
    assert len(found) == len(want) and {r.seq: tuple(r)[1:] for r in found} == want


def test_first_fall_of_any_length():
    random = np.random.default_rng(3)
    for n in [*range(1, 20), 100]:
        close, high = random.integers(0, 9, n), random.integers(0, 99, n)
        start, level = np.arange(n), random.integers(-1, 9, n)
        at, peak = moves.first_fall(close, high, start, level)
        for k in range(n):
            end = next((j for j in range(k + 1, n) if close[j] <= level[k]), n)
            assert at[k] == end and peak[k] == max(high[k : end + 1])


def test_slices_stay_whole_and_come_together():
    places = [*range(1, 4), *range(1, 8), 1, 1, *range(1, 6)]
    rows = pd.DataFrame({"place": places, "k": range(len(places))})
    for size in (1, 2, 5, 100):
        pieces = [p for p in moves.whole_slices(rows[k : k + size] for k in range(0, len(rows), size)) if len(p)]
        assert [k for p in pieces for k in p["k"]] == [*range(len(places))]
        assert all(p["place"][0] == 1 for p in pieces)
    assert len(pieces) == 2  # not one for every slice


def test_a_fall_in_another_series_is_no_dump(spark):
    judged = [("AAA", 0, 100.0, 108.0, "volume"), ("AAA", 1, 108.0, 107.0, None), ("BBB", 0, 9.0, 10.0, "volume"), ("BBB", 1, 10.0, 8.0, None), ("CCC", 2, 5.0, 4.0, None)]
    rows = [(k, s, None, dt.datetime(2026, 7, 2, 14, m), o, max(o, c), c, 4.0, kind) for k, (s, m, o, c, kind) in enumerate(judged)]
    bars = spark.createDataFrame(rows, "seq long, symbol string, interval string, time timestamp, open double, high double, close double, volume_ratio double, anomaly_type string")
    assert [(r.seq, r.dump_seq, r.peak_price) for r in moves.pump_and_dump(bars.coalesce(1)).collect()] == [(2, 3, 10.0)]


def test_no_bars_give_no_moves(spark):
    none = signals.scored_bars(quality.enrich_bars(bars_df(spark, [])))
    judged = signals.score_bars(signals.with_history(none))
    assert moves.daily_movers(none).isEmpty() and moves.pump_and_dump(judged).isEmpty()
    assert moves.incidents(judged.withColumnRenamed("anomaly_confidence", "confidence")).isEmpty()
