"""Jobs over whole tables against rows worked out by hand.  All bars, records and signals are made up."""

import datetime as dt
import json

import pytest

from tests.helpers import bar, bars_df
from tickloom.plans import bars, stored
from tickloom.streaming import jobs

RECORD = {"symbol": "AAA", "market": "stock", "timestamp": "2026-07-02T14:00:00Z", "open": 1.0, "high": 2.0, "low": 0.5,
          "close": 1.5, "price": 1.5, "volume": 10.0, "trades": 5, "vwap": 1.2, "closed": True, "interval": "1Min"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Twelve steady bars of AAA, 22 of BBB with rising volume; four records; one signal."""
    path = str(tmp_path_factory.mktemp("tables"))
    steady = [bar(i, "AAA", minute=i) for i in range(12)]
    rising = [bar(100 + i, "BBB", minute=i, v=1000.0 + i) for i in range(22)]
    bars_df(spark, steady + rising).write.parquet(f"{path}/market_bars.parquet")

    spark.createDataFrame([("core", "bbb"), ("core", " AAA"), ("other", "AAA")], "list_name string, symbol string").write.parquet(f"{path}/watchlist.parquet")

    at = dt.datetime(2026, 7, 2, 14, 0)
    values = [json.dumps(RECORD), json.dumps(RECORD | {"volume": -1.0}), json.dumps(RECORD | {"market": "crypto"}), "no json"]
    records = [(b"AAA", v.encode(), "raw.stocks", 0, i, at, 0) for i, v in enumerate(values)]
    spark.createDataFrame(records, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int").write.parquet(
        f"{path}/feed_envelopes.parquet")

    details = '{"body_ratio": 0.5, "anomaly_type": 7, "volume_ratio": "2", "window_size": 20}'
    spark.createDataFrame([(at, "AAA", "stock", "trend", "NEUTRAL", 0.5, None, details)],
                          "time timestamp, symbol string, market string, signal_type string, direction string, confidence double, predicted_price double, details string"
                          ).write.parquet(f"{path}/signal_log.parquet")
    return path


def test_signal_class_counts(spark, folder):
    """A symbol's first ten bars are warm-up; an estimate equal to the close counts as DOWN."""
    got = {(r.signal_type, r.direction, r.anomaly_type): r.signals for r in bars.signal_class_counts(spark, folder).collect()}
    assert got == {("trend", "NEUTRAL", None): 34, ("anomaly", "INSUFFICIENT_DATA", None): 20, ("anomaly", "NORMAL", None): 14,
                   ("prediction", "INSUFFICIENT_DATA", None): 20, ("prediction", "DOWN", None): 14}


def test_watchlist_signals(spark, folder):
    """Entries are upper-cased but not trimmed, so the core list names BBB alone; its first ten bars have a trend only."""
    got = bars.watchlist_signals(spark, folder).collect()
    scored = {(100 + i, t) for i in range(10, 22) for t in ("anomaly", "prediction")}
    assert sorted((r.seq, r.signal_type) for r in got) == sorted(scored | {(100 + i, "trend") for i in range(22)})
    assert {round(r.predicted_price, 9) for r in got if r.signal_type == "prediction"} == {108.0}


def test_score_bar_signals(spark, folder):
    """The written table holds three signals for each bar, but only a trend for a symbol's first ten."""
    got = {(r.seq, r.signal_type): r for r in jobs.score_bar_signals(spark, folder).collect()}
    assert len(got) == 34 + 2 * (2 + 12)
    assert not any((i, t) in got for i in range(10) for t in ("anomaly", "prediction"))
    last = got[11, "prediction"]
    assert (last.time, last.symbol, last.market, last.direction, last.predicted_price) == (dt.datetime(2026, 7, 2, 14, 11), "AAA", "stock", "DOWN", 108.0)


def test_history_state_snapshot(spark, folder):
    got = {r.symbol: r for r in bars.history_state_snapshot(spark, folder).collect()}
    assert (got["AAA"].bars_seen, got["BBB"].bars_seen) == (12, 22)
    assert got["AAA"].closes == [108.0] * 12 and got["BBB"].ranges == [20.0] * 20
    assert got["BBB"].volumes == [1002.0 + i for i in range(20)]


def test_symbol_overview(spark, folder):
    got = {r.symbol: r for r in bars.symbol_overview(spark, folder).collect()}
    assert {s: (r.bars, r.last_close, r.change, r.trend, r.anomaly, r.prediction, r.predicted_price) for s, r in got.items()} == {
        "AAA": (12, 108.0, 0.0, "NEUTRAL", "NORMAL", "DOWN", 108.0), "BBB": (22, 108.0, 0.0, "NEUTRAL", "NORMAL", "DOWN", 108.0)}


def test_publish_raw(spark, folder):
    got = {r.seq: r for r in bars.publish_raw(spark, folder).collect()}
    assert len(got) == 34 and {r.topic for r in got.values()} == {"raw.stocks"} and bytes(got[3].key) == b"AAA"
    value = json.loads(bytes(got[103].value))
    assert (value["symbol"], value["timestamp"], value["volume"], value["closed"]) == ("BBB", "2026-07-02T14:03:00Z", 1003.0, True)


def test_signal_details_flat(spark, folder):
    """Values of another JSON type than the column's are null."""
    (row,) = stored.signal_details_flat(spark, folder).collect()
    assert (row.body_ratio, row.anomaly_type, row.volume_ratio, row.window_size) == (0.5, None, None, 20)
