import datetime as dt
import math

from tickloom.operators import serving

T0 = dt.datetime(2026, 7, 2, 14, 0)


def _stored(spark, rows):
    return spark.createDataFrame(
        [(seq, T0 + dt.timedelta(minutes=m), sym, float(c)) for seq, sym, m, c in rows],
        "seq long, time timestamp, symbol string, close double",
    ).selectExpr("*", "close as open", "close as high", "close as low", "1.0 as volume")


def test_recent_bars_and_latest_change(spark):
    rows = [(1, "AAA", 0, 10), (2, "AAA", 1, 11), (3, "AAA", 1, 12), (4, "AAA", 2, 9), (5, "BBB", 0, 5)]
    stored = _stored(spark, rows)
    got = [r.seq for r in serving.recent_bars(stored, "AAA", limit=3).collect()]
    assert got == [2, 3, 4]
    assert [r.seq for r in serving.recent_bars(stored, None, limit=2).collect()] == [3, 4]
    assert serving.recent_bars(stored, "ZZZ").count() == 0
    allsym = {(r.symbol, r.recency): r.seq for r in serving.recent_bars_all_symbols(stored, limit=2).collect()}
    assert allsym == {("AAA", 1): 4, ("AAA", 2): 3, ("BBB", 1): 5}
    change = {r.symbol: r for r in serving.latest_close_change(stored).collect()}
    assert change["AAA"].last_close == 9.0 and math.isclose(change["AAA"].change, -3.0)
    assert change["BBB"].change is None


def test_signal_reads(spark):
    t = T0
    # Made-up stored signals, with an exact duplicate (a retried write) and a NaN confidence.
    rows = [
        (t, "AAA", "stock", "trend", "NEUTRAL", 0.2, None, '{"body_ratio": 0.2}'),
        (t, "AAA", "stock", "trend", "NEUTRAL", 0.2, None, '{"body_ratio": 0.2}'),
        (t, "AAA", "stock", "anomaly", "NORMAL", float("nan"), None, '{"anomaly_type": null}'),
        (t + dt.timedelta(minutes=1), "AAA", "stock", "prediction", "UP", 0.5, 10.0,
         '{"window_size": 20, "model": "linear_regression", "predicted_close": "x"}'),
        (t, "BBB", "crypto", "trend", "WEAK_BULLISH", 0.5, None, "not json"),
    ]
    sig = spark.createDataFrame(rows, "time timestamp, symbol string, market string, signal_type string, "
                                      "direction string, confidence double, predicted_price double, details string")
    recent = serving.recent_signals(sig, "AAA", limit=3).collect()
    assert [r.recency for r in recent] == [1, 2, 3]
    assert recent[0].signal_type == "prediction" and recent[1].signal_type == "anomaly"
    latest = {(r.symbol, r.signal_type) for r in serving.latest_signal_per_type(sig).collect()}
    assert latest == {("AAA", "trend"), ("AAA", "anomaly"), ("AAA", "prediction"), ("BBB", "trend")}
    summary = {(r.symbol, r.signal_type): r for r in serving.stored_signal_summary(sig).collect()}
    assert summary[("AAA", "trend")].signals == 1
    assert summary[("AAA", "anomaly")].mean_confidence is None
