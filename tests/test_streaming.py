import datetime as dt
import tempfile

from pyspark.sql import functions as F

from tickloom.operators import quality, signals
from tickloom.operators.ordered import number_bucket
from tickloom.streaming import jobs as streams

from .helpers import MARKET_BAR_SCHEMA


def _bars(spark, n=90):
    # Two made-up symbols; bars arrive out of time order now and then.
    rows = []
    for seq in range(n):
        sym = "AAA" if seq % 3 else "BBB"
        minute = seq - 5 if seq % 17 == 0 else seq
        ts = (dt.datetime(2026, 7, 2, 14, 0) + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ")
        price = 100.0 + (seq * 7 % 11)
        vol = 1000.0 * (5 if seq % 23 == 0 else 1)
        rows.append((seq, "raw.stocks", dt.datetime(2026, 7, 2, 15, 0), sym, "stock", ts, price, price + 1,
                     price - 1, price + 0.5, price + 0.5, vol, 3, 1.0, True, "1Min"))
    return spark.createDataFrame(rows, MARKET_BAR_SCHEMA)


def _batch_arrival_signals(df):
    scored = signals.scored_bars(quality.enrich_bars(df))
    wide = signals.score_bars(signals.with_history(scored, order=("seq",), bucket=number_bucket("seq", 10)))
    return signals.signal_rows(wide)


def _key(rows):
    return {(r.seq, r.signal_type): (r.direction, round(r.confidence, 9), r.details) for r in rows}


def test_stream_equals_batch_across_splits_and_restarts(spark):
    df = _bars(spark)
    want = _key(_batch_arrival_signals(df).collect())
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = f"{base}/feed"
    result = None
    for lo, hi in [(0, 7), (7, 40), (40, 90)]:   # a restart after each part, the first inside warm-up
        df.filter((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode("append").parquet(feed)
        result = streams.stream_signals(spark, base, bars_path=feed, out=f"{base}/job")
    got = _key(result.collect())
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:2] == want[k][:2], k


def test_signal_stream_splits_with_max_files(spark):
    df = _bars(spark, 60)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for lo in range(0, 60, 15):
        df.filter((F.col("seq") >= lo) & (F.col("seq") < lo + 15)).coalesce(1) \
            .write.mode("append").parquet(f"{base}/feed")
    got = streams.stream_signals(spark, base, bars_path=f"{base}/feed", out=f"{base}/job", max_files_per_trigger=1)
    want = _key(_batch_arrival_signals(df).collect())
    assert {k: v[:2] for k, v in _key(got.collect()).items()} == {k: v[:2] for k, v in want.items()}


def test_keyed_state_and_history_table_agree(spark):
    df = _bars(spark, 70)
    want = _key(_batch_arrival_signals(df).collect())
    for state in ["keyed", "table"]:
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        for lo, hi in [(0, 5), (5, 33), (33, 70)]:
            df.filter((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1) \
                .write.mode("append").parquet(f"{base}/feed")
            result = streams.stream_signals(spark, base, bars_path=f"{base}/feed", out=f"{base}/job",
                                            state=state)
        got = _key(result.collect())
        assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}, state


def test_later_bars_never_change_earlier_arrival_signals(spark):
    df = _bars(spark, 80)
    full = _key(_batch_arrival_signals(df).collect())
    prefix = _key(_batch_arrival_signals(df.filter(F.col("seq") < 50)).collect())
    assert prefix and all(full[k][:2] == v[:2] for k, v in prefix.items())


def test_repartitioning_changes_nothing(spark):
    df = _bars(spark, 80)
    once = _key(_batch_arrival_signals(df).collect())
    again = _key(_batch_arrival_signals(df.repartition(7, "seq")).collect())
    assert once == again
