"""Stored tables that change, and the platform as one running job."""

from pyspark.sql import functions as F

from tests.helpers import bar, bars_df
from tickloom.plans import bars as bar_plans
from tickloom.plans import feeds as feed_plans
from tickloom.schemas import CLEAN_RECORD_SCHEMA
from tickloom.session import run_dir
from tickloom.sinks.topics import TopicTarget, broker_record
from tickloom.sinks.upserts import replace_partitions, upsert_writer
from tickloom.streaming import jobs, platform
from tickloom.streaming.sources import TopicSource

KEY, RANK = ["k", "day"], ["final", "seq"]
ROWS = "k string, day int, final boolean, seq long"


def test_the_best_row_stays_whatever_the_order_and_retries(spark):
    batches = [[("a", 1, False, 1), ("b", 1, True, 2), (None, 2, False, 3)], [("a", 1, True, 4), ("b", 1, False, 5), ("c", 2, False, 6)], [("a", 1, False, 7), ("c", 2, False, 8), (None, 2, False, 9)]]
    want = {("a", 4), ("b", 2), ("c", 8), (None, 9)}
    for order in ([0, 1, 2], [2, 1, 0], [0, 0, 1, 1, 2, 2]):
        base = run_dir(spark, "upsert")
        write = upsert_writer(f"{base}/table", f"{base}/aside", KEY, RANK, "day")
        for number, k in enumerate(order):
            write(spark.createDataFrame(batches[k], ROWS), number)
            write(spark.createDataFrame(batches[k], ROWS), number)  # a retry
        assert {(r.k, r.seq) for r in spark.read.parquet(f"{base}/table").collect()} == want


def test_an_interrupted_replacement_is_completed(spark):
    base = run_dir(spark, "replace")
    path, aside = f"{base}/table", f"{base}/aside"
    rows = lambda *r: spark.createDataFrame([*r], "x int, day int")
    rows((1, 1), (2, 2), (3, 3)).write.partitionBy("day").parquet(path)
    untouched = {f for f in spark.read.parquet(path).inputFiles() if "day=3" in f}
    replace_partitions(lambda: rows((10, 1), (20, 2)), path, "day", aside, 7)
    rows((99, 1)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)  # as if half done
    replace_partitions(lambda: rows((0, 1)), path, "day", aside, 7)  # worked out from the half-replaced table: not used
    assert {(r.x, r.day) for r in spark.read.parquet(path).collect()} == {(10, 1), (20, 2), (3, 3)}
    assert untouched <= {*spark.read.parquet(path).inputFiles()}


def test_compact_table_does_not_depend_on_the_split(spark, small_dir):
    whole = platform.compact_bar_table(spark, small_dir)
    base = run_dir(spark, "split")
    table = spark.read.parquet(f"{small_dir}/market_bars.parquet")
    for part in range(3):  # stopped and resumed after each part, late messages first
        table.filter(F.col("seq") % 3 == 2 - part).write.mode("append").parquet(f"{base}/feed")
        split = platform.compact_bar_table(spark, small_dir, bars_path=f"{base}/feed", out=f"{base}/job", max_files_per_trigger=2)
    assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0 < whole.count()


def test_backfill_adds_missing_and_finishes_half_formed_bars(spark, data_root):
    folder, base = f"{data_root}/odd", run_dir(spark, "backfill-test")
    before = {(r.symbol, r.interval, r.time): r for r in platform.compact_bar_table(spark, folder, out=base).collect()}
    final = {(r.symbol, r.interval, r.time) for r in spark.read.parquet(f"{base}/table").filter("final").collect()}
    merged = feed_plans.merged_bars(spark, folder).withColumn("seq", F.monotonically_increasing_id())
    shaped = bar_plans.serving.bar_table_rows(bar_plans.quality.enrich_bars(merged), keep=("closed", "received_at", "source", "frame_id", "item_pos")).collect()
    best = {}
    for r in sorted((r for r in shaped if r.closed and r.time), key=lambda r: (r.received_at, r.source, r.frame_id, r.item_pos)):
        best[r.symbol, r.interval, r.time] = r
    columns = platform.BAR_TABLE_COLUMNS
    want = {k: (*(r[c] for c in columns), "stored") for k, r in before.items()}
    new = {k: (*(r[c] for c in columns), "backfill") for k, r in best.items() if k not in final}
    assert new and new.keys() - before.keys()
    for _ in range(2):  # the second run changes nothing
        found = platform.backfill_bar_table(spark, folder, f"{base}/table").collect()
        assert len(found) == len({**want, **new})
        assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, {**want, **new}.values()))


def test_a_finished_candle_replaces_one_still_forming(spark):
    base = run_dir(spark, "finish")
    rows = [bar(1, minute=0, c=101.0, closed=False), bar(2, minute=1, c=102.0), bar(3, minute=2, c=103.0, closed=None)]
    bars_df(spark, rows).write.parquet(f"{base}/data/market_bars.parquet")
    platform.compact_bar_table(spark, f"{base}/data", out=base)
    again = bars_df(spark, [bar(None, minute=m, c=105.0 + at) for m in range(4) for at in range(2)]).withColumn("at", F.col("close"))
    added = lambda: platform.complete_bars(f"{base}/table", platform.compact_rows(bar_plans.quality.enrich_bars(again), keep=("at",)), ["at"], run_dir(spark, "aside")).count()
    assert added() == 3
    assert sorted((r.time.minute, r.close, r.seq) for r in spark.read.parquet(f"{base}/table").collect()) == [(0, 106, None), (1, 102, 2), (2, 106, None), (3, 106, None)]
    assert added() == 0


def test_corrections_leave_nothing_to_correct(spark, small_dir):
    base = run_dir(spark, "corrections")
    rows = [bar(k, minute=k if k != 15 else -30, c=100.0 + k % 7, v=1000.0 * (1 + 8 * (k == 17))) for k in range(40)]
    bars_df(spark, rows + [bar(100 + k, "BBB", minute=k, c=100.0 + k % 5) for k in range(30)]).write.parquet(f"{base}/data/market_bars.parquet")
    platform.store_by_day(jobs.stream_signals(spark, f"{base}/data"), f"{base}/table")
    first = platform.signal_corrections(spark, f"{base}/data", f"{base}/table").collect()
    assert first and {r.symbol for r in first} == {"AAA"}
    assert (15, "anomaly", "NORMAL", None) in {(r.seq, r.signal_type, r.stored_direction, r.right_direction) for r in first}
    right = bar_plans.all_signals(spark, f"{base}/data")
    table = spark.read.parquet(f"{base}/table").select(*right.columns)
    assert right.exceptAll(table).count() == table.exceptAll(right).count() == 0
    assert platform.signal_corrections(spark, f"{base}/data", f"{base}/table").count() == 0


def test_changed_bars_by_digests(spark):
    signals = lambda *r: spark.createDataFrame([*r], "seq long, signal_type string, confidence double, predicted_price double, details string")
    same = [(1, "trend", 1.0, None, "{}"), (1, "anomaly", float("nan"), None, "{}"), (2, "trend", 0.0, None, None)]
    stored = signals(*same, (3, "anomaly", 1.0, None, "a"), (4, "trend", 1.0, None, "a"), (5, "trend", 1.0, None, "a"), *[(7, "trend", 1.0, None, "a")] * 4)
    right = signals(*same, (3, "anomaly", None, 1.0, "a"), (4, "trend", 1.0, None, "b"), (6, "trend", 1.0, None, "a"), *[(7, "trend", 1.0, None, "a")] * 4)
    assert {r.seq for r in platform.changed_bars(stored, right).collect()} == {3, 4, 5, 6, 7}


def test_the_running_platform_takes_late_records_and_resumes(spark, small_dir):
    base = run_dir(spark, "platform")
    envelopes = spark.read.parquet(f"{small_dir}/feed_envelopes.parquet")
    first, second = _cuts(envelopes)
    seen = {"bars": [], "signals": []}

    def remember(kind, write):
        return lambda rows, batch_id: (seen[kind].append(batch_id), write(rows, batch_id))[1]

    def start():
        return platform.start(spark, TopicSource(path=f"{base}/feed"), f"{base}/out", clean=TopicTarget(path=f"{base}/chosen"),
                              write_bars=remember("bars", jobs.bar_table_writer(f"{base}/bars", tuple(jobs.SOURCE_ID))),
                              write_signals=remember("signals", platform.batch_files(f"{base}/signals")), every="1 second")

    def arrive(condition):
        envelopes.filter(condition).coalesce(1).write.mode("append").parquet(f"{base}/feed")

    arrive(F.col("timestamp") <= first)
    running = start()
    platform.catch_up(running)
    arrive((F.col("timestamp") > first) & (F.col("timestamp") <= second))
    platform.catch_up(running)
    platform.stop(running)
    arrive(F.col("timestamp") > second)
    running = start()
    platform.catch_up(running)
    assert all(q.isActive for q in running)
    platform.stop(running)
    found = platform.chart_view(spark.read.parquet(f"{base}/bars"), spark.read.parquet(f"{base}/signals"))

    stored = {tuple(r[c] for c in jobs.SOURCE_ID): r for r in jobs.ingest_clean_bars(spark, small_dir).collect()}
    topics = run_dir(spark, "topics")
    jobs.sink_clean_topics(spark, small_dir, topics_path=topics)
    scored = {(*(r[c] for c in jobs.SOURCE_ID), r.signal_type): r for r in jobs.clean_topic_signal_job(spark, TopicSource(path=topics)).collect()}
    rows = {tuple(r[c] for c in jobs.SOURCE_ID): r for r in found.collect()}
    assert rows.keys() == stored.keys() and scored and len(seen["bars"]) >= 3 and len(seen["signals"]) >= 3
    for key, row in rows.items():
        assert (row.time, row.symbol, row.market) == (stored[key].time, stored[key].symbol, stored[key].market)
        for kind in ("trend", "anomaly", "prediction"):
            assert row[kind] == (scored[*key, kind].direction if (*key, kind) in scored else None)


def _cuts(envelopes):
    times = sorted(r.timestamp for r in envelopes.select("timestamp").collect())
    return times[len(times) * 2 // 5], times[len(times) * 7 // 10]


def test_a_broker_carries_identities_in_headers(spark):
    record = spark.createDataFrame([("raw.stocks", 2, 5, "A", '{"symbol":"A"}', "clean.stocks")], CLEAN_RECORD_SCHEMA)
    sent = broker_record(record).selectExpr("*", "7 AS partition", "8L AS offset")
    found = jobs.decode_clean_records(sent).union(jobs.decode_clean_records(sent.withColumn("headers", F.lit(None).cast(sent.schema["headers"].dataType)))).collect()
    assert [(r.source_topic, r.source_partition, r.source_offset, r.symbol) for r in found] == [("raw.stocks", 2, 5, "A"), ("clean.stocks", 7, 8, "A")]


def test_jobs_that_publish_nothing_return_empty_tables(spark):
    folder = run_dir(spark, "nothing")
    bars_df(spark, []).write.parquet(f"{folder}/market_bars.parquet")
    for name in ("stock_frames", "crypto_frames"):
        spark.createDataFrame([(1, None, "ping")], "frame_id long, received_at timestamp, payload string").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(b"k", b"{", "raw.stocks", 0, 1, None, 0)], "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int").write.parquet(f"{folder}/feed_envelopes.parquet")
    assert bar_plans.publish_raw(spark, folder).count() == 0
    assert feed_plans.publish_vendor_bars(spark, folder).count() == jobs.stream_publish_vendor_bars(spark, folder).count() == 0
    topics = run_dir(spark, "topics")
    jobs.sink_clean_topics(spark, folder, topics_path=topics)
    empty = TopicSource(path=topics, schema=CLEAN_RECORD_SCHEMA)
    assert jobs.scan_clean_stream(spark, empty).count() == jobs.clean_topic_signal_job(spark, empty).count() == 0


def test_stored_bars_in_a_database_equal_the_bar_table(spark, small_dir):
    found = jobs.jdbc_sink_retries(spark, small_dir)
    want = {r.seq: (r.symbol, r.close, r.time) for r in bar_plans.bar_table_rows(spark, small_dir).collect()}
    rows = {r["seq"]: (r["symbol"], r["close"], r["time"]) for r in found.collect()}
    assert rows == want
