"""Values at the edges of the rules, streams without surviving rows, and file layouts.  All rows are made up."""

import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import bar, bars_df
from tickloom.functions.time import parse_bar_time
from tickloom.operators import envelopes, feeds, quality, signals
from tickloom.operators.ordered import trailing_window
from tickloom.session import run_dir
from tickloom.streaming import jobs
from tickloom.streaming.sources import TopicSource

RECORD = {"symbol": "AAA", "market": "stock", "timestamp": "2026-07-02T14:00:00Z", "open": 1.0, "high": 2.0, "low": 0.5,
          "close": 1.5, "price": 1.5, "volume": 10.0, "trades": 5, "vwap": 1.2, "closed": True, "interval": "1Min"}


def topic(spark, values):
    rows = spark.createDataFrame([(b"k", v.encode(), "raw.stocks", 0, i) for i, v in enumerate(values)],
                                 "key binary, value binary, topic string, partition int, offset long")
    return rows.withColumns({"timestamp": F.timestamp_seconds(F.lit(1_783_000_000)), "timestampType": F.lit(0)})


@pytest.mark.parametrize("text, taken", [("5.96", True), ("-1e3", True), ("NaN", False), ("Infinity", False), ("1.5d", False), ("5\n", True), ("0x1", False)])
def test_only_decimal_text_is_a_number(spark, text, taken):
    item = {"T": "b", "S": "AAA", "t": "2026-07-02T14:00:00Z", "o": text, "h": 9, "l": 1, "c": 2, "v": 3}
    frames = spark.createDataFrame([(1, None, json.dumps([item]))], "frame_id long, received_at timestamp, payload string")
    assert feeds.normalize_stock_frames(frames).count() == taken
    assert envelopes.conform_bars(topic(spark, [json.dumps(RECORD | {"open": text, "high": 1e9, "low": -1e9})])).count() == taken


def test_bare_nan_is_no_json_but_decodes(spark):
    bare = json.dumps(RECORD | {"volume": float("nan")})
    quoted = json.dumps(RECORD | {"volume": "NaN"})
    named = json.dumps(RECORD | {"symbol": "A,NaN,B"})
    env = topic(spark, [bare, quoted, named])
    reasons = [r.reject_reason for r in envelopes.check_contract(env).orderBy("offset").collect()]
    assert reasons == ["not_object", "type:volume", None]
    assert [r.symbol for r in envelopes.conform_bars(env).collect()] == ["A,NaN,B"]
    parsed = envelopes.parse_bars(env).orderBy("offset").collect()
    assert parsed[0].volume != parsed[0].volume and parsed[1].volume is None and parsed[2].volume == 10.0
    routed = envelopes.route_bars(quality.enrich_bars(envelopes.parse_bars(env)))
    assert {r.market for r in envelopes.routing_audit(routed).filter("level = 'topic_market'").collect()} == {"stock"}


def test_a_time_must_end_where_its_text_ends(spark):
    texts = spark.createDataFrame([("2026-07-02T14:00:00Z",), ("2026-07-02T14:00:00Z\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_bar_time("t")).collect()] == [False, True]


def test_jobs_return_empty_tables_when_nothing_survives(spark):
    folder = run_dir(spark, "corrupt")
    topic(spark, ["{", "null"]).write.parquet(f"{folder}/feed_envelopes.parquet")
    bars_df(spark, [bar(1, o=None)]).write.parquet(f"{folder}/market_bars.parquet")
    source = TopicSource(path=f"{folder}/feed_envelopes.parquet")
    assert jobs.ingest_clean_bars(spark, folder, source=source).count() == 0
    assert jobs.sink_clean_topics(spark, folder, source=source).count() == 0
    for job in (jobs.sink_bars, jobs.sink_partitioned, jobs.stream_signals, jobs.stream_anomaly_alerts):
        assert job(spark, folder).count() == 0


@pytest.mark.parametrize("streamed", [True, False])
def test_the_archive_keeps_markets_and_types(spark, streamed):
    folder = run_dir(spark, "markets")
    rows = [bar(1, market="007"), bar(2, market=""), bar(3, market=None), bar(4, timestamp="soon")]
    bars_df(spark, rows).write.parquet(f"{folder}/market_bars.parquet")
    found = jobs.sink_partitioned(spark, folder, streamed=streamed)
    assert {r.seq: (r.market, r.year) for r in found.collect()} == {1: ("007", 2026), 2: ("", 2026), 3: (None, 2026), 4: ("stock", None)}
    assert dict(found.dtypes)["day"] == "int"


def test_stream_signals_do_not_depend_on_the_file_layout(spark):
    rows = [bar(k, minute=k, v=1000.0 + 37 * (k % 7) + 9000 * (k % 13 == 0), c=101.0 + k % 9) for k in range(60)]
    one, many = run_dir(spark, "one"), run_dir(spark, "many")
    bars_df(spark, rows).coalesce(1).write.parquet(f"{one}/market_bars.parquet")
    bars_df(spark, rows).repartition(40, F.hash("seq")).write.option("maxRecordsPerFile", 2).parquet(f"{many}/market_bars.parquet")
    for job in (jobs.stream_signals, jobs.stream_anomaly_alerts):
        expected, got = (sorted(map(str, job(spark, folder).collect())) for folder in (one, many))
        assert expected == got and expected


def test_a_heavy_bucket_splits_late_in_a_stream(spark):
    rows = spark.range(400).select(F.lit("A").alias("k"), F.col("id"), F.col("id").cast("double").alias("x"))
    bucket = F.struct(F.lit(5000).cast("long").alias("batch"), F.floor(F.col("id") / 1_000_000).alias("range"))
    out = trailing_window(rows, "k", ["id"], bucket, size=3, sums=["x"], max_bucket_rows=50, split_samples=4)
    assert {r.id: r.sum_x for r in out.collect()} == {i: sum(range(max(0, i - 3), i)) or (None if i == 0 else 0) for i in range(400)}


def test_the_window_reads_its_input_once_more_than_its_bucket_count(spark, capsys):
    folder = run_dir(spark, "plan")
    spark.range(100).selectExpr("'A' k", "id", "double(id) x").write.parquet(folder)
    trailing_window(spark.read.parquet(folder), "k", ["id"], F.floor(F.col("id") / 10), size=3, sums=["x"]).write.format("noop").mode("overwrite").save()
    out = trailing_window(spark.read.parquet(folder), "k", ["id"], F.floor(F.col("id") / 10), size=3, sums=["x"])
    out.collect()
    out.explain()
    final = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final and final.count("FileScan") == 1
