"""Streaming jobs and the table sinks they feed.

Each job builds a streaming plan from the same operators the batch jobs use,
runs it with an available-now trigger (process what is there, then stop;
in production the same plan runs with a processing-time trigger), and
returns the sink's contents.  Every sink has its own checkpoint under the
session's shared folder, so a stopped job resumes where it left off.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.json import fields_once
from tickloom.functions.records import JSON_OPTIONS
from tickloom.functions.time import parse_bar_time
from tickloom.operators import envelopes as E
from tickloom.operators import feeds, quality, serving, signals
from tickloom.operators.audit import utc_day
from tickloom.operators.ordered import number_bucket, time_bucket
from tickloom.plans import bars as bar_plans
from tickloom.plans import feeds as feed_plans
from tickloom.schemas import (
    BAR_TABLE_COLUMNS,
    CLEAN_CRYPTO_TOPIC,
    CLEAN_STOCK_TOPIC,
    ENRICHED_SCHEMA,
    RAW_CRYPTO_TOPIC,
    RAW_STOCK_TOPIC,
    SIGNAL_COLUMNS,
)
from tickloom.session import run_dir
from tickloom.sinks import database
from tickloom.sinks.topics import TopicTarget, append_records_stream
from tickloom.sources.tables import read_table, read_written, table_path
from tickloom.streaming.history_table import scored_batches
from tickloom.streaming.sources import TopicSource, read_file_stream, read_topic_stream
from tickloom.streaming.state import attach_stream_history

RAW_TOPICS = [RAW_STOCK_TOPIC, RAW_CRYPTO_TOPIC]
CLEAN_TOPICS = [CLEAN_STOCK_TOPIC, CLEAN_CRYPTO_TOPIC]
SOURCE_ID = ["source_topic", "source_partition", "source_offset"]
SIGNAL_OUT = ["time", "symbol", "market", "signal_type", "direction", "confidence", "predicted_price", "details"]


def run_available_now(writer) -> None:
    """Start a stream that processes all available input, wait, surface errors."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_all(writers, every: str | None = None) -> None:
    """Start several streams together (as one job runs its queries side by side),
    wait for all of them, and surface the first error.  They process what is
    there and end, or start a micro-batch ``every`` so often until stopped."""
    started = [(w.trigger(processingTime=every) if every else w.trigger(availableNow=True)).start() for w in writers]
    for query in started:
        query.awaitTermination()
    for query in started:
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def append_parquet(stream: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None):
    """Parquet file sink: exactly-once per micro-batch, thanks to its commit log."""
    writer = stream.writeStream.format("parquet").outputMode("append") \
        .option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def append_batches(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str):
    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)


def _envelope_source(spark: SparkSession, data_dir: str, source: TopicSource | None) -> TopicSource:
    return source or TopicSource(path=table_path(data_dir, "feed_envelopes"))


def _with_source_id(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"topic": "source_topic", "partition": "source_partition", "offset": "source_offset"})


# Raw topics ---------------------------------------------------------------------

def scan_raw_stream(spark: SparkSession, data_dir: str, source: TopicSource | None = None) -> DataFrame:
    """Both raw topics as one stream of envelopes, from the earliest offset."""
    out = run_dir(spark, "raw-scan")
    stream = read_topic_stream(spark, _envelope_source(spark, data_dir, source), RAW_TOPICS)
    run_available_now(append_parquet(stream, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table").select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def market_count_query(parsed: DataFrame, path: str, checkpoint: str):
    """Running count of parsed bars per market; the complete result replaces the
    table after every micro-batch (an idempotent overwrite)."""
    counts = parsed.groupBy("market").agg(F.count(F.lit(1)).alias("bars"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return counts.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)


def market_counts(spark: SparkSession, data_dir: str, source: TopicSource | None = None) -> DataFrame:
    """Parsed raw bars per market, before cleaning, re-emitted after each micro-batch."""
    out = run_dir(spark, "market-counts")
    parsed = E.parse_bars(read_topic_stream(spark, _envelope_source(spark, data_dir, source), RAW_TOPICS))
    run_available_now(market_count_query(parsed, f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


# Clean topics -------------------------------------------------------------------

def _routed_stream(spark, data_dir, source) -> DataFrame:
    raw = read_topic_stream(spark, _envelope_source(spark, data_dir, source), RAW_TOPICS)
    return E.route_bars(quality.enrich_bars(E.parse_bars(raw)))


def sink_clean_topics(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                      topics_path: str | None = None, target: TopicTarget | None = None) -> DataFrame:
    """Stream enriched bars to the clean topic each record names, with the sink's
    own checkpoint.  Returns what a file topic holds (or the records, on Kafka)."""
    out = run_dir(spark, "clean-topics")
    target = target or TopicTarget(path=topics_path or f"{out}/topics")
    routed = _routed_stream(spark, data_dir, source)
    run_available_now(append_records_stream(routed, target, f"{out}/checkpoint"))
    if target.bootstrap_servers:
        return E.route_bars(quality.enrich_bars(E.parse_bars(read_table(spark, data_dir, "feed_envelopes"))))
    return read_written(spark, target.path, routed.schema).select(*SOURCE_ID, "topic", "key", "value")


def decode_clean_records(records: DataFrame) -> DataFrame:
    """Clean-topic records back to enriched bars (fields omitted by the writer are
    NULL).  File topics carry the source envelope's identity in columns, a broker's
    records in their headers; without either, a record's own place identifies it."""
    bar = F.from_json(F.col("value").cast("string"), ENRICHED_SCHEMA, JSON_OPTIONS)
    if all(c in records.columns for c in SOURCE_ID):
        ids = [F.col(c) for c in SOURCE_ID]
    elif "headers" in records.columns:
        carried = F.map_from_entries(F.transform(F.coalesce("headers", F.array()), lambda h: F.struct(h["key"], h["value"].cast("string"))))
        records = records.withColumn("_ids", carried)
        ids = [F.coalesce(F.col("_ids")[c].cast(t), F.col(own)).alias(c) for c, t, own in zip(SOURCE_ID, ["string", "int", "long"], ["topic", "partition", "offset"])]
    else:
        ids = [F.col(c).alias(a) for c, a in zip(["topic", "partition", "offset"], SOURCE_ID)]
    return records.select(*ids, fields_once(bar))


def scan_clean_stream(spark: SparkSession, source: TopicSource, topic: str = CLEAN_STOCK_TOPIC) -> DataFrame:
    """Read one clean topic as a stream from its earliest record and decode its
    enriched bars; returns the decoded table once the stream has caught up."""
    out = run_dir(spark, "clean-scan")
    stream = read_topic_stream(spark, source, [topic])
    bars = decode_clean_records(stream)
    run_available_now(append_parquet(bars, f"{out}/table", f"{out}/checkpoint"))
    return read_written(spark, f"{out}/table", bars.schema)


# Bar table ----------------------------------------------------------------------

def bar_table_writer(path: str, keep: tuple[str, ...]) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: append a micro-batch's bar-table rows, skipping empty
    batches.  Files land under batch_id=N, so a retried batch replaces its own
    folder instead of adding rows twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = serving.bar_table_rows(batch, keep=keep)
        if rows.isEmpty():
            return
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_bar_table(spark: SparkSession, path: str, enriched: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The stored bar table that a stream of ``enriched`` bars filled."""
    rows = serving.bar_table_rows(enriched, keep=keep)
    return read_written(spark, path, rows.schema).select(*keep, *BAR_TABLE_COLUMNS)


def sink_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """market_bars as a stream; each non-empty micro-batch appends its enriched
    bars to the stored bar table."""
    out = run_dir(spark, "bar-table")
    stream = quality.enrich_bars(read_file_stream(spark, table_path(data_dir, "market_bars")))
    run_available_now(append_batches(stream, bar_table_writer(f"{out}/table", ("seq",)), f"{out}/checkpoint"))
    return read_bar_table(spark, f"{out}/table", stream, ("seq",))


def ingest_queries(spark: SparkSession, raw: DataFrame, out: str, target: TopicTarget | None = None,
                   write_bars: Callable[[DataFrame, int], None] | None = None):
    """The main bar stream's three queries over one parsed stream: running
    market counts, clean-topic records, and the stored bar table.  The records
    go to ``target`` and the bars to ``write_bars``; both default to files under ``out``."""
    parsed = E.parse_bars(raw)
    enriched = quality.enrich_bars(parsed)
    counts = market_count_query(parsed, f"{out}/market_counts", f"{out}/checkpoints/market_counts")
    topics = append_records_stream(E.route_bars(enriched), target or TopicTarget(path=f"{out}/clean_topics"),
                                   f"{out}/checkpoints/clean_topics")
    write_bars = write_bars or bar_table_writer(f"{out}/bar_table", tuple(SOURCE_ID))
    table = append_batches(_with_source_id(enriched), write_bars, f"{out}/checkpoints/bar_table")
    return counts, topics, table


def ingest_clean_bars(spark: SparkSession, data_dir: str, source: TopicSource | None = None,
                      out: str | None = None, target: TopicTarget | None = None,
                      write_bars: Callable[[DataFrame, int], None] | None = None, every: str | None = None) -> DataFrame:
    """Main stream job: raw topics to clean topics and the stored bar table, with a
    running market count.  Returns the stored bar table.

    With ``every`` (such as "10 seconds") it starts a micro-batch at that pace and
    runs until it is stopped; without, it takes what is there and ends.  Bars
    that ``write_bars`` stores elsewhere (see ``jdbc_bar_writer``) are not returned."""
    out = out or run_dir(spark, "ingest")
    raw = read_topic_stream(spark, _envelope_source(spark, data_dir, source), RAW_TOPICS)
    run_all(ingest_queries(spark, raw, out, target, write_bars), every)
    enriched = _with_source_id(quality.enrich_bars(E.parse_bars(raw)))
    return read_bar_table(spark, f"{out}/bar_table", enriched, tuple(SOURCE_ID))


# Signal table -------------------------------------------------------------------

def write_signal_table(rows: DataFrame, path: str) -> None:
    """Append signal rows to the stored signal table (details as JSON text)."""
    rows.write.mode("append").parquet(path)


def sink_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """all_signals over market_bars appended to the signal table, read back."""
    out = run_dir(spark, "signal-table")
    write_signal_table(bar_plans.all_signals(spark, data_dir).select("seq", *SIGNAL_COLUMNS), out)
    return spark.read.parquet(out)


def score_bar_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal job: score the stored bars and append the three signals per bar to
    the signal table.  Re-running into a fresh table gives the same rows."""
    return sink_signals(spark, data_dir)


# Rows per archive file: a busy (market, day) folder is split into several files.
ARCHIVE_ROWS_PER_FILE = 5_000_000


def archive_columns(enriched: DataFrame) -> DataFrame:
    """Enriched bars with the UTC year, month and day of their bar time."""
    day = utc_day(parse_bar_time("timestamp"))
    return enriched.withColumns({"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day), "market_text": F.col("market")})


ARCHIVE_PARTITIONS = ["market", "year", "month", "day"]


def sink_partitioned(spark: SparkSession, data_dir: str, streamed: bool = True) -> DataFrame:
    """Enriched bars archived as Parquet partitioned by market and the UTC year,
    month and day of the bar time; unparsable times and missing markets land in
    the null partition.  Streamed (the default) the archive is a file sink with
    its own checkpoint; otherwise one batch write.  Returns the archive read
    back with its partition columns."""
    out = run_dir(spark, "archive")
    if streamed:
        bars = read_file_stream(spark, table_path(data_dir, "market_bars"))
        rows = archive_columns(quality.enrich_bars(bars))
        writer = append_parquet(rows, f"{out}/table", f"{out}/checkpoint", ARCHIVE_PARTITIONS) \
            .option("maxRecordsPerFile", ARCHIVE_ROWS_PER_FILE)
        run_available_now(writer)
    else:
        rows = archive_columns(quality.enrich_bars(read_table(spark, data_dir, "market_bars")))
        rows.hint("rebalance", *ARCHIVE_PARTITIONS).write.option("maxRecordsPerFile", ARCHIVE_ROWS_PER_FILE) \
            .partitionBy(*ARCHIVE_PARTITIONS).parquet(f"{out}/table")
    # A folder name cannot tell an empty market from none, so the market is also a column of the files.
    found = read_written(spark, f"{out}/table", rows.schema).withColumn("market", F.col("market_text"))
    return found.select(*[c for c in rows.columns if c != "market_text"])


# Signal stream ------------------------------------------------------------------

STREAM_BAR_COLUMNS = ["symbol", "market", "time", "open", "high", "low", "close", "volume",
                      "price_range", "body_size", "upper_shadow", "lower_shadow", "is_bullish"]

def run_signal_stream(scored: DataFrame, key: list[str], order: list[str], bucket, out: str,
                      shape: Callable[[DataFrame], DataFrame], state: str = "table") -> DataFrame:
    """Run a signal stream to the end of its input and return its output table.

    ``state="table"`` keeps each symbol's history in a versioned table and scores
    every micro-batch with the batch operator (a hot symbol is split by arrival
    range); ``state="keyed"`` keeps it in Spark's keyed state store.  ``shape``
    turns the wide signal columns into the output rows."""
    slim = scored.select(*dict.fromkeys(key + order + STREAM_BAR_COLUMNS))
    if state == "keyed":
        rows = shape(signals.score_bars(attach_stream_history(slim, order)))
        run_available_now(append_parquet(rows, f"{out}/output", f"{out}/checkpoint"))
        return read_written(spark_of(scored), f"{out}/output", rows.schema)

    def emit(wide: DataFrame, batch_id: int) -> None:
        shape(wide).write.mode("overwrite").parquet(f"{out}/output/batch_id={batch_id}")

    handler = scored_batches(order, bucket, f"{out}/state", emit)
    run_available_now(append_batches(slim, handler, f"{out}/checkpoint"))
    # What a scored batch looks like, also if there was none.
    spark = spark_of(scored)
    rows = shape(signals.score_bars(signals.with_history(spark.createDataFrame([], slim.schema), order, few_bars=True)))
    return read_written(spark, f"{out}/output", rows.schema).select(*rows.columns)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession


def signal_table_rows(wide: DataFrame) -> DataFrame:
    return signals.signal_rows(wide).select("seq", *SIGNAL_OUT)


def stream_signals(spark: SparkSession, data_dir: str, bars_path: str | None = None,
                   out: str | None = None, max_files_per_trigger: int | None = None,
                   state: str = "table", store: Callable[[DataFrame, int], None] | None = None) -> DataFrame | None:
    """Score bars as they arrive, keeping each symbol's last 20 bars as state
    between micro-batches.  History follows arrival order (seq).

    With ``store`` each micro-batch's scored bars go there (``signal_table_rows`` makes
    signals of them), and nothing is returned.

    Files carry no order among themselves, so by default one micro-batch takes all
    that are there; set a limit only for files that arrive in ``seq`` order."""
    out = out or run_dir(spark, "signal-stream")
    bars = read_file_stream(spark, bars_path or table_path(data_dir, "market_bars"), max_files_per_trigger)
    scored = signals.scored_bars(quality.enrich_bars(bars))
    if store:
        handler = scored_batches(["seq"], number_bucket, f"{out}/state", store)
        return run_available_now(append_batches(scored.select("seq", *STREAM_BAR_COLUMNS), handler, f"{out}/checkpoint"))
    return run_signal_stream(scored, ["seq"], ["seq"], number_bucket, out, signal_table_rows, state)


def _alert_rows(wide: DataFrame) -> DataFrame:
    return wide.filter(F.col("anomaly_direction") == "ANOMALY").select(
        "seq", "symbol", "market", "time", "anomaly_type",
        F.col("anomaly_confidence").alias("confidence"), "volume_ratio", "price_ratio")


def stream_anomaly_alerts(spark: SparkSession, data_dir: str, state: str = "table") -> DataFrame:
    """Alert stream: anomalous bars as they arrive, with their ratios."""
    out = run_dir(spark, "alerts")
    bars = read_file_stream(spark, table_path(data_dir, "market_bars"))
    scored = signals.scored_bars(quality.enrich_bars(bars))
    return run_signal_stream(scored, ["seq"], ["seq"], number_bucket, out, _alert_rows, state)


def _clean_topic_rows(wide: DataFrame) -> DataFrame:
    return signals.signal_rows(wide, key=SOURCE_ID).select(
        *SOURCE_ID, "signal_type", *[c for c in SIGNAL_OUT if c != "signal_type"])


CLEAN_ORDER = ["kafka_timestamp", "source_topic", "source_partition", "source_offset"]


def clean_topic_signal_job(spark: SparkSession, source: TopicSource, state: str = "table") -> DataFrame:
    """Signal stream job: read both clean topics, score bars in arrival order and
    append signals to the signal table (returned once the stream has caught up).

    Arrival order is the order of micro-batches and, inside one, of (record
    timestamp, source topic, partition, offset); a file topic's files carry no
    order among themselves, so read them without a per-trigger file limit."""
    out = run_dir(spark, "clean-signal-job")
    records = read_topic_stream(spark, source, CLEAN_TOPICS)
    scored = signals.scored_bars(decode_clean_records(records))
    return run_signal_stream(scored, SOURCE_ID, CLEAN_ORDER, time_bucket, out, _clean_topic_rows, state)


def clean_signal_query(records: DataFrame, out: str, write: Callable[[DataFrame, int], None]):
    """The signal job over clean-topic ``records`` as a stream to start: each
    micro-batch's signals go to ``write`` with the batch's number."""
    slim = signals.scored_bars(decode_clean_records(records)).select(*dict.fromkeys(SOURCE_ID + CLEAN_ORDER + STREAM_BAR_COLUMNS))
    handler = scored_batches(CLEAN_ORDER, time_bucket, f"{out}/state", lambda wide, batch_id: write(_clean_topic_rows(wide), batch_id))
    return append_batches(slim, handler, f"{out}/checkpoint")


# Vendor ingest as a stream ---------------------------------------------------------

def stream_publish_vendor_bars(spark: SparkSession, data_dir: str, target: TopicTarget | None = None) -> DataFrame:
    """Vendor frames arriving over time, normalised, forming candles dropped, and
    published to the raw topics with the stream's own checkpoint.  Bad frames
    yield nothing and never stop the stream."""
    out = run_dir(spark, "vendor-stream")
    target = target or TopicTarget(path=f"{out}/topics")
    stock = feeds.normalize_stock_frames(read_file_stream(spark, table_path(data_dir, "stock_frames")))
    crypto = feeds.normalize_crypto_frames(read_file_stream(spark, table_path(data_dir, "crypto_frames")))
    records = feed_plans.vendor_records(feeds.merge_feeds(stock, crypto))
    run_available_now(append_records_stream(records, target, f"{out}/checkpoint"))
    if target.bootstrap_servers:
        return feed_plans.vendor_records(feed_plans.merged_bars(spark, data_dir))
    return read_written(spark, target.path, records.schema).select(*records.columns)


# Database sink ---------------------------------------------------------------------

# Rows per JDBC insert batch.
JDBC_BATCH_ROWS = 10_000


def jdbc_bar_writer(url: str, table: str, properties: dict | None = None,
                    nan_as_null: bool = False, keep: tuple[str, ...] = ("seq",)) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler appending bar-table rows over JDBC.  A retried batch
    is appended again (at-least-once); ``batch_id`` is stored so readers can
    drop repeats.  ``keep`` names the columns that identify a bar's message.
    ``nan_as_null`` serves databases without IEEE NaN."""
    props = dict(properties or {})

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = serving.bar_table_rows(batch, keep=keep).withColumn("batch_id", F.lit(batch_id).cast("long"))
        if nan_as_null:
            rows = rows.withColumns({
                c: F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), F.col(c))
                for c, t in rows.dtypes if t == "double"})
        if rows.isEmpty():
            return
        rows.write.option("batchsize", JDBC_BATCH_ROWS).jdbc(url, table, mode="append", properties=props)

    return write


def jdbc_sink_retries(spark: SparkSession, data_dir: str, url: str | None = None,
                      table: str = "stored_bars") -> DataFrame:
    """Stored bar table in a database, appended per micro-batch.  Without a URL it
    uses an in-process Derby database, visible only to this Spark process."""
    out = run_dir(spark, "jdbc-sink")
    url = url or f"jdbc:derby:memory:bars_{uuid.uuid4().hex[:8]};create=true"
    derby = url.startswith("jdbc:derby")
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"} if derby else {}
    stream = quality.enrich_bars(read_file_stream(spark, table_path(data_dir, "market_bars")))
    writer = jdbc_bar_writer(url, table, props, nan_as_null=derby)
    run_available_now(append_batches(stream, writer, f"{out}/checkpoint"))
    return database.read_in_parts(spark, url, table, "seq", props)


SIGNAL_KEY = ["seq", "signal_type"]
SIGNAL_KEY_TYPES = "signal_type VARCHAR(32)"


def signals_to_database(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "stream_signals",
                        properties: dict | None = None, bars_path: str | None = None, out: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Live signal job with a database: score bars as they arrive and keep each signal once
    in ``table``, also when a micro-batch is retried or the job resumes (with the same ``out``).

    Without a URL it uses an in-process Derby database, visible only to this Spark process.
    Returns the table read back."""
    out = out or run_dir(spark, "signal-database")
    if url is None:
        url, properties = f"jdbc:derby:memory:signals_{uuid.uuid4().hex[:8]};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    properties = properties or {}
    bars = read_file_stream(spark, bars_path or table_path(data_dir, "market_bars"), max_files_per_trigger)
    slim = signals.scored_bars(quality.enrich_bars(bars)).select("seq", *STREAM_BAR_COLUMNS)
    nothing = spark.createDataFrame([], slim.schema)
    schema = signal_table_rows(signals.score_bars(signals.with_history(nothing, ["seq"], few_bars=True))).schema
    database.create_table(spark, url, table, schema, SIGNAL_KEY, SIGNAL_KEY_TYPES, properties)
    write = database.replacing_writer(url, table, SIGNAL_KEY, SIGNAL_KEY_TYPES, properties)
    handler = scored_batches(["seq"], number_bucket, f"{out}/state", lambda wide, batch_id: write(signal_table_rows(wide), batch_id))
    run_available_now(append_batches(slim, handler, f"{out}/checkpoint"))
    return database.read_in_parts(spark, url, table, "seq", properties)
