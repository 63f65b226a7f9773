"""The whole platform as one running job, and the chart view over the tables it fills.

Raw records become clean-topic records and stored bars; a second stream reads the
clean topics and stores signals.  All streams run side by side on a timer, each
with its own checkpoint, until they are stopped; started again with the same
folder they go on where they were.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators import feeds, quality, serving, signals
from tickloom.operators.audit import utc_day
from tickloom.plans.feeds import merged_bars
from tickloom.schemas import BAR_TABLE_COLUMNS, CLEAN_RECORD_SCHEMA
from tickloom.session import run_dir
from tickloom.sinks.topics import TopicTarget
from tickloom.sinks.upserts import best_rows, replace_partitions, upsert_writer
from tickloom.sources.tables import read_table, read_written, table_path
from tickloom.streaming import jobs
from tickloom.streaming.sources import TopicSource, read_file_stream, read_topic_stream

BatchWriter = Callable[[DataFrame, int], None]
#: What the chart view reads of the two stored tables.
IDS = "source_topic string, source_partition int, source_offset long"
STORED_BARS = f"{IDS}, time timestamp, symbol string, market string, open double, high double, low double, close double, volume double"
STORED_SIGNALS = f"{IDS}, signal_type string, direction string, predicted_price double"


def batch_files(path: str) -> BatchWriter:
    """Append each micro-batch as a folder of its own, which a retried batch replaces."""
    return lambda rows, batch_id: rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start(spark: SparkSession, source: TopicSource, out: str, clean: TopicTarget | None = None,
          write_bars: BatchWriter | None = None, write_signals: BatchWriter | None = None,
          every: str = "10 seconds") -> list[StreamingQuery]:
    """Start all streams of the platform and return them, in the order in which records pass them.

    Clean records go to the topics of ``clean``, bars to ``write_bars`` and signals to
    ``write_signals`` (such as ``jobs.jdbc_bar_writer``); by default all are files under ``out``."""
    clean = clean or TopicTarget(path=f"{out}/clean_topics")
    raw = read_topic_stream(spark, source, jobs.RAW_TOPICS)
    running = [w.trigger(processingTime=every).start() for w in jobs.ingest_queries(spark, raw, out, clean, write_bars)]
    topics = TopicSource(path=clean.path, bootstrap_servers=clean.bootstrap_servers, schema=CLEAN_RECORD_SCHEMA)
    records = read_topic_stream(spark, topics, jobs.CLEAN_TOPICS)
    scoring = jobs.clean_signal_query(records, f"{out}/signals", write_signals or batch_files(f"{out}/signal_table"))
    return [*running, scoring.trigger(processingTime=every).start()]


def catch_up(streams: list[StreamingQuery]) -> None:
    """Wait until everything that has arrived is in the tables; raises what stopped a stream."""
    for stream in streams:
        stream.processAllAvailable()


def stop(streams: list[StreamingQuery]) -> None:
    for stream in streams:
        stream.stop()


def chart_view(bars: DataFrame, stored_signals: DataFrame) -> DataFrame:
    """Every stored bar with the directions of its stored signals, matched by the raw record both came from.

    Reads the stored tables only.  What has no stored signal, such as a bar in warm-up, shows NULL."""
    of = lambda kind, column: F.max(F.when(F.col("signal_type") == kind, F.col(column)))
    wide = stored_signals.groupBy(*jobs.SOURCE_ID).agg(
        *(of(kind, "direction").alias(kind) for kind in ("trend", "anomaly", "prediction")), of("prediction", "predicted_price").alias("predicted_price"))
    shown = bars.select(*jobs.SOURCE_ID, "time", "symbol", "market", "open", "high", "low", "close", "volume")
    return shown.join(wide, jobs.SOURCE_ID, "left")


def dashboard(spark: SparkSession, out: str) -> DataFrame:
    """The chart view over the files that ``start`` wrote under ``out``."""
    bars = read_written(spark, f"{out}/bar_table", STORED_BARS)
    return chart_view(bars, read_written(spark, f"{out}/signal_table", STORED_SIGNALS))


# One row per bar ----------------------------------------------------------------

BAR_KEY = ["time", "symbol", "interval", "day"]  # the time first: it tells most bars apart when they are sorted
COMPACT_COLUMNS = ["seq", "final", *BAR_TABLE_COLUMNS, "day"]


def compact_rows(enriched: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Enriched bars as rows of the compact bar table; ``keep`` columns ride along."""
    rows = serving.stored_bars(serving.bar_table_rows(enriched, keep=("seq", "closed", *keep)))
    return rows.withColumns({"final": F.coalesce("closed", F.lit(False)), "day": utc_day(F.col("time"))}).select(*COMPACT_COLUMNS, *keep)


def compact_bar_table(spark: SparkSession, data_dir: str, bars_path: str | None = None, out: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the stored bar table at one row per (symbol, interval, time) while messages arrive.

    A finished candle replaces one still forming, and of equals the latest message
    (greatest ``seq``) stays.  Each micro-batch rewrites only the days it has bars of."""
    out = out or run_dir(spark, "compact-bars")
    stream = quality.enrich_bars(read_file_stream(spark, bars_path or table_path(data_dir, "market_bars"), max_files_per_trigger))
    rows = compact_rows(stream)
    write = upsert_writer(f"{out}/table", f"{out}/aside", BAR_KEY, ["final", "seq"], "day")
    jobs.run_available_now(jobs.append_batches(rows, write, f"{out}/checkpoint"))
    return read_written(spark, f"{out}/table", rows.schema).select("seq", *BAR_TABLE_COLUMNS)


def complete_bars(stored_path: str, candidates: DataFrame, rank: Sequence[str], aside: str) -> DataFrame:
    """Add the bars that a compact bar table lacks, and replace those it holds only unfinished.

    ``candidates`` are rows of such a table with ``rank`` columns, of which the greatest
    wins among equal bars.  Added bars have no message number (``seq``).  Only days that
    gain a bar are written anew.  Returns the rows that were written."""
    best = best_rows(candidates, BAR_KEY, rank).select(*COMPACT_COLUMNS)
    stored = read_written(best.sparkSession, stored_path, best.schema).select(*COMPACT_COLUMNS)
    bar = F.struct(*BAR_KEY)  # never NULL itself, so that a missing interval is a value like others
    finished = stored.filter("final").select(bar.alias("_bar"))
    new = best.withColumn("_bar", bar).join(finished, "_bar", "left_anti").select(*COMPACT_COLUMNS).checkpoint()
    if not new.isEmpty():
        touched = stored.join(new.select("day").distinct(), "day", "left_semi").select(*COMPACT_COLUMNS)
        unfinished = best_rows(touched.filter("NOT final").unionByName(new), BAR_KEY, ["final", "seq"])
        replace_partitions(lambda: touched.filter("final").unionByName(unfinished), stored_path, "day", aside, 0)
    return new


def backfill_bar_table(spark: SparkSession, data_dir: str, stored_path: str | None = None) -> DataFrame:
    """Backfill job: complete the stored bar table from the finished candles of the vendors' own frames.

    Without a stored table ``compact_bar_table`` fills one first.  Of several frames with the
    same bar the latest counts.  Returns the table, with each row's ``origin``."""
    base = run_dir(spark, "backfill")
    if stored_path is None:
        compact_bar_table(spark, data_dir, out=f"{base}/stored")
        stored_path = f"{base}/stored/table"
    closed = feeds.closed_bars(merged_bars(spark, data_dir)).withColumn("seq", F.lit(None).cast("long"))
    rank = ("received_at", "source", "frame_id", "item_pos")
    candidates = compact_rows(quality.enrich_bars(closed), keep=rank)
    complete_bars(stored_path, candidates, rank, f"{base}/aside")
    table = read_written(spark, stored_path, candidates.select(*COMPACT_COLUMNS).schema)
    return table.select(*BAR_TABLE_COLUMNS, F.when(F.col("seq").isNull(), "backfill").otherwise("stored").alias("origin"))


# Corrections --------------------------------------------------------------------

def by_day(rows: DataFrame) -> DataFrame:
    """Bring rows of the same UTC day of bar time together, for a table with a partition per ``day``."""
    return rows.withColumn("day", utc_day(F.col("time"))).hint("rebalance", "day")


def store_by_day(rows: DataFrame, path: str) -> None:
    """Add signals to a stored table with a partition per UTC day of bar time.

    It takes them as they are spread: gather the bars with ``by_day`` first, which are
    several times smaller than their signals with the details as text."""
    rows.withColumn("day", utc_day(F.col("time"))).write.option("compression", "zstd").partitionBy("day").mode("append").parquet(path)


def changed_bars(stored: DataFrame, right: DataFrame) -> DataFrame:
    """The ``seq`` of every bar whose signals are not the same in both tables.

    Only digests of the signals are compared, summed up per bar before they are shuffled.
    Bars whose ``seq`` comes more than once are always among them."""
    columns = stored.columns
    digest = F.shiftright(F.xxhash64(*columns, *(F.isnull(c) for c in columns)), 12)  # room for sums
    sides = stored.select("seq", digest.alias("digest")).unionByName(right.select("seq", (-digest).alias("digest")))
    return sides.groupBy("seq").agg(F.try_sum("digest").alias("sum"), F.count(F.lit(1)).alias("n")).filter("sum IS NULL OR sum != 0 OR n > 6").select("seq")


def correct_signals(stored_path: str, right: DataFrame, aside: str) -> DataFrame:
    """Make a stored signal table equal to the ``right`` signals, and report where directions differed.

    ``right`` has the table's columns and the bars' ``close``, and must not depend on the
    table: a run that was stopped is then completed by the next one.  Only days that hold
    a differing row are written anew.  A prediction on both sides does not count as
    different where either lies within 1e-9 of the close."""
    spark = right.sparkSession
    key = ["seq", "signal_type"]
    store_by_day(right, f"{aside}/right")
    right = spark.read.schema(right.withColumn("day", utc_day(F.col("time"))).schema).parquet(f"{aside}/right")
    table = [c for c in right.columns if c != "close"]
    stored = read_written(spark, stored_path, right.select(*table).schema).select(*table)
    changed_bars(stored, right.select(*table)).write.parquet(f"{aside}/changed")
    changed = spark.read.schema("seq long").parquet(f"{aside}/changed").select(F.col("seq").alias("_seq"))
    values = ["symbol", "time", "day", "direction", "predicted_price"]
    of_changed = lambda rows: rows.join(changed, F.col("seq").eqNullSafe(F.col("_seq")), "left_semi")
    old = of_changed(stored.select(*key, F.struct(*values).alias("old")))
    new = of_changed(right.select(*key, "close", F.struct(*values).alias("new")))
    differing = old.join(new, key, "full_outer").checkpoint()
    near = lambda side: F.abs(F.col(f"{side}.predicted_price") - F.col("close")) <= 1e-9 * F.col("close")
    tie = F.coalesce((F.col("signal_type") == "prediction") & F.col("old").isNotNull() & F.col("new").isNotNull() & (near("old") | near("new")), F.lit(False))
    report = differing.filter(~F.col("old.direction").eqNullSafe(F.col("new.direction")) & ~tie).select(
        *key, F.coalesce("new.symbol", "old.symbol").alias("symbol"), F.coalesce("new.time", "old.time").alias("time"),
        F.col("old.direction").alias("stored_direction"), F.col("new.direction").alias("right_direction"))
    if not differing.isEmpty():
        days = differing.select(F.coalesce("new.day", "old.day").alias("day")).distinct()
        corrected = right.select(*table).join(F.broadcast(days), "day", "left_semi").select(*table)
        corrected.write.mode("overwrite").options(partitionOverwriteMode="dynamic", compression="zstd").partitionBy("day").parquet(stored_path)
    return report


def signal_corrections(spark: SparkSession, data_dir: str, stored_path: str | None = None) -> DataFrame:
    """Repair job: correct stored stream signals that bars arriving late have made wrong.

    The stream scores a bar against what had arrived before it; the right history is
    that in bar time.  Without a stored table the signal stream fills one first."""
    base = run_dir(spark, "signal-corrections")
    if stored_path is None:
        stored_path = f"{base}/table"
        jobs.stream_signals(spark, data_dir, out=f"{base}/stream", store=lambda wide, batch_id: store_by_day(jobs.signal_table_rows(by_day(wide)), stored_path))
    scored = signals.scored_bars(quality.enrich_bars(read_table(spark, data_dir, "market_bars")))
    right = signals.signal_rows(by_day(signals.score_bars(signals.with_history(scored))), key=("seq", "close"))
    return correct_signals(stored_path, right.select("seq", *jobs.SIGNAL_OUT, "close"), f"{base}/aside")
