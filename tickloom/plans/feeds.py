"""Jobs over the vendors' socket frames (``stock_frames``, ``crypto_frames``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import feeds, quality, signals
from tickloom.operators.envelopes import raw_record
from tickloom.schemas import RAW_BAR_FIELDS, RAW_CRYPTO_TOPIC, RAW_STOCK_TOPIC
from tickloom.session import run_dir
from tickloom.sinks.topics import TopicTarget, append_records
from tickloom.sources.tables import read_table, read_written

FRAME_KEY = ["source", "frame_id", "item_pos"]


def merged_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds' raw bars with frame identity and arrival time."""
    return feeds.merge_feeds(
        feeds.normalize_stock_frames(read_table(spark, data_dir, "stock_frames")),
        feeds.normalize_crypto_frames(read_table(spark, data_dir, "crypto_frames")),
    )


def normalize_stock_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock frames to raw bars, one row per usable bar item."""
    return feeds.normalize_stock_frames(read_table(spark, data_dir, "stock_frames")).select(
        "frame_id", "item_pos", *RAW_BAR_FIELDS)


def normalize_crypto_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crypto kline frames to raw bars, at most one per frame."""
    return feeds.normalize_crypto_frames(read_table(spark, data_dir, "crypto_frames")).select(
        "frame_id", *RAW_BAR_FIELDS)


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds as one raw bar set, repeats kept."""
    return merged_bars(spark, data_dir).select(*FRAME_KEY, *RAW_BAR_FIELDS)


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames and bar items that give no bar, with a reason."""
    return feeds.frame_rejects(read_table(spark, data_dir, "stock_frames"),
                               read_table(spark, data_dir, "crypto_frames"))


def vendor_records(merged: DataFrame) -> DataFrame:
    """Closed bars of both feeds as raw-topic records."""
    topic = F.when(F.col("source") == feeds.STOCK_SOURCE, F.lit(RAW_STOCK_TOPIC)).otherwise(F.lit(RAW_CRYPTO_TOPIC))
    return raw_record(feeds.closed_bars(merged), topic).select(
        *FRAME_KEY, F.col("_topic").alias("topic"), F.col("_key").alias("key"), F.col("_value").alias("value"))


def publish_vendor_bars(spark: SparkSession, data_dir: str, target: TopicTarget | None = None) -> DataFrame:
    """Ingest job: normalise both feeds, drop forming candles, append each bar to
    its feed's raw topic.  Returns the topic contents written by this run."""
    records = vendor_records(merged_bars(spark, data_dir))
    target = target or TopicTarget(path=run_dir(spark, "raw-topics"))
    append_records(records, target)
    if target.bootstrap_servers:
        return records
    return read_written(spark, target.path, records.schema).select(*records.columns)


def frames_to_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole flow in batch: frames to closed, clean, enriched bars to signals.
    A symbol's history follows bar time, then frame arrival and position."""
    bars = feeds.closed_bars(merged_bars(spark, data_dir))
    # The trailing window reads its input three times (bulk, heads, tails);
    # checkpointing the scored bars to the shared folder parses each frame once
    # and cuts the lineage, so a lost executor does not re-parse the feeds.
    scored = signals.scored_bars(quality.enrich_bars(bars)).checkpoint()
    order = ("time", "received_at", "source", "frame_id", "item_pos")
    wide = signals.score_bars(signals.with_history(scored, order=order))
    return signals.signal_rows(wide, key=FRAME_KEY).select(
        *FRAME_KEY, "signal_type", "time", "symbol", "market", "direction", "confidence",
        "predicted_price", "details")
