"""Jobs over the stored signal table (``signal_log``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import json as J
from tickloom.operators import serving
from tickloom.sources.tables import read_table


def _signals(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "signal_log")


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored signal table as it is."""
    return _signals(spark, data_dir)


def recent_signals(spark: SparkSession, data_dir: str, symbol: str | None = None, limit: int = 20) -> DataFrame:
    return serving.recent_signals(_signals(spark, data_dir), symbol, limit)


def recent_signals_all_symbols(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    return serving.recent_signals_all_symbols(_signals(spark, data_dir), limit)


def latest_signal_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.latest_signal_per_type(_signals(spark, data_dir))


def stored_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.stored_signal_summary(_signals(spark, data_dir))


# Fields the three detectors write into ``details``, with their types.
DETAIL_DOUBLES = [
    "body_ratio", "upper_shadow", "lower_shadow", "current_volume", "average_volume", "volume_ratio",
    "current_price_range", "average_price_range", "price_ratio", "current_close", "predicted_close",
    "price_delta",
]
DETAIL_STRINGS = ["anomaly_type", "model"]


def signal_details_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored signals with ``details`` spread into typed columns.  A field that is
    absent, null or of another JSON type is NULL."""
    v = J.parse_variant(F.col("details"))
    obj = F.when(J.is_object(v), v)

    def number(k):
        f = J.field(obj, k)
        return F.when(J.is_json_number(f), F.try_variant_get(f, "$", "double"))

    def text(k):
        f = J.field(obj, k)
        return F.when(J.is_json_string(f), J.as_string(f))

    wsize = J.field(obj, "window_size")
    flat = {k: number(k) for k in DETAIL_DOUBLES}
    flat.update({k: text(k) for k in DETAIL_STRINGS})
    flat["window_size"] = F.when(
        F.coalesce(J.type_name(wsize).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit(False)),
        F.try_variant_get(wsize, "$", "int"))
    order = ["body_ratio", "upper_shadow", "lower_shadow", "current_volume", "average_volume", "volume_ratio",
             "current_price_range", "average_price_range", "price_ratio", "anomaly_type", "current_close",
             "predicted_close", "price_delta", "window_size", "model"]
    return _signals(spark, data_dir).select(
        "time", "symbol", "market", "signal_type", "direction", "confidence", "predicted_price",
        *[flat[k].alias(k) for k in order])


# Reference SQL (DuckDB dialect) for jobs above, over ``signal_log``; tests
# compare the Spark jobs with them.

SCAN_TABLE_SQL = "SELECT * FROM signal_log"

STORED_SIGNAL_SUMMARY_SQL = """
SELECT symbol, signal_type, direction, count(*) AS signals,
       avg(CASE WHEN isfinite(confidence) THEN confidence END) AS mean_confidence,
       min(time) AS first_time, max(time) AS last_time
FROM (SELECT DISTINCT * FROM signal_log)
GROUP BY symbol, signal_type, direction"""

LATEST_SIGNAL_PER_TYPE_SQL = """
SELECT symbol, signal_type, time, direction, confidence, predicted_price, details FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, signal_type ORDER BY time DESC,
           direction ASC NULLS FIRST, confidence ASC NULLS FIRST, predicted_price ASC NULLS FIRST,
           details ASC NULLS FIRST) AS rn
  FROM signal_log) WHERE rn = 1"""

RECENT_SIGNALS_ALL_SYMBOLS_SQL = """
SELECT symbol, recency, time, signal_type, direction, confidence, predicted_price, details FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY time DESC, signal_type ASC NULLS FIRST,
           direction ASC NULLS FIRST, confidence ASC NULLS FIRST, predicted_price ASC NULLS FIRST,
           details ASC NULLS FIRST) AS INTEGER) AS recency
  FROM signal_log) WHERE recency <= 20"""

RECENT_SIGNALS_SQL = """
SELECT recency, time, signal_type, direction, confidence, predicted_price, details FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY time DESC, signal_type ASC NULLS FIRST,
           direction ASC NULLS FIRST, confidence ASC NULLS FIRST, predicted_price ASC NULLS FIRST,
           details ASC NULLS FIRST) AS INTEGER) AS recency
  FROM signal_log WHERE symbol = (SELECT min(symbol) FROM signal_log)) WHERE recency <= 20"""
