"""Queries behind the dashboard: symbols, newest bars and signals, latest change.

Top-N per symbol uses ``row_number() <= n``; Spark plans it as a
``WindowGroupLimit`` that keeps only n rows per symbol in each map task before
the shuffle, so a symbol with a third of all bars ships a few rows, not a third
of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.time import parse_bar_time
from tickloom.schemas import BAR_TABLE_COLUMNS



def signal_order() -> list:
    """Newest first; ties by type, direction, confidence, price, details (NULLs first)."""
    return [F.col("time").desc()] + [
        F.col(c).asc_nulls_first()
        for c in ["signal_type", "direction", "confidence", "predicted_price", "details"]
    ]


def newest_bar_first() -> list:
    return [F.col("time").desc(), F.col("seq").desc()]


def bar_table_rows(enriched: DataFrame, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Shape enriched bars into the stored bar table's seventeen columns; ``time``
    is the parsed bar start (NULL when unparsable).  ``keep`` columns ride along
    for identity."""
    return enriched.withColumn("time", parse_bar_time("timestamp")).select(*keep, *BAR_TABLE_COLUMNS)


def stored_bars(bar_rows: DataFrame) -> DataFrame:
    """Bars the dashboard can show: those with a bar time."""
    return bar_rows.filter(F.col("time").isNotNull())


def list_symbols(stored: DataFrame) -> DataFrame:
    return stored.select("symbol").distinct()


def _one_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    if symbol is not None:
        return df.filter(F.col("symbol") == F.lit(symbol))
    # The dashboard opens on the first symbol in ascending order.
    first = df.agg(F.min("symbol").alias("symbol"))
    return df.join(F.broadcast(first), "symbol", "left_semi")


def recent_bars(stored: DataFrame, symbol: str | None = None, limit: int = 60) -> DataFrame:
    """The newest ``limit`` bars of one symbol, oldest first."""
    newest = _one_symbol(stored, symbol).orderBy(*newest_bar_first()).limit(limit)
    return newest.select("seq", "time", "open", "high", "low", "close", "volume").orderBy("time", "seq")


def recent_bars_all_symbols(stored: DataFrame, limit: int = 60) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy(*newest_bar_first())
    return (
        stored.withColumn("recency", F.row_number().over(w))
        .filter(F.col("recency") <= limit)
        .select("symbol", "seq", "recency", "time", "open", "high", "low", "close", "volume")
    )


def latest_close_change(stored: DataFrame) -> DataFrame:
    """Each symbol's newest close and its change from the bar before (NULL for a
    one-bar symbol), at full precision."""
    w = Window.partitionBy("symbol").orderBy(*newest_bar_first())
    last_two = stored.select("symbol", "time", "close", F.row_number().over(w).alias("rn")).filter("rn <= 2")
    return last_two.groupBy("symbol").agg(
        F.min_by("time", "rn").alias("last_time"),
        F.min_by("close", "rn").alias("last_close"),
        F.when(F.count(F.lit(1)) == 2, F.min_by("close", "rn") - F.max_by("close", "rn")).alias("change"),
    )


def recent_signals(signals: DataFrame, symbol: str | None = None, limit: int = 20) -> DataFrame:
    """The newest ``limit`` stored signals of one symbol, newest first."""
    one = _one_symbol(signals, symbol)
    w = Window.partitionBy("symbol").orderBy(*signal_order())
    return (
        one.withColumn("recency", F.row_number().over(w))
        .filter(F.col("recency") <= limit)
        .select("recency", "time", "signal_type", "direction", "confidence", "predicted_price", "details")
    )


def recent_signals_all_symbols(signals: DataFrame, limit: int = 20) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy(*signal_order())
    return (
        signals.withColumn("recency", F.row_number().over(w))
        .filter(F.col("recency") <= limit)
        .select("symbol", "recency", "time", "signal_type", "direction", "confidence",
                "predicted_price", "details")
    )


def latest_signal_per_type(signals: DataFrame) -> DataFrame:
    """Newest stored signal per (symbol, signal_type).  Exact duplicates are
    identical, so picking one of them needs no separate de-duplication."""
    w = Window.partitionBy("symbol", "signal_type").orderBy(*signal_order())
    return (
        signals.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .select("symbol", "signal_type", "time", "direction", "confidence", "predicted_price", "details")
    )


def stored_signal_summary(signals: DataFrame) -> DataFrame:
    """Signals per (symbol, type, direction), counting retried duplicate writes once."""
    conf = F.col("confidence")
    finite_conf = F.when(~F.isnan(conf) & (F.abs(conf) != F.lit(float("inf"))), conf)
    return (
        signals.distinct()
        .groupBy("symbol", "signal_type", "direction")
        .agg(
            F.count(F.lit(1)).alias("signals"),
            F.avg(finite_conf).alias("mean_confidence"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
