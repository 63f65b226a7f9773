"""Reports on price moves: daily movers, watched symbols, anomaly incidents, pump and dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import moves, quality, series, signals
from tickloom.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.scored_bars(quality.enrich_bars(read_table(spark, data_dir, "market_bars")))


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.score_bars(signals.with_history(_scored(spark, data_dir)))


def daily_movers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The strongest gainers and losers of every market and day."""
    return moves.daily_movers(_scored(spark, data_dir), top)


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the price of every watched symbol has moved since it was put on its list."""
    return moves.since_watched(_scored(spark, data_dir), read_table(spark, data_dir, "watchlist"))


def anomaly_incidents(spark: SparkSession, data_dir: str, quiet: int = 3600) -> DataFrame:
    """Each symbol's anomalous bars as incidents, which end after ``quiet`` seconds without one."""
    anomalous = _judged(spark, data_dir).filter(F.col("anomaly_direction") == "ANOMALY")
    return moves.incidents(anomalous.select("symbol", "interval", "time", F.col("anomaly_confidence").alias("confidence")), quiet)


def pump_and_dump(spark: SparkSession, data_dir: str, horizon: int = 86_400) -> DataFrame:
    """Price rises on abnormal volume that were given back within ``horizon`` seconds."""
    judged = _judged(spark, data_dir).select("seq", *series.SERIES, "time", "open", "high", "close", "anomaly_type", "volume_ratio")
    return moves.pump_and_dump(series.one_per_bar(judged), horizon)
