"""Jobs over price series: longer candles, indicators, forecasts, and checks of signals and gaps.

All but the gap report read the same bars: those that the signals score, one per
symbol, interval and time, the latest message counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import forecast, gaps, quality, series, signals
from tickloom.plans.bars import ENRICHED_SQL
from tickloom.session import run_dir
from tickloom.sources.tables import read_table


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.scored_bars(quality.enrich_bars(read_table(spark, data_dir, "market_bars")))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.one_per_bar(_scored(spark, data_dir).select(
        "seq", *series.SERIES, "time", "open", "high", "low", "close", "volume", "trades", "vwap"))


def rollup_candles(spark: SparkSession, data_dir: str, width: int = 3600) -> DataFrame:
    """Bars rolled up into candles of ``width`` seconds (an hour by default)."""
    return series.rollup_candles(_bars(spark, data_dir), width)


def intraday_vwap_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every close against the day's volume-weighted price up to it."""
    return series.vwap_drift(_bars(spark, data_dir))


def technical_indicators(spark: SparkSession, data_dir: str, ema_span: int = 20, rsi_period: int = 14) -> DataFrame:
    """Exponential moving average and relative strength index of every bar."""
    return series.indicators(_bars(spark, data_dir), ema_span, rsi_period)


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the price moved on the next bar after each class of signal."""
    wide = signals.score_bars(signals.with_history(_scored(spark, data_dir)))
    found = wide.select("seq", *series.SERIES, "time", "close", "trend_direction", "anomaly_direction", "prediction_direction", "predicted_price", "in_warm_up")
    return series.next_bar_returns(series.one_per_bar(found))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars missing from each series, per UTC day."""
    return gaps.gap_report(read_table(spark, data_dir, "market_bars"))


def train_close_model(spark: SparkSession, data_dir: str, test_from: str = "2026-08-01T00:00:00Z", model_path: str | None = None) -> DataFrame:
    """Train one model on all bars before ``test_from``, save it, and forecast the closes from then on with the saved model.

    Where no earlier bar has a full history there is nothing to learn, and a close is forecast to stay."""
    path = model_path or run_dir(spark, "close-model")
    examples = forecast.with_returns(_bars(spark, data_dir)).checkpoint()  # read by training and forecast
    border = F.lit(test_from).cast("timestamp")
    later = examples.filter((F.col("time") >= border) & (F.col("close") > 0))
    past = examples.filter(F.col("time") < border)
    if past.isEmpty():
        return later.select("seq", "symbol", "time", "close", F.col("previous").alias("predicted_close"))
    forecast.train(past, path)
    return forecast.forecast(later, path)


# Reference SQL (DuckDB dialect), compared with the jobs in tests.

_BARS_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, interval, time ORDER BY seq DESC) AS copy,
         CASE WHEN isfinite(vwap) AND vwap > 0 THEN vwap ELSE close END AS paid
  FROM {ENRICHED_SQL}
  WHERE time IS NOT NULL AND coalesce(closed, true)
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume))
WHERE copy = 1"""

ROLLUP_CANDLES_SQL = f"""
SELECT symbol, interval, date_trunc('hour', time) AS start, arg_min(open, time) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, time) AS close, sum(volume) AS volume, CAST(sum(trades) AS BIGINT) AS trades,
       sum(paid * volume) / sum(volume) AS vwap, count(*) AS bars
FROM ({_BARS_SQL}) GROUP BY ALL"""

INTRADAY_VWAP_DRIFT_SQL = f"""
SELECT *, CASE WHEN running_vwap > 0 THEN close / running_vwap END AS drift FROM (
  SELECT seq, symbol, interval, CAST(time AS DATE) AS day, time, close,
         sum(paid * volume) OVER w / sum(volume) OVER w AS running_vwap
  FROM ({_BARS_SQL}) WINDOW w AS (PARTITION BY symbol, interval, CAST(time AS DATE) ORDER BY time))"""

COMPACT_BAR_TABLE_SQL = f"""
SELECT * EXCLUDE (copy) FROM (
  SELECT seq, time, symbol, market, open, high, low, close, price, volume, trades, vwap, price_range, body_size,
         upper_shadow, lower_shadow, is_bullish, interval,
         row_number() OVER (PARTITION BY symbol, interval, time ORDER BY coalesce(closed, false) DESC, seq DESC) AS copy
  FROM {ENRICHED_SQL} WHERE time IS NOT NULL)
WHERE copy = 1"""
