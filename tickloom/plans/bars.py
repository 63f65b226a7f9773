"""Jobs over the decoded raw bar table ``market_bars``.

``market_bars`` holds one row per message received: the raw bar fields plus
``seq`` (arrival order, unique), ``topic`` and ``kafka_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators import audit, quality, serving, signals
from tickloom.operators.envelopes import raw_record
from tickloom.operators.feeds import closed_bars as _closed
from tickloom.operators.feeds import market_hours as _market_hours
from tickloom.operators.feeds import watchlist_symbols
from tickloom.session import run_dir
from tickloom.sinks.topics import TopicTarget, append_records
from tickloom.sources.tables import read_table, read_written


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_bars")


def _enriched(spark, data_dir) -> DataFrame:
    return quality.enrich_bars(_bars(spark, data_dir))


def _stored(spark, data_dir) -> DataFrame:
    return serving.stored_bars(serving.bar_table_rows(_enriched(spark, data_dir)))


def _scored(spark, data_dir, bars: DataFrame | None = None) -> DataFrame:
    src = bars if bars is not None else _bars(spark, data_dir)
    return signals.scored_bars(quality.enrich_bars(src))


def _wide(spark, data_dir, bars: DataFrame | None = None) -> DataFrame:
    return signals.score_bars(signals.with_history(_scored(spark, data_dir, bars)))


# Quality and features -------------------------------------------------------

def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with prices present, positive price, non-negative volume, high >= low."""
    return quality.clean_bars(_bars(spark, data_dir))


def validate_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose prices agree within 0.0001 and whose volume is positive."""
    return quality.validate_bars(_bars(spark, data_dir))


def candle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar with its five candle features."""
    return quality.candle_features(_bars(spark, data_dir))


def enrich_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate, add features: the bar stream's transform."""
    return _enriched(spark, data_dir)


def quality_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market, bars kept and bars dropped first by each rule."""
    return quality.quality_drop_report(_bars(spark, data_dir))


def closed_bars(spark: SparkSession, data_dir: str, keep_open: bool = False) -> DataFrame:
    """Bars whose candle has closed."""
    return _closed(_bars(spark, data_dir), keep_open=keep_open)


def market_hours(spark: SparkSession, data_dir: str, zone: str = "-04:00") -> DataFrame:
    """Bars starting in regular stock trading hours, with their parsed time."""
    return _market_hours(_bars(spark, data_dir), zone=zone)


def watchlist_bars(spark: SparkSession, data_dir: str, list_name: str = "core") -> DataFrame:
    """Bars of the symbols of one named watchlist."""
    names = watchlist_symbols(read_table(spark, data_dir, "watchlist"), list_name)
    return _bars(spark, data_dir).join(names, "symbol", "left_semi").select(*_bars(spark, data_dir).columns)


# Stored bar table and dashboard reads ----------------------------------------

def bar_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched bars in the stored table's seventeen columns, plus seq."""
    return serving.bar_table_rows(_enriched(spark, data_dir))


def list_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.list_symbols(_stored(spark, data_dir)).orderBy("symbol")


def recent_bars(spark: SparkSession, data_dir: str, symbol: str | None = None, limit: int = 60) -> DataFrame:
    return serving.recent_bars(_stored(spark, data_dir), symbol, limit)


def recent_bars_all_symbols(spark: SparkSession, data_dir: str, limit: int = 60) -> DataFrame:
    return serving.recent_bars_all_symbols(_stored(spark, data_dir), limit)


def latest_close_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return serving.latest_close_change(_stored(spark, data_dir))


def approx_symbols_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.approx_symbols_per_market(_stored(spark, data_dir))


def repeated_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.repeated_bar_messages(_bars(spark, data_dir))


def out_of_order_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.out_of_order_bars(_scored(spark, data_dir))


# Signals ----------------------------------------------------------------------

def trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.trend_rows(_scored(spark, data_dir))


def anomaly_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.anomaly_rows(_wide(spark, data_dir))


def price_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.prediction_rows(_wide(spark, data_dir))


def all_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return signals.signal_rows(_wide(spark, data_dir))


def anomalous_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which bars were anomalous, and why."""
    return _wide(spark, data_dir).filter(F.col("anomaly_direction") == "ANOMALY").select(
        "seq", "symbol", "market", "time", "close", "volume", "price_range", "anomaly_type",
        "volume_ratio", "price_ratio", F.col("anomaly_confidence").alias("confidence"),
    )


def signal_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals per (type, class, anomaly type), warm-up rows included."""
    wide = _wide(spark, data_dir)
    rows = wide.select(F.inline(F.array(
        F.struct(F.lit("trend").alias("signal_type"), F.col("trend_direction").alias("direction"),
                 F.lit(None).cast("string").alias("anomaly_type")),
        F.struct(F.lit("anomaly").alias("signal_type"), F.col("anomaly_direction").alias("direction"),
                 F.col("anomaly_type").alias("anomaly_type")),
        F.struct(F.lit("prediction").alias("signal_type"), F.col("prediction_direction").alias("direction"),
                 F.lit(None).cast("string").alias("anomaly_type")),
    )))
    return rows.groupBy("signal_type", "direction", "anomaly_type").agg(F.count(F.lit(1)).alias("signals"))


def anomaly_summary_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: bars scored, past warm-up, anomalies by kind, share and strength."""
    wide = _wide(spark, data_dir)
    warm = ~F.col("in_warm_up")
    anomalous = F.col("anomaly_direction") == "ANOMALY"

    def kind(k):
        return F.count(F.when(anomalous & (F.col("anomaly_type") == k), 1))

    summary = wide.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count(F.when(warm, 1)).alias("warm"),
        kind("volume").alias("volume_only"),
        kind("price").alias("price_only"),
        kind("volume_and_price").alias("both"),
        F.max(F.when(warm, F.col("anomaly_confidence"))).alias("max_confidence"),
        F.max(F.when(anomalous, F.col("time"))).alias("last_anomaly"),
    )
    return summary.select(
        "symbol", "scored", "warm", "volume_only", "price_only", "both",
        F.when(F.col("warm") > 0,
               (F.col("volume_only") + F.col("price_only") + F.col("both")) / F.col("warm")
               ).alias("anomaly_share"),
        "max_confidence", "last_anomaly",
    )


def history_state_snapshot(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Per symbol, the trailing (volume, range, close) history the detectors hold
    after its last bar: the state a restarted signal stream resumes from."""
    scored = _scored(spark, data_dir)
    newest = Window.partitionBy("symbol").orderBy(F.col("time").desc(), F.col("seq").desc())
    last = (
        scored.select("symbol", "time", "seq", "volume", "price_range", "close",
                      F.row_number().over(newest).alias("rn"))
        .filter(F.col("rn") <= size)
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(F.struct(
            F.col("rn").alias("_neg"), "volume", "price_range", "close")), asc=False).alias("h"))
    )
    counts = scored.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars_seen"))
    return counts.join(last, "symbol").select(
        "symbol", "bars_seen",
        F.transform("h", lambda r: r["volume"]).alias("volumes"),
        F.transform("h", lambda r: r["price_range"]).alias("ranges"),
        F.transform("h", lambda r: r["close"]).alias("closes"),
    )


def prediction_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rolling regression tracks each symbol's closes: per symbol,
    past warm-up, the number of estimates, mean absolute and mean absolute
    relative error of the estimate against the bar's close, mean R² confidence
    and the share of bars whose close sat below the line (UP).  One map-side
    aggregate over the scored bars."""
    wide = _wide(spark, data_dir).filter(~F.col("in_warm_up"))
    err = F.abs(F.col("price_delta"))
    return wide.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("estimates"),
        F.avg(err).alias("mean_abs_error"),
        F.avg(F.try_divide(err, F.col("close"))).alias("mean_abs_relative_error"),
        F.avg("prediction_confidence").alias("mean_confidence"),
        F.avg(F.when(F.col("prediction_direction") == "UP", 1.0).otherwise(0.0)).alias("up_share"),
    )


def watchlist_signals(spark: SparkSession, data_dir: str, list_name: str = "core") -> DataFrame:
    """Signals of one watchlist's symbols.  The list restricts bars before
    scoring: history is per symbol, so the values are unchanged."""
    names = watchlist_symbols(read_table(spark, data_dir, "watchlist"), list_name)
    bars = _bars(spark, data_dir)
    return signals.signal_rows(_wide(spark, data_dir, bars.join(names, "symbol", "left_semi")))


def symbol_overview(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Dashboard summary per stored symbol: bar count, last close and change, and
    the newest trend, anomaly and prediction classes.

    Only each symbol's newest bar is classified, and its signals need only the
    ``size`` bars before it, so just the newest ``size + 1`` scored bars per
    symbol are kept (a map-side group limit) and scored; the warm-up state
    follows from how many of them there are."""
    stored = _stored(spark, data_dir)
    counts = stored.groupBy("symbol").agg(F.count(F.lit(1)).alias("bars"))
    change = serving.latest_close_change(stored)
    newest = Window.partitionBy("symbol").orderBy(F.col("time").desc(), F.col("seq").desc())
    tail = (
        _scored(spark, data_dir)
        .withColumn("_rn", F.row_number().over(newest))
        .filter(F.col("_rn") <= size + 1)
        .drop("_rn")
    )
    latest = (
        signals.score_bars(signals.with_history(tail, size=size, few_bars=True), size=size)
        .withColumn("_rn", F.row_number().over(newest))
        .filter(F.col("_rn") == 1)
        .select("symbol",
                F.col("trend_direction").alias("trend"),
                F.col("anomaly_direction").alias("anomaly"),
                F.col("prediction_direction").alias("prediction"),
                "predicted_price")
    )
    return (
        counts.join(change, "symbol")
        .join(latest, "symbol", "left")
        .select("symbol", "bars", "last_time", "last_close", "change", "trend", "anomaly",
                "prediction", "predicted_price")
    )


def publish_raw(spark: SparkSession, data_dir: str, target=None) -> DataFrame:
    """Append each raw bar to its market's raw topic as a keyed JSON record
    (NULL fields as JSON null, non-finite numbers as bare NaN / Infinity)."""
    records = raw_record(_bars(spark, data_dir), F.col("topic")).select(
        "seq", F.col("_topic").alias("topic"), F.col("_key").alias("key"), F.col("_value").alias("value"))
    target = target or TopicTarget(path=run_dir(spark, "raw-topics"))
    append_records(records, target)
    if target.bootstrap_servers:
        return records
    return read_written(spark, target.path, records.schema)


# Reference SQL (DuckDB dialect) stating what some of the jobs above return,
# over the raw tables registered as views under their own names.  Tests compare
# the Spark jobs with them.

_CLEAN_PREDICATE = """
    symbol IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND coalesce(price > 0, false) AND coalesce(volume >= 0, false) AND coalesce(high >= low, false)"""

_VALIDATE_PREDICATE = """
    coalesce(high >= open - 0.0001 AND high >= close - 0.0001 AND high >= low - 0.0001, false)
    AND coalesce(low <= open + 0.0001 AND low <= close + 0.0001 AND low <= high + 0.0001, false)
    AND coalesce(abs(price - close) < 0.0001, false) AND coalesce(volume > 0, false)"""

CLEAN_BARS_SQL = f"SELECT * FROM market_bars WHERE {_CLEAN_PREDICATE}"

VALIDATE_BARS_SQL = f"SELECT * FROM market_bars WHERE {_VALIDATE_PREDICATE}"

CLOSED_BARS_SQL = "SELECT * FROM market_bars WHERE closed"

ENRICH_BARS_SQL = f"""
SELECT *, high - low AS price_range, abs(close - open) AS body_size,
       CASE WHEN isnan(open) OR isnan(close) THEN 'NaN'::DOUBLE ELSE high - greatest(open, close) END AS upper_shadow,
       CASE WHEN isnan(open) OR isnan(close) THEN 'NaN'::DOUBLE ELSE least(open, close) - low END AS lower_shadow,
       CASE WHEN isnan(open) OR isnan(close) THEN false ELSE close > open END AS is_bullish
FROM market_bars WHERE {_CLEAN_PREDICATE} AND {_VALIDATE_PREDICATE}"""

QUALITY_DROP_REPORT_SQL = """
SELECT market, outcome, count(*) AS bars FROM (
  SELECT market, CASE
    WHEN NOT (symbol IS NOT NULL AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL
              AND NOT isnan(high) AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL
              AND NOT isnan(close)) THEN 'clean_missing'
    WHEN NOT coalesce(price > 0, false) THEN 'clean_price'
    WHEN NOT coalesce(volume >= 0, false) THEN 'clean_volume'
    WHEN NOT coalesce(high >= low, false) THEN 'clean_range'
    WHEN NOT coalesce(high >= open - 0.0001 AND high >= close - 0.0001 AND high >= low - 0.0001, false)
      THEN 'validate_high'
    WHEN NOT coalesce(low <= open + 0.0001 AND low <= close + 0.0001 AND low <= high + 0.0001, false)
      THEN 'validate_low'
    WHEN NOT coalesce(abs(price - close) < 0.0001, false) THEN 'validate_price'
    WHEN NOT coalesce(volume > 0, false) THEN 'validate_volume'
    ELSE 'kept' END AS outcome
  FROM market_bars) GROUP BY market, outcome"""

REPEATED_BAR_MESSAGES_SQL = """
SELECT min(seq) AS first_seq, max(seq) AS last_seq, symbol, timestamp, count(*) AS copies,
       min(kafka_timestamp) AS first_arrival, max(kafka_timestamp) AS last_arrival
FROM market_bars
GROUP BY symbol, market, timestamp, open, high, low, close, price, volume, trades, vwap, closed, interval
HAVING count(*) >= 2"""

_BAR_TIME = r"""CASE WHEN regexp_matches(timestamp,
      '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
    THEN try_cast(timestamp AS TIMESTAMPTZ) END"""

LIST_SYMBOLS_SQL = f"""
SELECT DISTINCT symbol FROM market_bars
WHERE {_CLEAN_PREDICATE} AND {_VALIDATE_PREDICATE} AND {_BAR_TIME} IS NOT NULL"""

ANOMALY_SIGNALS_SQL = f"""
WITH scored AS (
  SELECT seq, symbol, {_BAR_TIME} AS time, volume, high - low AS price_range
  FROM market_bars
  WHERE {_CLEAN_PREDICATE} AND {_VALIDATE_PREDICATE} AND coalesce(closed, true)
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
), timed AS (SELECT * FROM scored WHERE time IS NOT NULL
), hist AS (
  SELECT *,
    count(*) OVER w AS n,
    avg(volume) OVER w AS av, avg(price_range) OVER w AS ar
  FROM timed
  WINDOW w AS (PARTITION BY symbol ORDER BY time, seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
), ratios AS (
  SELECT *, CASE WHEN av > 0 THEN volume / av ELSE 0 END AS vr,
            CASE WHEN ar > 0 THEN price_range / ar ELSE 0 END AS pr
  FROM hist
)
SELECT seq, symbol, time,
  CASE WHEN n < 10 THEN 'INSUFFICIENT_DATA' WHEN vr > 3.0 OR pr > 2.5 THEN 'ANOMALY' ELSE 'NORMAL' END AS direction,
  CASE WHEN n < 10 THEN 0.0 ELSE greatest(vr, pr) END AS confidence,
  CASE WHEN n < 10 THEN NULL WHEN vr > 3.0 AND pr > 2.5 THEN 'volume_and_price'
       WHEN vr > 3.0 THEN 'volume' WHEN pr > 2.5 THEN 'price' END AS anomaly_type,
  CASE WHEN n >= 10 THEN vr END AS volume_ratio,
  CASE WHEN n >= 10 THEN pr END AS price_ratio,
  CASE WHEN n >= 10 THEN av END AS average_volume,
  CASE WHEN n >= 10 THEN ar END AS average_price_range,
  CASE WHEN n < 10 THEN CAST(n + 1 AS INTEGER) END AS candles_seen
FROM ratios"""

CANDLE_FEATURES_SQL = """
SELECT *, high - low AS price_range, abs(close - open) AS body_size,
       CASE WHEN open IS NULL OR close IS NULL OR high IS NULL THEN NULL
            WHEN isnan(open) OR isnan(close) THEN 'NaN'::DOUBLE ELSE high - greatest(open, close) END AS upper_shadow,
       CASE WHEN open IS NULL OR close IS NULL OR low IS NULL THEN NULL
            WHEN isnan(open) OR isnan(close) THEN 'NaN'::DOUBLE ELSE least(open, close) - low END AS lower_shadow,
       CASE WHEN open IS NULL OR close IS NULL THEN NULL
            WHEN isnan(open) OR isnan(close) THEN false ELSE close > open END AS is_bullish
FROM market_bars"""

ENRICHED_SQL = f"""(SELECT *, high - low AS price_range, abs(close - open) AS body_size,
       high - greatest(open, close) AS upper_shadow, least(open, close) - low AS lower_shadow,
       close > open AS is_bullish, {_BAR_TIME} AS time
   FROM market_bars WHERE {_CLEAN_PREDICATE} AND {_VALIDATE_PREDICATE})"""

BAR_TABLE_ROWS_SQL = f"""
SELECT seq, time, symbol, market, open, high, low, close, price, volume, trades, vwap,
       price_range, body_size, upper_shadow, lower_shadow, is_bullish, interval
FROM {ENRICHED_SQL}"""

TREND_SIGNALS_SQL = f"""
WITH scored AS (
  SELECT * FROM {ENRICHED_SQL}
  WHERE time IS NOT NULL AND coalesce(closed, true)
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
), r AS (SELECT *, CASE WHEN price_range = 0 THEN 0.0 ELSE body_size / price_range END AS ratio FROM scored)
SELECT seq, symbol, time,
  CASE WHEN price_range = 0 THEN 'NEUTRAL'
       WHEN ratio > 0.7 THEN 'STRONG_' || CASE WHEN is_bullish THEN 'BULLISH' ELSE 'BEARISH' END
       WHEN ratio > 0.4 THEN 'WEAK_' || CASE WHEN is_bullish THEN 'BULLISH' ELSE 'BEARISH' END
       ELSE 'NEUTRAL' END AS direction,
  ratio AS confidence, ratio AS body_ratio, upper_shadow, lower_shadow
FROM r"""

LATEST_CLOSE_CHANGE_SQL = f"""
SELECT symbol, time AS last_time, close AS last_close, close - prev AS change FROM (
  SELECT symbol, time, close,
         lag(close) OVER (PARTITION BY symbol ORDER BY time, seq) AS prev,
         row_number() OVER (PARTITION BY symbol ORDER BY time DESC, seq DESC) AS rn
  FROM {ENRICHED_SQL} WHERE time IS NOT NULL) WHERE rn = 1"""

RECENT_BARS_ALL_SYMBOLS_SQL = f"""
SELECT symbol, seq, recency, time, open, high, low, close, volume FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY time DESC, seq DESC) AS INTEGER) AS recency
  FROM {ENRICHED_SQL} WHERE time IS NOT NULL) WHERE recency <= 60"""

ANOMALOUS_BARS_SQL = f"""
SELECT a.seq, a.symbol, b.market, a.time, b.close, b.volume, b.high - b.low AS price_range,
       a.anomaly_type, a.volume_ratio, a.price_ratio, a.confidence
FROM ({ANOMALY_SIGNALS_SQL}) a JOIN market_bars b USING (seq)
WHERE a.direction = 'ANOMALY'"""

ANOMALY_SUMMARY_BY_SYMBOL_SQL = f"""
SELECT symbol, count(*) AS scored, count(*) FILTER (WHERE direction <> 'INSUFFICIENT_DATA') AS warm,
  count(*) FILTER (WHERE direction = 'ANOMALY' AND anomaly_type = 'volume') AS volume_only,
  count(*) FILTER (WHERE direction = 'ANOMALY' AND anomaly_type = 'price') AS price_only,
  count(*) FILTER (WHERE direction = 'ANOMALY' AND anomaly_type = 'volume_and_price') AS "both",
  CASE WHEN count(*) FILTER (WHERE direction <> 'INSUFFICIENT_DATA') > 0
       THEN (count(*) FILTER (WHERE direction = 'ANOMALY'))::DOUBLE
            / count(*) FILTER (WHERE direction <> 'INSUFFICIENT_DATA') END AS anomaly_share,
  max(confidence) FILTER (WHERE direction <> 'INSUFFICIENT_DATA') AS max_confidence,
  max(time) FILTER (WHERE direction = 'ANOMALY') AS last_anomaly
FROM ({ANOMALY_SIGNALS_SQL}) GROUP BY symbol"""

OUT_OF_ORDER_BARS_SQL = f"""
WITH scored AS (
  SELECT * FROM {ENRICHED_SQL}
  WHERE time IS NOT NULL AND coalesce(closed, true)
    AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close) AND isfinite(volume)
), m AS (
  SELECT seq, symbol, time, kafka_timestamp,
         max(time) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest_before
  FROM scored)
SELECT seq, symbol, time, kafka_timestamp, newest_before,
       (epoch_us(kafka_timestamp) - epoch_us(time)) / 1e6 AS delay_seconds
FROM m WHERE newest_before > time"""

WATCHLIST_BARS_SQL = """
SELECT * FROM market_bars
WHERE symbol IN (SELECT upper(symbol) FROM watchlist WHERE list_name = 'core')"""
