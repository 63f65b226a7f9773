"""Per-bar signals: candle trend, volume/range anomaly and a rolling regression.

A symbol's history is its previous min(20, n) scored bars in a total order
(bar time, then a tie-breaker such as arrival number).  All three detectors
read one shared history column, so one shuffle serves them all.  The trend is
stateless; anomaly and prediction wait for ten bars of history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import signals as S
from tickloom.functions.candles import finite
from tickloom.functions.time import parse_bar_time
from tickloom.operators.ordered import short_trailing_window, time_bucket, trailing_window

WARM_UP_DIRECTION = "INSUFFICIENT_DATA"


def scored_bars(enriched: DataFrame) -> DataFrame:
    """Enriched bars the detectors score: not a forming candle, a parsable ISO
    time, and finite prices and volume.  Adds ``time``."""
    return enriched.withColumn("time", parse_bar_time("timestamp")).filter(
        F.coalesce(F.col("closed"), F.lit(True))
        & F.col("time").isNotNull()
        & finite(F.col("open")) & finite(F.col("high")) & finite(F.col("low"))
        & finite(F.col("close")) & finite(F.col("volume"))
    )


def with_history(
    scored: DataFrame,
    order: Sequence[str] = ("time", "seq"),
    bucket: Column | None = None,
    size: int = S.HISTORY_SIZE,
    few_bars: bool = False,
) -> DataFrame:
    """Attach each bar's trailing history statistics: count, volume and range
    sums, and the previous closes (``lag_close_1`` is one bar back).  Set
    ``few_bars`` if the input holds only a bounded few bars of each symbol."""
    statistics = {"size": size, "sums": ["volume", "price_range"], "lags": ["close"]}
    if few_bars:
        return short_trailing_window(scored, "symbol", order, **statistics)
    if bucket is None:
        bucket = time_bucket(order[0])
    return trailing_window(scored, "symbol", order, bucket=bucket, **statistics)


def score_bars(
    bars_with_history: DataFrame,
    strong: float = S.STRONG_RATIO,
    weak: float = S.WEAK_RATIO,
    volume_multiple: float = S.VOLUME_MULTIPLE,
    range_multiple: float = S.RANGE_MULTIPLE,
    warm_up: int = S.WARM_UP,
    size: int = S.HISTORY_SIZE,
    trend: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add every detector's columns to bars carrying history statistics.

    ``trend`` replaces the candle classifier: it maps the body-to-range ratio
    column to a direction column (the default is the strong/weak/neutral rule).
    Built in stages so each intermediate (means, regression sums) is computed
    once per row rather than once per use."""
    classify = trend or (lambda ratio: S.trend_direction(ratio, strong, weak))
    n = F.col("hist_n")
    lags = [F.col(f"lag_close_{k}") for k in range(1, size + 1)]
    first, z_names = S.regression_inputs(n, lags)
    stage0 = bars_with_history.withColumns(first)
    stage0 = stage0.withColumns(S.centred(lags, F.col("reg_y0")))
    stage1 = stage0.withColumns({
        "in_warm_up": n < warm_up,
        "average_volume": F.when(n >= warm_up, F.col("sum_volume") / n),
        "average_price_range": F.when(n >= warm_up, F.col("sum_price_range") / n),
        **S.regression_sums(n, [F.col(z) for z in z_names]),
    })
    predicted, r2 = S.regression(n, F.col("reg_y0"), F.col("reg_sz"), F.col("reg_szz"), F.col("reg_sxz"))
    warm = F.col("in_warm_up")
    stage2 = stage1.withColumns({
        "volume_ratio": F.when(~warm, S.guarded_ratio(F.col("volume"), F.col("average_volume"))),
        "price_ratio": F.when(~warm, S.guarded_ratio(F.col("price_range"), F.col("average_price_range"))),
        "predicted_price": F.when(~warm, predicted),
        "_r2": F.when(~warm, r2),
        "trend_confidence": S.trend_ratio(),
    })
    kind = S.anomaly_type(F.col("volume_ratio"), F.col("price_ratio"), volume_multiple, range_multiple)
    stage3 = stage2.withColumns({
        "anomaly_type": kind,
        "trend_direction": classify(F.col("trend_confidence")),
        "anomaly_direction": F.when(warm, F.lit(WARM_UP_DIRECTION))
        .when(kind.isNotNull(), F.lit("ANOMALY")).otherwise(F.lit("NORMAL")),
        "anomaly_confidence": F.when(warm, F.lit(0.0)).otherwise(
            F.greatest(F.col("volume_ratio"), F.col("price_ratio"))),
        "price_delta": F.col("predicted_price") - F.col("close"),
        "prediction_direction": F.when(warm, F.lit(WARM_UP_DIRECTION))
        .when(F.col("predicted_price") > F.col("close"), F.lit("UP")).otherwise(F.lit("DOWN")),
        "prediction_confidence": F.when(warm, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.col("_r2"))),
        "candles_seen": F.when(warm, (n + 1).cast("int")),
        "window_size": F.when(~warm, n.cast("int")),
    })
    drop = ([f"lag_close_{k}" for k in range(1, size + 1)] + z_names
            + ["reg_y0", "reg_sz", "reg_szz", "reg_sxz", "_r2"])
    return stage3.drop(*drop)


def trend_rows(scored: DataFrame, key: Sequence[str] = ("seq",)) -> DataFrame:
    """Trend signal per bar; needs no history and so no shuffle."""
    ratio = S.trend_ratio()
    return scored.select(
        *key, "symbol", "time",
        S.trend_direction(ratio).alias("direction"),
        ratio.alias("confidence"),
        ratio.alias("body_ratio"),
        "upper_shadow", "lower_shadow",
    )


def anomaly_rows(scored_wide: DataFrame, key: Sequence[str] = ("seq",)) -> DataFrame:
    return scored_wide.select(
        *key, "symbol", "time",
        F.col("anomaly_direction").alias("direction"),
        F.col("anomaly_confidence").alias("confidence"),
        "anomaly_type", "volume_ratio", "price_ratio", "average_volume",
        "average_price_range", "candles_seen",
    )


def prediction_rows(scored_wide: DataFrame, key: Sequence[str] = ("seq",)) -> DataFrame:
    return scored_wide.select(
        *key, "symbol", "time",
        F.col("prediction_direction").alias("direction"),
        F.col("prediction_confidence").alias("confidence"),
        "predicted_price", "price_delta", "window_size", "candles_seen",
    )


def _details(fields: dict[str, Column]) -> Column:
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]), {"ignoreNullFields": "false"})


def signal_rows(scored_wide: DataFrame, key: Sequence[str] = ("seq",),
                keep_warm_up: bool = False) -> DataFrame:
    """One long table: a trend row per bar, and after warm-up an anomaly and a
    prediction row, with ``details`` as JSON text (a missing anomaly type is
    written as JSON null).  Built in one pass with ``inline``."""
    trend = F.struct(
        F.lit("trend").alias("signal_type"),
        F.col("trend_direction").alias("direction"),
        F.col("trend_confidence").alias("confidence"),
        F.lit(None).cast("double").alias("predicted_price"),
        _details({
            "body_ratio": F.col("trend_confidence"),
            "upper_shadow": F.col("upper_shadow"),
            "lower_shadow": F.col("lower_shadow"),
        }).alias("details"),
        F.lit(False).alias("warm"),
    )
    anomaly = F.struct(
        F.lit("anomaly").alias("signal_type"),
        F.col("anomaly_direction").alias("direction"),
        F.col("anomaly_confidence").alias("confidence"),
        F.lit(None).cast("double").alias("predicted_price"),
        _details({
            "current_volume": F.col("volume"),
            "average_volume": F.col("average_volume"),
            "volume_ratio": F.col("volume_ratio"),
            "current_price_range": F.col("price_range"),
            "average_price_range": F.col("average_price_range"),
            "price_ratio": F.col("price_ratio"),
            "anomaly_type": F.col("anomaly_type"),
        }).alias("details"),
        F.col("in_warm_up").alias("warm"),
    )
    prediction = F.struct(
        F.lit("prediction").alias("signal_type"),
        F.col("prediction_direction").alias("direction"),
        F.col("prediction_confidence").alias("confidence"),
        F.col("predicted_price").alias("predicted_price"),
        _details({
            "current_close": F.col("close"),
            "predicted_close": F.col("predicted_price"),
            "price_delta": F.col("price_delta"),
            "window_size": F.col("window_size"),
            "model": F.lit(S.MODEL_NAME),
        }).alias("details"),
        F.col("in_warm_up").alias("warm"),
    )
    rows = scored_wide.select(*key, "time", "symbol", "market",
                              F.inline(F.array(trend, anomaly, prediction)))
    if not keep_warm_up:
        rows = rows.filter(~F.col("warm"))
    return rows.drop("warm")
