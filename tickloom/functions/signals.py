"""Signal expressions: trend class, anomaly ratios and the rolling regression.

Thresholds are the detectors' defaults and can be overridden per call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trend: body-to-range ratio above these is strong / weak (both tests strict).
STRONG_RATIO = 0.70
WEAK_RATIO = 0.40
# Anomaly: volume and range multiples of the trailing mean that raise a flag.
VOLUME_MULTIPLE = 3.0
RANGE_MULTIPLE = 2.5
# History: bars kept per symbol, and bars needed before scoring starts.
HISTORY_SIZE = 20
WARM_UP = 10
MODEL_NAME = "linear_regression"


def trend_ratio() -> Column:
    return F.when(F.col("price_range") == 0, F.lit(0.0)).otherwise(
        F.col("body_size") / F.col("price_range")
    )


def trend_direction(ratio: Column, strong: float = STRONG_RATIO, weak: float = WEAK_RATIO) -> Column:
    side = F.when(F.col("is_bullish"), F.lit("BULLISH")).otherwise(F.lit("BEARISH"))
    return (
        F.when(F.col("price_range") == 0, F.lit("NEUTRAL"))
        .when(ratio > strong, F.concat(F.lit("STRONG_"), side))
        .when(ratio > weak, F.concat(F.lit("WEAK_"), side))
        .otherwise(F.lit("NEUTRAL"))
    )


def guarded_ratio(value: Column, mean: Column) -> Column:
    return F.when(mean > 0, value / mean).otherwise(F.lit(0.0))


def anomaly_type(volume_ratio: Column, price_ratio: Column,
                 volume_multiple: float = VOLUME_MULTIPLE,
                 range_multiple: float = RANGE_MULTIPLE) -> Column:
    vol = volume_ratio > volume_multiple
    rng = price_ratio > range_multiple
    return (
        F.when(vol & rng, F.lit("volume_and_price"))
        .when(vol, F.lit("volume"))
        .when(rng, F.lit("price"))
    )


def regression_inputs(w: Column, lag: list[Column]) -> tuple[dict[str, Column], list[str]]:
    """Centred closes of the history ``lag[0]`` (one bar back) .. ``lag[w-1]``
    (oldest): z_k = y_k - y0, with y0 the oldest close, 0 beyond the history.

    Returns the ``reg_z_k`` column definitions and their names, to be added in a
    projection of their own so the sums below read each once."""
    y0 = F.when(w > 0, F.element_at(F.array(*lag), w.cast("int")))
    names = [f"reg_z_{k}" for k in range(1, len(lag) + 1)]
    return {"reg_y0": y0}, names


def centred(lag: list[Column], y0: Column) -> dict[str, Column]:
    return {f"reg_z_{k}": F.coalesce(c - y0, F.lit(0.0)) for k, c in enumerate(lag, start=1)}


def regression_sums(w: Column, z: list[Column]) -> dict[str, Column]:
    """Σz, Σz² and Σx·z with x = w - k for the k-th most recent bar (x = 0 oldest).
    A constant history sums to exactly zero and predicts exactly its value."""
    return {
        "reg_sz": sum(z[1:], z[0]),
        "reg_szz": sum((t * t for t in z[1:]), z[0] * z[0]),
        "reg_sxz": sum(((w - k) * t for k, t in enumerate(z, start=1)), F.lit(0.0)),
    }


def regression(w: Column, y0: Column, sz: Column, szz: Column, sxz: Column) -> tuple[Column, Column]:
    """The line's value at x = w, and its in-sample R², from the centred sums.

    predicted = (6·Σxz − 2(w−1)·Σz) / (w(w−1)) + y0;
    R² = (wΣxz − ΣxΣz)² / ((w²(w²−1)/12)·(wΣz² − (Σz)²)), 1.0 for a constant history.
    """
    w = w.cast("double")
    sx = w * (w - 1) / 2
    predicted = (6 * sxz - 2 * (w - 1) * sz) / (w * (w - 1)) + y0
    spread = w * szz - sz * sz
    r2 = F.when(spread <= 0, F.lit(1.0)).otherwise(
        F.pow(w * sxz - sx * sz, 2) / ((w * w * (w * w - 1) / 12) * spread)
    )
    return predicted, r2
