"""Candle features and the two bar-quality rule sets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validation tolerance for prices that contradict each other.
TOLERANCE = 0.0001


def _null_safe_max(a: Column, b: Column) -> Column:
    # greatest() skips NULLs; a feature of a NULL operand must stay NULL.
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(a, b))


def _null_safe_min(a: Column, b: Column) -> Column:
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).otherwise(F.least(a, b))


def feature_columns() -> dict[str, Column]:
    """The five candle features of a bar with open, high, low and close.

    A NULL operand gives NULL; NaN operands give NaN, and ``is_bullish`` is
    false when either price is NaN (IEEE comparison, not Spark's NaN ordering).
    """
    o, h, l, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    top = _null_safe_max(o, c)
    bottom = _null_safe_min(o, c)
    either_nan = F.isnan(o) | F.isnan(c)
    null_d = F.lit(None).cast("double")

    def shadow(edge: Column, value: Column) -> Column:
        # NULL beats NaN: any missing operand leaves the feature missing.
        missing = o.isNull() | c.isNull() | edge.isNull()
        return F.when(missing, null_d).when(either_nan, F.lit(float("nan"))).otherwise(value)

    return {
        "price_range": h - l,
        "body_size": F.abs(c - o),
        "upper_shadow": shadow(h, h - top),
        "lower_shadow": shadow(l, bottom - l),
        "is_bullish": F.when(either_nan & o.isNotNull() & c.isNotNull(), F.lit(False)).otherwise(c > o),
    }


def _present(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def clean_rule_columns() -> dict[str, Column]:
    """Cleaning rules, in order; each column is true when the bar passes the rule
    and false or NULL when it fails (a NULL comparison is a failure).

    Spark orders NaN above every number, so a NaN price or volume passes
    ``> 0`` / ``>= 0``.  That is spelled out with ``isnan``, which also keeps
    these comparisons out of Parquet row-group pruning: file statistics leave
    NaN out of their min/max and could otherwise skip a group holding NaN rows.
    """
    price, volume = F.col("price"), F.col("volume")
    return {
        "clean_missing": F.col("symbol").isNotNull()
        & _present(F.col("open")) & _present(F.col("high"))
        & _present(F.col("low")) & _present(F.col("close")),
        "clean_price": (price > 0) | F.isnan(price),
        "clean_volume": (volume >= 0) | F.isnan(volume),
        "clean_range": F.col("high") >= F.col("low"),
    }


def validate_rule_columns(tolerance: float = TOLERANCE) -> dict[str, Column]:
    """Validation rules, in order, with tolerance ``t``; true when the bar passes,
    false or NULL when it fails."""
    t = F.lit(tolerance)
    o, h, l, c, p, v = (F.col(n) for n in ("open", "high", "low", "close", "price", "volume"))
    return {
        "validate_high": (h >= o - t) & (h >= c - t) & (h >= l - t),
        "validate_low": (l <= o + t) & (l <= c + t) & (l <= h + t),
        "validate_price": F.abs(p - c) < t,
        "validate_volume": (v > 0) | F.isnan(v),
    }


def all_rules(tolerance: float = TOLERANCE) -> dict[str, Column]:
    rules = dict(clean_rule_columns())
    rules.update(validate_rule_columns(tolerance))
    return rules


def finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
