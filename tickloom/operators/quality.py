"""Bar cleaning, validation and candle features.

Cleaning drops bars that cannot be priced; validation drops bars whose prices
contradict each other beyond a small tolerance or that traded nothing.  The
rules are plain column predicates, so Catalyst merges them into one filter and
pushes what it can into the scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.candles import (
    TOLERANCE,
    all_rules,
    clean_rule_columns,
    feature_columns,
    validate_rule_columns,
)


def _all_true(rules):
    return reduce(lambda a, b: a & b, rules.values())


def clean_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with symbol and prices present, price > 0, volume >= 0 and high >= low."""
    return bars.filter(_all_true(clean_rule_columns()))


def validate_bars(bars: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Keep bars whose high and low bound the other prices within ``tolerance``,
    whose price matches the close and whose volume is positive."""
    return bars.filter(_all_true(validate_rule_columns(tolerance)))


def candle_features(bars: DataFrame) -> DataFrame:
    """Add price_range, body_size, upper_shadow, lower_shadow and is_bullish."""
    return bars.withColumns(feature_columns())


def enrich_bars(bars: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """The bar stream's transform: clean, validate, then add candle features."""
    return bars.transform(clean_bars).transform(validate_bars, tolerance).transform(candle_features)


def quality_outcome(tolerance: float = TOLERANCE):
    """A column naming the first rule a bar fails, or 'kept'."""
    rules = all_rules(tolerance)
    outcome = F.lit("kept")
    for name, passes in reversed(list(rules.items())):
        # Here a NULL comparison must read as a failure, not as unknown.
        outcome = F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)).otherwise(outcome)
    return outcome


def quality_drop_report(bars: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Per market, how many bars each cleaning or validation rule dropped first,
    and how many were kept.  One partial-aggregated pass over the bars."""
    return (
        bars.select("market", quality_outcome(tolerance).alias("outcome"))
        .groupBy("market", "outcome")
        .agg(F.count(F.lit(1)).alias("bars"))
    )
