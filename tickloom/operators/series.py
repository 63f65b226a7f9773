"""Features of price series: neighbours, running totals and decaying averages of each bar.

A series is one symbol quoted at one interval.  Like the signals' history, its bars
are spread over many tasks by buckets of time (a UTC day by default).  What a bar
needs from earlier or later buckets is a few numbers per bucket, worked out on a
small table and joined back on the buckets' own partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.candles import finite
from tickloom.operators.audit import utc_day
from tickloom.operators.ordered import time_bucket
from tickloom.sinks.upserts import best_rows

SERIES = ["symbol", "interval"]
KEY, BUCKET = "_series", "_bucket"
DAY_SECONDS = 86_400


def one_per_bar(scored: DataFrame) -> DataFrame:
    """Of scored bars with the same symbol, interval and time only the latest message."""
    return best_rows(scored, [*SERIES, "time"], ["seq"])


def _bucketed(bars: DataFrame, key: Sequence[str], seconds: int) -> DataFrame:
    # As a struct the key is never NULL itself, so that joins also match a NULL interval.
    return bars.withColumns({KEY: F.struct(*key), BUCKET: time_bucket("time", seconds)})


def with_neighbours(bars: DataFrame, value: str, key: Sequence[str] = SERIES, seconds: int = DAY_SECONDS) -> DataFrame:
    """Add each bar's place in its series, counted from 0, and ``value`` of the bars before and after it
    (``previous`` and ``following``, NULL at the ends).  Times must differ within a series."""
    rows = _bucketed(bars, key, seconds)
    edges = rows.groupBy(KEY, BUCKET).agg(
        F.count(F.lit(1)).alias("n"), F.min_by(value, "time").alias("first"), F.max_by(value, "time").alias("last"))
    series = Window.partitionBy(KEY).orderBy(BUCKET)
    carried = edges.select(
        KEY, BUCKET, F.coalesce(F.sum("n").over(series.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("last").over(series).alias("_last"), F.lead("first").over(series).alias("_first"))
    inside = Window.partitionBy(KEY, BUCKET).orderBy("time")
    return rows.join(carried, [KEY, BUCKET]).select(
        *bars.columns, (F.col("_before") + F.row_number().over(inside) - 1).alias("place"),
        F.coalesce(F.lag(value).over(inside), "_last").alias("previous"),
        F.coalesce(F.lead(value).over(inside), "_first").alias("following"))


def with_running_totals(bars: DataFrame, values: Mapping[str, Column], key: Sequence[str] = SERIES, seconds: int = DAY_SECONDS) -> DataFrame:
    """Add the sum of each of ``values`` over the series' bars up to and including this one."""
    rows = _bucketed(bars, key, seconds).withColumns(dict(values))
    series = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(KEY, BUCKET).agg(*(F.sum(v).alias(v) for v in values))
    carried = sums.select(KEY, BUCKET, *(F.coalesce(F.sum(v).over(series), F.lit(0.0)).alias(f"_{v}") for v in values))
    inside = Window.partitionBy(KEY, BUCKET).orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(carried, [KEY, BUCKET]).select(*bars.columns, *((F.col(f"_{v}") + F.sum(v).over(inside)).alias(v) for v in values))


def with_decaying_sums(bars: DataFrame, values: Mapping[str, tuple[Column, float]], key: Sequence[str] = SERIES,
                       seconds: int = DAY_SECONDS, most: int = 1_000_000) -> DataFrame:
    """Add, for each of ``values`` (a column and its decay, 0 to 1), the recursion
    ``sum = decay * previous sum + column`` along the series, starting at 0.

    Unrolled, the recursion is a plain running sum of values divided by powers of the
    decay.  It is taken over blocks short enough for these powers, at most ``most``
    bars.  A block then acts on the sum before it as one linear step; the steps, a
    few per series and bucket, are chained, and their results applied to all bars."""
    decays = {v: d for v, (_, d) in values.items()}
    size = min([most, *(int(200 * math.log(10) / -math.log(d)) if d else 1 for d in decays.values() if d < 1)])
    rows = _bucketed(bars, key, seconds).withColumns({v: c for v, (c, _) in values.items()})
    place = F.row_number().over(Window.partitionBy(KEY, BUCKET).orderBy("time")) - 1
    rows = rows.withColumn("_place", place).withColumns({"_block": F.floor(F.col("_place") / size), "_at": F.col("_place") % size})
    inside = Window.partitionBy(KEY, BUCKET, "_block").orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    power = lambda v, exponent: F.pow(F.lit(decays[v]), exponent)
    local = rows.withColumns({v: power(v, F.col("_at")) * F.sum(F.col(v) * power(v, -F.col("_at"))).over(inside) for v in values})
    steps = local.groupBy(KEY, BUCKET, "_block").agg(F.count(F.lit(1)).alias("n"), *(F.max_by(v, "_at").alias(v) for v in values))

    def chain(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values([BUCKET, "_block"], ignore_index=True)
        for v, decay in decays.items():
            before, out = 0.0, []
            for n, last in zip(part["n"], part[v], strict=True):
                out.append(before)
                before = last + before * decay ** n
            part[v] = out
        return part

    plain = steps.select(f"{KEY}.*", BUCKET, "_block", "n", *values)
    chained = plain.groupBy(*key).applyInPandas(chain, plain.schema)
    carried = chained.groupBy(F.struct(*key).alias(KEY), BUCKET).agg(F.sort_array(F.collect_list(F.struct("_block", *values))).alias("_carried"))
    own = F.element_at("_carried", (F.col("_block") + 1).cast("int"))
    return local.join(carried, [KEY, BUCKET]).select(*bars.columns, *((F.col(v) + power(v, F.col("_at") + 1) * own[v]).alias(v) for v in values))


def traded_price() -> Column:
    """The vendor's volume-weighted price where it is usable, else the close."""
    return F.when(finite(F.col("vwap")) & (F.col("vwap") > 0), F.col("vwap")).otherwise(F.col("close"))


def rollup_candles(bars: DataFrame, width: int = 3600) -> DataFrame:
    """Longer candles of ``width`` seconds, counted from UTC midnight, in one map-side pass."""
    if width < 1 or DAY_SECONDS % width:
        raise ValueError(f"{width} seconds do not divide a day")
    start = F.timestamp_micros((time_bucket("time", width) * (width * 1_000_000)).cast("long"))
    return bars.groupBy(*SERIES, start.alias("start")).agg(
        F.min_by("open", "time").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"), F.max_by("close", "time").alias("close"),
        F.sum("volume").alias("volume"), F.sum("trades").alias("trades"),
        (F.sum(traded_price() * F.col("volume")) / F.sum("volume")).alias("vwap"), F.count(F.lit(1)).alias("bars"))


def vwap_drift(bars: DataFrame, seconds: int = 3600) -> DataFrame:
    """How far each close lies from the day's volume-weighted price so far (1: not at all).

    ``seconds`` splits a busy day over tasks."""
    daily = bars.withColumn("day", utc_day(F.col("time")))
    totals = with_running_totals(daily, {"_paid": traded_price() * F.col("volume"), "_traded": F.col("volume")}, [*SERIES, "day"], seconds)
    running = F.col("_paid") / F.col("_traded")
    return totals.withColumn("running_vwap", running).select(
        "seq", *SERIES, "day", "time", "close", "running_vwap", F.when(F.col("running_vwap") > 0, F.col("close") / F.col("running_vwap")).alias("drift"))


def indicators(bars: DataFrame, ema_span: int = 20, rsi_period: int = 14, seconds: int = DAY_SECONDS, most: int = 1_000_000) -> DataFrame:
    """The exponential moving average of each series' closes and its relative strength index.

    The average starts at the first close.  The index starts after ``rsi_period``
    changes, from their plain means, and is NULL before, and while nothing has changed."""
    step, period = 2 / (ema_span + 1), rsi_period
    decay = (period - 1) / period
    placed = with_neighbours(bars.select("seq", *SERIES, "time", "close"), "close")
    change, place = F.col("close") - F.col("previous"), F.col("place")

    def part(gain: Column) -> Column:
        # The first changes are enlarged so that the recursion arrives at their plain mean.
        grown = F.pow(F.lit(decay), place - period) if decay else F.lit(1.0)
        return F.when(place == 0, F.lit(0.0)).otherwise(F.greatest(gain, F.lit(0.0)) / period * F.when(place < period, grown).otherwise(F.lit(1.0)))

    sums = with_decaying_sums(placed, {
        "ema": (F.when(place == 0, F.col("close")).otherwise(F.col("close") * step), 1 - step),
        "_gain": (part(change), decay), "_loss": (part(-change), decay),
    }, seconds=seconds, most=most)
    both = F.col("_gain") + F.col("_loss")
    return sums.select("seq", *SERIES, "time", "close", "ema", F.when((place >= period) & (both > 0), 100 * F.col("_gain") / both).alias("rsi"))


def next_bar_returns(signals: DataFrame) -> DataFrame:
    """How the price moved on the bar after each class of signal.

    Takes one row per bar with the detectors' columns.  Signals without a next bar or
    a positive close, in warm-up, or predicting the close itself are left out."""
    moved = with_neighbours(signals, "close").filter(F.col("following").isNotNull() & (F.col("close") > 0))
    row = lambda kind, counts: F.struct(F.lit(kind).alias("signal_type"), F.col(f"{kind}_direction").alias("direction"), counts.alias("counts"))
    warm = ~F.col("in_warm_up")
    clear = F.abs(F.col("predicted_price") - F.col("close")) > 1e-9 * F.col("close")
    each = moved.select("close", "following", F.inline(F.array(row("trend", F.lit(True)), row("anomaly", warm), row("prediction", warm & clear)))).filter("counts")
    change = F.col("following") / F.col("close") - 1
    return each.groupBy("signal_type", "direction").agg(
        F.count(F.lit(1)).alias("signals"), F.count_if(F.col("following") > F.col("close")).alias("rises"), F.count_if(F.col("following") < F.col("close")).alias("falls"),
        F.avg(change).alias("mean_return"), F.avg(F.abs(change)).alias("mean_abs_return"))
