"""Price moves worth a look: the day's strongest, those since a symbol was put on a
watchlist, bursts of anomalies, and rises on abnormal volume that were given back.

A symbol's bars are first reduced per UTC day, so that one symbol may hold a large
share of all bars.  What is left, a few rows per symbol and day, is worked on per symbol.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.audit import utc_day
from tickloom.operators.ordered import time_bucket
from tickloom.operators.series import SERIES

START = Window.unboundedPreceding


def daily_movers(scored: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` symbols of every day and market that rose most, and those that fell most, since their day before.

    A symbol's first day, days after a close that is not positive, and days without a
    change are left out.  Equal moves are ordered by symbol."""
    last = F.max_by(F.struct("close", "market"), F.struct("time", "seq")).alias("last")
    days = scored.groupBy("symbol", utc_day(F.col("time")).alias("day")).agg(last).select("symbol", "day", "last.*")
    close, previous = F.col("close"), F.col("previous_close")
    moved = days.withColumn("previous_close", F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))).filter((previous > 0) & (close != previous))
    rated = moved.withColumns({"side": F.when(close > previous, "gainer").otherwise("loser"), "ratio": close / previous})
    strongest = F.when(F.col("side") == "gainer", -F.col("ratio")).otherwise(F.col("ratio"))
    place = F.row_number().over(Window.partitionBy("day", "market", "side").orderBy(strongest, "symbol"))
    return rated.withColumn("position", place).filter(F.col("position") <= top).select(
        "day", "market", "side", "position", "symbol", "close", "previous_close", "ratio")


def since_watched(scored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """How the price of every watchlist entry's symbol has moved since it was added.

    The entry starts at the last bar up to its ``added_at``.  Without such a bar only the
    latest one is shown; without any bar of the symbol, or without a time of the entry, nothing."""
    entries = watchlist.select("entry_id", "list_name", F.upper("symbol").alias("symbol"), "added_at")
    watched = scored.select("symbol", "time", "seq", "close").join(entries.select("symbol").distinct(), "symbol", "left_semi")
    bars = watched.select("symbol", "time", F.lit(False).alias("entry"), "seq", "close", F.struct("time", "seq", "close").alias("bar"))
    added = entries.select("symbol", F.col("added_at").alias("time"), F.lit(True).alias("entry")).filter("time IS NOT NULL").distinct()
    line = bars.unionByName(added, allowMissingColumns=True).withColumn("day", utc_day(F.col("time")))

    # Inside the day of an entry: the last bar before it, and the range of closes after it.
    order = ["time", "entry", "seq"]
    up_to = Window.partitionBy("symbol", "day").orderBy(*order).rowsBetween(START, 0)
    after = Window.partitionBy("symbol", "day").orderBy(*(F.desc(c) for c in order)).rowsBetween(START, 0)
    inside = line.select(
        "symbol", "day", "time", "entry", F.last("bar", ignorenulls=True).over(up_to).alias("start"),
        F.max("close").over(after).alias("high"), F.min("close").over(after).alias("low")).filter("entry")

    # The same over whole days before and after it.
    days = line.groupBy("symbol", "day").agg(F.max("bar").alias("last"), F.max("close").alias("high"), F.min("close").alias("low"))
    symbol = Window.partitionBy("symbol")
    before, later = symbol.orderBy("day").rowsBetween(START, -1), symbol.orderBy(F.desc("day")).rowsBetween(START, -1)
    around = days.select(
        "symbol", "day", F.last("last", ignorenulls=True).over(before).alias("before"), F.max("last").over(symbol).alias("latest"),
        F.max("high").over(later).alias("later_high"), F.min("low").over(later).alias("later_low"))

    found = inside.join(around, ["symbol", "day"]).select(
        "symbol", F.col("time").alias("added_at"), F.coalesce("start", "before").alias("start"), "latest", "high", "low", "later_high", "later_low")
    start, latest = F.col("start.close"), F.col("latest.close")
    return entries.join(found, ["symbol", "added_at"], "left").select(
        "entry_id", "list_name", "symbol", "added_at",
        F.col("start.time").alias("start_time"), start.alias("start_close"), F.col("latest.time").alias("latest_time"), latest.alias("latest_close"),
        F.when(start > 0, latest / start - 1).alias("change"),
        F.when(start.isNotNull(), F.greatest(start, "high", "later_high")).alias("highest_close"),
        F.when(start.isNotNull(), F.least(start, "low", "later_low")).alias("lowest_close"))


def incidents(anomalous: DataFrame, quiet: int = 3600) -> DataFrame:
    """Merge each symbol's anomalous bars into incidents more than ``quiet`` seconds apart.

    Bars are merged per day first; only the days' incidents are merged per symbol.
    Repeated messages of one bar count once."""

    def merged(cases: DataFrame, *within: str) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("started")
        apart = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(order)) > quiet * 1_000_000
        number = F.count_if("apart").over(order.rowsBetween(START, 0))
        return cases.withColumn("apart", apart).withColumn("number", number).groupBy(*within, "number").agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("bars").alias("bars"), F.max("peak_confidence").alias("peak_confidence"))

    at = anomalous.groupBy("symbol", F.col("time").alias("started")).agg(
        F.count_distinct(F.struct("interval")).alias("bars"), F.max("confidence").alias("peak_confidence"))
    daily = merged(at.withColumns({"ended": F.col("started"), "day": utc_day(F.col("started"))}), "symbol", "day")
    return merged(daily.drop("number"), "symbol").select("symbol", "started", "ended", "bars", "peak_confidence")


def first_fall(close: np.ndarray, high: np.ndarray, start: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each ``start`` the first later place with a close of at most ``level`` (the length, if none), and the greatest high up to there.

    Blocks of closes that all lie above the level are skipped, from large ones to single bars."""
    lows, highs = [close], [high]
    while 2 ** len(lows) <= len(close):
        half = 2 ** (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
        highs.append(np.maximum(highs[-1][:-half], highs[-1][half:]))
    at, peak = start + 1, high[start]
    for k in reversed(range(len(lows))):
        block = np.minimum(at, len(lows[k]) - 1)
        skip = (at == block) & (lows[k][block] > level)
        peak = np.where(skip, np.maximum(peak, highs[k][block]), peak)
        at = at + skip * 2**k
    return at, np.maximum(peak, high[np.minimum(at, len(high) - 1)])


def whole_slices(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut a run of rows so that every slice, which begins at ``place`` 1, stays in one piece; a piece may hold many slices."""
    waiting: list[pd.DataFrame] = []
    for part in parts:
        first = np.flatnonzero(part["place"] == 1)
        if len(first):
            yield pd.concat([*waiting, part.iloc[: first[-1]]], ignore_index=True)
            waiting, part = [], part.iloc[first[-1] :]
        waiting.append(part)
    if waiting:
        yield pd.concat(waiting, ignore_index=True)


def pump_and_dump(bars: DataFrame, horizon: int = 86_400, kinds: Iterable[str] = ("volume", "volume_and_price")) -> DataFrame:
    """Rising bars on abnormal volume (``anomaly_type`` in ``kinds``) after which a close fell back to their open within ``horizon`` seconds.

    Takes one row per bar.  A series is searched in slices of time, each together with
    the slice after it, in which its pumps can end; so no task holds a whole series."""
    own = time_bucket("time", max(horizon, 3600))
    pump = (F.col("close") > F.col("open")) & F.coalesce(F.col("anomaly_type").isin(*kinds), F.lit(False))
    rows = bars.select(
        "seq", *SERIES, F.unix_micros("time").alias("at"), "open", "high", "close", "volume_ratio",
        F.inline(F.array(F.struct(own.alias("slice"), pump.alias("pump")), F.struct((own - 1).alias("slice"), F.lit(False).alias("pump")))))

    def search(part: pd.DataFrame) -> pd.DataFrame:
        start = np.flatnonzero(part["pump"])
        end, peak = first_fall(part["close"].to_numpy(), part["high"].to_numpy(), start, part["open"].to_numpy()[start])
        there = end < len(part)
        start, end, peak = start[there], end[there], peak[there]
        number = np.cumsum(part["place"].to_numpy() == 1)
        own_slice = number[start] == number[end]
        pumps, dumps = (part.iloc[x[own_slice]].reset_index(drop=True) for x in (start, end))
        found = pumps[["seq", *SERIES, "at", "volume_ratio"]].assign(
            start_price=pumps["open"], peak_price=peak[own_slice], dump_seq=dumps["seq"], dump_at=dumps["at"], dump_price=dumps["close"])
        return found[found["dump_at"] - found["at"] <= horizon * 1_000_000]

    schema = ("seq long, symbol string, interval string, at long, volume_ratio double, start_price double, peak_price double, "
              "dump_seq long, dump_at long, dump_price double")
    # Most slices hold no pump; they are left out on the shuffle that the search needs anyway.
    one = Window.partitionBy(*SERIES, "slice").orderBy("at")
    counted = rows.repartition(*SERIES, "slice").withColumns({
        "place": F.row_number().over(one), "pumps": F.count_if("pump").over(one.rowsBetween(START, Window.unboundedFollowing))})
    placed = counted.filter("pumps > 0").drop("pumps").sortWithinPartitions(*SERIES, "slice", "at")
    found = placed.mapInPandas(lambda parts: map(search, whole_slices(parts)), schema)
    return found.select(
        "seq", *SERIES, F.timestamp_micros("at").alias("time"), "volume_ratio", "start_price", "peak_price",
        "dump_seq", F.timestamp_micros("dump_at").alias("dump_time"), "dump_price")
