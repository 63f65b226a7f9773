"""Missing bars: slots of the trading calendar that hold none.

Only filled slots are read.  Gaps follow from the distance between neighbours, and
per day from the first and last filled slot, so no missing slot is ever generated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.time import parse_bar_time
from tickloom.schemas import RAW_CRYPTO_TOPIC, RAW_STOCK_TOPIC

STEPS = {"1s": 1, "1Min": 60, "1m": 60}
DAY_SECONDS = 86_400
#: The stock session, 09:30 to 16:00 at UTC-4, in seconds of the UTC day.
SESSION = (13 * 3600 + 1800, 20 * 3600)
GROUP = ["topic", "symbol", "step_seconds"]


def gap_report(bars: DataFrame) -> DataFrame:
    """Expected, present and missing slots per series and UTC day, and the longest run of missing ones within the day.

    Crypto pairs have slots around the clock, stocks those wholly inside the session
    from Monday to Friday.  Expected are all from a series' first filled slot to its last."""
    seconds = F.floor(F.unix_micros(parse_bar_time("timestamp")) / 1_000_000)
    step = F.coalesce(*(F.when(F.col("interval") == name, F.lit(n)) for name, n in STEPS.items()))
    stock = F.col("topic") == RAW_STOCK_TOPIC
    known = bars.filter(F.col("symbol").isNotNull() & F.coalesce(F.col("closed"), F.lit(True)) & F.col("topic").isin(RAW_STOCK_TOPIC, RAW_CRYPTO_TOPIC))
    placed = known.select("topic", "symbol", step.alias("step_seconds"), F.floor(seconds / DAY_SECONDS).cast("int").alias("day"), (seconds % DAY_SECONDS).alias("second"))
    slot = F.floor(F.col("second") / F.col("step_seconds"))
    first, last = _session(stock, F.col("step_seconds"))
    trading = ~stock | (F.weekday(F.date_from_unix_date("day")) < 5)
    filled = placed.select(*GROUP, "day", slot.alias("slot")).filter(F.col("slot").between(first, last) & trading).distinct()

    before = F.lag("slot").over(Window.partitionBy(*GROUP, "day").orderBy("slot"))
    days = filled.withColumn("gap", F.col("slot") - before - 1).groupBy(*GROUP, "day").agg(
        F.count(F.lit(1)).alias("present"), F.min("slot").alias("low"), F.max("slot").alias("high"), F.coalesce(F.max("gap"), F.lit(0)).alias("inner"))
    ends = days.groupBy(*GROUP).agg(F.min(F.struct("day", "low")).alias("from"), F.max(F.struct("day", "high")).alias("to"))
    # Days without any bar are expected too: a row per day of the calendar, not per slot.
    every = ends.select("*", F.explode(F.sequence("from.day", "to.day")).alias("day")).filter(trading)
    begin = F.when(F.col("day") == F.col("from.day"), F.col("from.low")).otherwise(first)
    end = F.when(F.col("day") == F.col("to.day"), F.col("to.high")).otherwise(last)
    report = every.select(*GROUP, "day", begin.alias("begin"), end.alias("end")).join(days, [*GROUP, "day"], "left")
    expected, present = F.col("end") - F.col("begin") + 1, F.coalesce("present", F.lit(0))
    longest = F.when(F.col("low").isNull(), expected).otherwise(F.greatest("inner", F.col("low") - F.col("begin"), F.col("end") - F.col("high")))
    return report.select(*GROUP, F.date_from_unix_date("day").alias("day"), expected.alias("expected"), present.alias("present"), (expected - present).alias("missing"), longest.alias("longest_gap"))


def _session(stock: Column, step: Column) -> tuple[Column, Column]:
    """The first and last slot of a day."""
    opens, closes = SESSION
    return F.when(stock, F.ceil(F.lit(opens) / step)).otherwise(F.lit(0)), F.floor(F.when(stock, F.lit(closes)).otherwise(F.lit(DAY_SECONDS)) / step) - 1
