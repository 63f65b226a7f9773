"""Builders for small hand-made bar tables.

Every bar built here is made up for the tests: a base candle of 100 / 110 /
90 / 108 with volume 1000 at 2026-07-02 14:00 UTC, changed per case."""

from __future__ import annotations

from pyspark.sql import types as T

from tickloom.schemas import RAW_BAR_SCHEMA

MARKET_BAR_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("topic", T.StringType()),
     T.StructField("kafka_timestamp", T.TimestampType())] + list(RAW_BAR_SCHEMA.fields)
)


def bar(seq, symbol="AAA", minute=0, o=100.0, h=110.0, l=90.0, c=108.0, v=1000.0, closed=True,
        market="stock", timestamp=None, price=None):
    import datetime as dt

    ts = timestamp if timestamp is not None else (
        dt.datetime(2026, 7, 2, 14, 0) + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ")
    arrival = dt.datetime(2026, 7, 2, 14, 0) + dt.timedelta(minutes=minute, seconds=1)
    return (seq, "raw.stocks", arrival, symbol, market, ts, o, h, l, c, c if price is None else price, v,
            10, 100.0, closed, "1Min")


def bars_df(spark, rows):
    return spark.createDataFrame(rows, MARKET_BAR_SCHEMA)
