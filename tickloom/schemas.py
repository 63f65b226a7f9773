"""Column lists and fixed schemas shared by every job.

Bars are always decoded with a declared schema, never an inferred one, so a
malformed record yields NULL fields instead of a different table shape.
"""

from pyspark.sql import types as T

# The thirteen raw bar fields, in the order the vendors' records carry them.
RAW_BAR_FIELDS = [
    "symbol", "market", "timestamp", "open", "high", "low", "close", "price",
    "volume", "trades", "vwap", "closed", "interval",
]

PRICE_FIELDS = ["open", "high", "low", "close", "price", "volume"]

RAW_BAR_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("trades", T.IntegerType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("closed", T.BooleanType()),
    T.StructField("interval", T.StringType()),
])

# The five candle features added by enrichment.
FEATURE_FIELDS = ["price_range", "body_size", "upper_shadow", "lower_shadow", "is_bullish"]

FEATURE_SCHEMA = T.StructType([
    T.StructField("price_range", T.DoubleType()),
    T.StructField("body_size", T.DoubleType()),
    T.StructField("upper_shadow", T.DoubleType()),
    T.StructField("lower_shadow", T.DoubleType()),
    T.StructField("is_bullish", T.BooleanType()),
])

# An enriched bar as published on a clean topic: arrival time, raw fields, features.
ENRICHED_SCHEMA = T.StructType(
    [T.StructField("kafka_timestamp", T.TimestampType())]
    + list(RAW_BAR_SCHEMA.fields)
    + list(FEATURE_SCHEMA.fields)
)

# The stored bar table: seventeen columns.
BAR_TABLE_COLUMNS = [
    "time", "symbol", "market", "open", "high", "low", "close", "price", "volume",
    "trades", "vwap", "price_range", "body_size", "upper_shadow", "lower_shadow",
    "is_bullish", "interval",
]

# The stored signal table: eight columns, details as JSON text.
SIGNAL_COLUMNS = [
    "time", "symbol", "market", "signal_type", "direction", "confidence",
    "predicted_price", "details",
]

# A broker record, as Spark's Kafka source and our file topics present it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# A record of a clean topic kept as files, with the identity of the raw record it came from.
CLEAN_RECORD_SCHEMA = T.StructType([
    T.StructField("source_topic", T.StringType()),
    T.StructField("source_partition", T.IntegerType()),
    T.StructField("source_offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
])

# Topic names of the pipeline.
RAW_STOCK_TOPIC = "raw.stocks"
RAW_CRYPTO_TOPIC = "raw.crypto"
CLEAN_STOCK_TOPIC = "clean.stocks"
CLEAN_CRYPTO_TOPIC = "clean.crypto"
DEAD_LETTER_TOPIC = "unknown"
