"""Broker records: decoding raw topics, the bar contract, and clean-topic routing.

An envelope is a record as Spark's Kafka source presents it: ``key`` and
``value`` bytes plus ``topic``, ``partition``, ``offset`` and ``timestamp``.
The same operators serve a batch read of stored records and a stream.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import json as J
from tickloom.functions.records import json_object, utf8
from tickloom.schemas import (
    CLEAN_CRYPTO_TOPIC,
    CLEAN_STOCK_TOPIC,
    DEAD_LETTER_TOPIC,
    FEATURE_FIELDS,
    PRICE_FIELDS,
    RAW_BAR_FIELDS,
    RAW_BAR_SCHEMA,
)

# Keys every bar record must carry, in the order the contract checks them.
CONTRACT_KEYS = ["symbol", "market", "timestamp", "open", "high", "low", "close", "price", "volume", "interval"]
RAW_DOUBLE_FIELDS = ["open", "high", "low", "close", "price", "volume", "vwap"]
ENRICHED_DOUBLE_FIELDS = RAW_DOUBLE_FIELDS + ["price_range", "body_size", "upper_shadow", "lower_shadow"]
UNKNOWN_KEY = "UNKNOWN"


def _value_text() -> Column:
    return F.col("value").cast("string")


def parse_bars(envelopes: DataFrame) -> DataFrame:
    """Decode envelope values against the fixed raw bar schema.

    A field that is absent, null or of the wrong JSON type becomes NULL while
    the others keep their values; records without a symbol (broken JSON,
    non-objects) are dropped.  Repeated messages stay."""
    # The reader takes the texts "NaN" and "Infinity" for numbers; a number sent as text is NULL.
    text = _value_text()
    doubles = "|".join(f.name for f in RAW_BAR_SCHEMA.fields if f.dataType.typeName() == "double")
    without = F.regexp_replace(text, rf'"({doubles})"(\s*):\s*"[^"\\]*"', '"$1"$2:null')
    taken = reduce(or_, [text.contains(end) for end in ('NaN"', 'Infinity"', 'INF"', '""')])
    data = F.from_json(F.when(taken, without).otherwise(text), RAW_BAR_SCHEMA)
    decoded = envelopes.select(
        "topic", "partition", "offset", F.col("timestamp").alias("kafka_timestamp"), J.fields_once(data)
    ).filter(F.col("symbol").isNotNull())
    # Spark's JSON reader renders a bare NaN / Infinity token in a string field
    # with quotes; keep the token's own text instead.
    tokens = ['"NaN"', '"Infinity"', '"-Infinity"']
    return decoded.withColumns({
        c: F.when(F.col(c).isin(*tokens), F.regexp_replace(F.col(c), '"', "")).otherwise(F.col(c))
        for c in ["symbol", "market", "timestamp", "interval"]
    })


def _parsed_object(text: Column) -> Column:
    # JSON has no NaN or Infinity: a record with such a bare token is no object.
    return J.parse_variant(text)


def _stage_fields(df: DataFrame, keys) -> DataFrame:
    """Parse each value once and pull the named keys out as VARIANT columns, so
    later rules reference columns instead of re-parsing the text."""
    staged = df.withColumn("_v", _parsed_object(_value_text()))
    return staged.withColumns({f"_f_{k}": J.field(F.col("_v"), k) for k in keys})


def contract_reason(v: Column) -> Column:
    """The first bar-contract rule a parsed record breaks, or NULL.

    Shape (every key present; a key holding null counts as present), then type
    (prices and volume are JSON numbers; symbol and timestamp non-empty
    strings), then logic without tolerance."""
    def fld(key: str) -> Column:
        return F.col(f"_f_{key}")

    checks: list[tuple[Column, str]] = [(~J.is_object(v), "not_object")]
    for key in CONTRACT_KEYS:
        checks.append((fld(key).isNull(), f"missing:{key}"))
    for key in ["open", "high", "low", "close", "price", "volume"]:
        checks.append((~J.is_json_number(fld(key)), f"type:{key}"))
    for key in ["symbol", "timestamp"]:
        text = J.as_string(fld(key))
        checks.append((~(J.is_json_string(fld(key)) & (F.length(text) > 0)), f"type:{key}"))
    num = {k: F.try_variant_get(fld(k), "$", "double") for k in ["open", "high", "low", "close", "price", "volume"]}
    checks += [
        (num["high"] < num["low"], "high_below_low"),
        ((num["high"] < num["open"]) | (num["high"] < num["close"]), "high_below_open_close"),
        ((num["low"] > num["open"]) | (num["low"] > num["close"]), "low_above_open_close"),
        (num["volume"] < 0, "negative_volume"),
        (num["price"] <= 0, "price_not_positive"),
    ]
    reason = F.lit(None).cast("string")
    for failed, name in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def check_contract(envelopes: DataFrame) -> DataFrame:
    """Flag every record: ``is_valid`` and the first failing rule as ``reject_reason``."""
    staged = _stage_fields(envelopes, CONTRACT_KEYS).withColumn("_reason", contract_reason(F.col("_v")))
    reason = F.col("_reason")
    return staged.select(
        "topic", "partition", "offset", reason.isNull().alias("is_valid"), reason.alias("reject_reason")
    )


def quarantine(envelopes: DataFrame) -> DataFrame:
    """Rejected records with their reason, ready for a dead-letter table."""
    staged = _stage_fields(envelopes, CONTRACT_KEYS)
    judged = J.pinned(staged, envelopes.columns, {"reject_reason": contract_reason(F.col("_v"))})
    return judged.filter(F.col("reject_reason").isNotNull())


def contract_reject_counts(envelopes: DataFrame) -> DataFrame:
    """Records per topic by first failing rule (NULL for valid records)."""
    return check_contract(envelopes).groupBy("topic", "reject_reason").agg(F.count(F.lit(1)).alias("records"))


def _integral(d: Column) -> Column:
    return d == F.floor(d)


def conform_bars(envelopes: DataFrame) -> DataFrame:
    """Coerce records to the typed bar: required strings and numbers (numeric
    text allowed), optional trades, vwap and features; high >= low."""
    keys = ["symbol", "market", "timestamp", *PRICE_FIELDS, "trades", "vwap",
            "price_range", "body_size", "upper_shadow", "lower_shadow", "is_bullish"]
    staged = _stage_fields(envelopes, keys)
    v = F.col("_v")

    def fld(key: str) -> Column:
        return F.col(f"_f_{key}")

    def optional_number(key: str) -> tuple[Column, Column]:
        f = fld(key)
        val = J.number_or_numeric_text(f)
        ok = f.isNull() | J.is_json_null(f) | val.isNotNull()
        return val, ok

    strings = {k: F.when(J.is_json_string(fld(k)), J.as_string(fld(k)))
               for k in ["symbol", "market", "timestamp"]}
    numbers = {k: J.number_or_numeric_text(fld(k)) for k in PRICE_FIELDS}
    tf = fld("trades")
    t_num = F.when(J.is_json_number(tf), F.try_variant_get(tf, "$", "double")).when(
        J.is_json_string(tf) & J.is_integral_text(J.as_string(tf)), J.as_string(tf).try_cast("double"))
    trades_ok = tf.isNull() | J.is_json_null(tf) | (t_num.isNotNull() & _integral(t_num))
    vwap, vwap_ok = optional_number("vwap")
    feats = {k: optional_number(k) for k in ["price_range", "body_size", "upper_shadow", "lower_shadow"]}
    bf = fld("is_bullish")
    bull = F.when(F.coalesce(J.type_name(bf) == "BOOLEAN", F.lit(False)), F.try_variant_get(bf, "$", "boolean")) \
        .when(J.is_json_string(bf), J.as_string(bf).try_cast("boolean"))
    bull_ok = bf.isNull() | J.is_json_null(bf) | bull.isNotNull()
    conforms = (
        J.is_object(v)
        & strings["symbol"].isNotNull() & strings["market"].isNotNull() & strings["timestamp"].isNotNull()
        & F.coalesce(F.array_min(F.array(*[c.isNotNull() for c in numbers.values()])), F.lit(False))
        & trades_ok & vwap_ok & bull_ok
        & F.array_min(F.array(*[ok for _, ok in feats.values()]))
        & F.coalesce(numbers["high"] >= numbers["low"], F.lit(False))
    )
    derived = {"_ok": conforms, **strings, **numbers, "trades": t_num.try_cast("int"), "vwap": vwap,
               **{k: c for k, (c, _) in feats.items()}, "is_bullish": bull}
    return J.pinned(staged, ["topic", "partition", "offset"], derived).filter(F.col("_ok")).drop("_ok")


def clean_topic(market: Column, dead_letter: str = DEAD_LETTER_TOPIC) -> Column:
    return (
        F.when(market == "stock", F.lit(CLEAN_STOCK_TOPIC))
        .when(market == "crypto", F.lit(CLEAN_CRYPTO_TOPIC))
        .otherwise(F.lit(dead_letter))
    )


ENRICHED_RECORD_FIELDS = ["kafka_timestamp"] + RAW_BAR_FIELDS + FEATURE_FIELDS


def route_bars(enriched: DataFrame, dead_letter: str = DEAD_LETTER_TOPIC) -> DataFrame:
    """Keyed JSON records for the clean topic of each bar's market; other markets
    go to the ``dead_letter`` topic.  NULL fields are omitted from the JSON."""
    return enriched.select(
        F.col("topic").alias("source_topic"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        clean_topic(F.col("market"), dead_letter).alias("topic"),
        F.col("symbol").alias("key"),
        json_object(ENRICHED_RECORD_FIELDS, keep_nulls=False, double_fields=ENRICHED_DOUBLE_FIELDS).alias("value"),
    )


def routing_audit(routed: DataFrame) -> DataFrame:
    """Routed records in total, per topic, and per (topic, market read back from
    the JSON), in one rollup pass."""
    market = F.from_json(F.col("value").cast("string"), "market string")["market"]  # takes a bare NaN beside it
    rolled = routed.select("topic", market.alias("market")).rollup("topic", "market").agg(
        F.count(F.lit(1)).alias("records"), F.grouping_id().alias("_gid")
    )
    return rolled.select(
        F.when(F.col("_gid") == 3, F.lit("total")).when(F.col("_gid") == 1, F.lit("topic"))
        .otherwise(F.lit("topic_market")).alias("level"),
        "topic", "market", "records",
    )


def raw_record(bars: DataFrame, topic: Column, keep_nulls: bool = True) -> DataFrame:
    """A raw bar as a broker record: key is the symbol ('UNKNOWN' when missing),
    value the JSON of the thirteen raw fields."""
    return bars.select(
        "*",
        topic.alias("_topic"),
        utf8(F.coalesce(F.col("symbol"), F.lit(UNKNOWN_KEY))).alias("_key"),
        utf8(json_object(RAW_BAR_FIELDS, keep_nulls=keep_nulls, double_fields=RAW_DOUBLE_FIELDS)).alias("_value"),
    )
