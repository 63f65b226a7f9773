"""Vendor feeds: socket frames to raw bar records, and feed-level filters.

The stock vendor sends JSON arrays of mixed items (bars, trades, quotes,
status); the crypto vendor sends one kline object per frame, wrapped in a
combined-stream envelope.  Frames are parsed once to VARIANT, which keeps
``T`` and ``t`` apart, tells an absent key from a null one, and lets one bad
item drop without losing the rest of its frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import json as J
from tickloom.functions.time import iso_utc_text_from_millis, parse_bar_time, wall_clock
from tickloom.schemas import RAW_BAR_FIELDS

STOCK_SOURCE = "stock"
CRYPTO_SOURCE = "crypto"
STOCK_INTERVAL = "1Min"


PRICES = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}


def _stock_bars(frames: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Every bar item (``T`` 'b') of every stock frame that is a JSON array, with its
    position and the decoded bar fields (NULL where a field is unusable).
    The frame text is carried to every item only when ``keep_payload``."""
    carried = ["frame_id", "received_at"] + (["payload"] if keep_payload else [])
    parsed = frames.select(*carried, J.parse_variant(F.col("payload")).alias("_v"))
    arr = F.try_variant_get(F.col("_v"), "$", "array<variant>")  # NULL unless the frame is an array
    item = F.col("item")
    items = parsed.select(*carried, F.posexplode(arr).alias("item_pos", "item")).filter(J.text_at(item, "T") == "b")
    # Column names are case-insensitive, so the fields get names of their own.
    read = {**PRICES, "symbol": "S", "timestamp": "t", "trades": "n", "vwap": "vw"}
    items = items.select(*carried, "item_pos", "item", *[J.text_at(item, key).alias(f"_t_{name}") for name, key in read.items()])
    text = {name: F.col(f"_t_{name}") for name in read}
    items = items.withColumns({f"_p_{name}": J.number_from_text(text[name], item, read[name]) for name in (*PRICES, "trades", "vwap")})
    number = {name: F.col(f"_p_{name}") for name in (*PRICES, "trades", "vwap")}
    absent = lambda name: text[name].isNull() & J.field(item, read[name]).isNull()
    usable = (
        ~absent("symbol") & ~absent("timestamp")
        & number["open"].isNotNull() & number["high"].isNotNull() & number["low"].isNotNull()
        & number["close"].isNotNull() & number["volume"].isNotNull()
        & (number["trades"].isNotNull() | absent("trades"))
        & (number["vwap"].isNotNull() | absent("vwap"))
    )
    # Constants are added last: Spark then compiles what follows the decoding as a method of its own.
    # The JVM does not compile methods above 8,000 bytes, and is several times slower without.
    return J.pinned(items, carried, {
        "item_pos": F.col("item_pos").cast("int"),
        "usable": usable,
        "symbol": text["symbol"],
        "timestamp": text["timestamp"],
        "open": number["open"], "high": number["high"], "low": number["low"],
        "close": number["close"], "price": number["close"], "volume": number["volume"],
        "trades": F.when(text["trades"].isNull(), F.lit(0)).otherwise(number["trades"].try_cast("int")),
        "vwap": F.when(text["vwap"].isNull(), F.lit(0.0)).otherwise(number["vwap"]),
    }).withColumns({"market": F.lit(STOCK_SOURCE), "closed": F.lit(True), "interval": F.lit(STOCK_INTERVAL)})


def normalize_stock_frames(frames: DataFrame) -> DataFrame:
    """Stock socket frames to raw bars: one row per usable bar item (``T`` 'b').

    Missing ``n``/``vw`` default to 0; a present but null or non-numeric one
    drops the item, as does a missing price, ``S`` or ``t``.  Numeric text such
    as "5.96" reads as a number."""
    return _stock_bars(frames).filter("usable").select(
        "frame_id", "received_at", "item_pos", *RAW_BAR_FIELDS
    )


def _crypto_frames(frames: DataFrame) -> DataFrame:
    v = F.col("_v")
    read = {name: f"data.k.{key}" for name, key in {**PRICES, "symbol": "s", "trades": "n", "interval": "i"}.items()}
    staged = frames.select("frame_id", "received_at", "payload", J.parse_variant(F.col("payload")).alias("_v"))
    staged = staged.select("*", *[J.text_at(v, path).alias(f"_t_{name}") for name, path in read.items()],
                           J.field(v, "data.k.t").alias("_start"), J.field(v, "data.k.x").alias("_closed"))
    text = {name: F.col(f"_t_{name}") for name in read}
    start, closed = F.col("_start"), F.col("_closed")
    staged = staged.withColumns({
        **{f"_p_{name}": J.number_from_text(text[name], v, read[name]) for name in PRICES},
        "_trades": F.when(J.is_integral_text(text["trades"]), text["trades"].try_cast("int")),
        "_start": F.when(J.is_json_number(start), F.try_variant_get(start, "$", "bigint")),
        "_closed": F.when(J.type_name(closed) == "BOOLEAN", F.try_variant_get(closed, "$", "boolean")),
    })
    price = {name: F.col(f"_p_{name}") for name in PRICES}
    present = lambda name: text[name].isNotNull() | J.field(v, read[name]).isNotNull()
    usable = (
        start.isNotNull() & F.col("_trades").isNotNull() & closed.isNotNull()
        & price["open"].isNotNull() & price["high"].isNotNull() & price["low"].isNotNull()
        & price["close"].isNotNull() & price["volume"].isNotNull()
        & present("symbol") & present("interval")
    )
    return J.pinned(staged, ["frame_id", "received_at", "payload"], {
        "is_json": v.isNotNull(),
        "is_kline": F.coalesce(J.text_at(v, "data.e") == "kline", F.lit(False)),
        "usable": usable,
        "symbol": text["symbol"],
        "market": F.lit(CRYPTO_SOURCE),
        "timestamp": iso_utc_text_from_millis(start),
        "open": price["open"], "high": price["high"], "low": price["low"],
        "close": price["close"], "price": price["close"], "volume": price["volume"],
        "trades": F.col("_trades"),
        "vwap": F.lit(None).cast("double"),
        "closed": closed,
        "interval": text["interval"],
    })


def normalize_crypto_frames(frames: DataFrame) -> DataFrame:
    """Crypto kline frames to raw bars: at most one row per frame.  Forming
    candles (``x`` false) are kept; ``closed_bars`` drops them."""
    return _crypto_frames(frames).filter(F.col("is_kline") & F.col("usable")).select(
        "frame_id", "received_at", F.lit(0).alias("item_pos"), *RAW_BAR_FIELDS
    )


def merge_feeds(stock_bars: DataFrame, crypto_bars: DataFrame) -> DataFrame:
    """One raw bar set from both feeds (UNION ALL: repeats stay)."""
    return stock_bars.withColumn("source", F.lit(STOCK_SOURCE)).unionByName(
        crypto_bars.withColumn("source", F.lit(CRYPTO_SOURCE))
    ).select("source", "frame_id", "item_pos", "received_at", *RAW_BAR_FIELDS)


def frame_rejects(stock_frames: DataFrame, crypto_frames: DataFrame) -> DataFrame:
    """Frames and bar items that yield no bar, with the reason, for quarantine."""
    not_array = stock_frames.filter(
        F.try_variant_get(J.parse_variant(F.col("payload")), "$", "array<variant>").isNull()).select(
        F.lit(STOCK_SOURCE).alias("source"), "frame_id",
        F.lit(None).cast("int").alias("item_pos"), F.lit("not_array").alias("reason"), "payload",
    )
    bad_items = _stock_bars(stock_frames, keep_payload=True).filter(~F.col("usable")).select(
        F.lit(STOCK_SOURCE).alias("source"), "frame_id", "item_pos",
        F.lit("bad_item").alias("reason"), "payload",
    )
    crypto = _crypto_frames(crypto_frames).filter(~(F.col("is_kline") & F.col("usable"))).select(
        F.lit(CRYPTO_SOURCE).alias("source"), "frame_id", F.lit(None).cast("int").alias("item_pos"),
        F.when(~F.col("is_json"), F.lit("bad_json"))
        .when(~F.col("is_kline"), F.lit("not_kline"))
        .otherwise(F.lit("bad_item")).alias("reason"),
        "payload",
    )
    return not_array.unionByName(bad_items).unionByName(crypto)


def closed_bars(bars: DataFrame, keep_open: bool = False) -> DataFrame:
    """Drop candles still forming (closed false or unknown) unless ``keep_open``."""
    return bars if keep_open else bars.filter(F.col("closed") == F.lit(True))


def watchlist_symbols(watchlist: DataFrame, list_name: str = "core") -> DataFrame:
    """The upper-cased symbols of one named list (white space kept, so a padded
    entry matches nothing).  An empty list is an error, not an empty feed."""
    names = (
        watchlist.filter(F.col("list_name") == F.lit(list_name))
        .select(F.upper("symbol").alias("symbol"))
        .distinct()
    )
    if names.isEmpty():
        raise ValueError(f"watchlist {list_name!r} has no symbols")
    return names


def market_hours(bars: DataFrame, zone: str = "-04:00",
                 open_at: str = "09:30:00", close_at: str = "16:00:00") -> DataFrame:
    """Bars whose start time, seen in ``zone``, falls Monday to Friday between
    ``open_at`` and ``close_at`` inclusive.  Adds the parsed ``time``; bars
    without one are dropped.  Holidays are not considered."""
    session_zone = bars.sparkSession.conf.get("spark.sql.session.timeZone")
    with_time = bars.withColumn("time", parse_bar_time("timestamp"))
    local = wall_clock(F.col("time"), zone, session_zone)
    clock = F.date_format(local, "HH:mm:ss.SSSSSS")
    return with_time.filter(
        F.col("time").isNotNull()
        & (F.weekday(local) < 5)
        & (clock >= F.lit(open_at + ".000000"))
        & (clock <= F.lit(close_at + ".000000"))
    )
