import datetime as dt
import re

import pytest

from tickloom.operators import feeds, quality

T0 = dt.datetime(2026, 7, 2, 14, 0, 1)

# Vendor frames below are made up for the tests.
STOCK_FRAMES = [
    (1, '[{"T":"success"},'
        '{"T":"b","S":"AAA","t":"2026-07-02T14:00:00Z","o":100,"h":110,"l":90,"c":108,"v":1000},'
        '{"T":"b","S":"BBB","t":"2026-07-02T14:00:00Z"}]'),
    (2, '[{"T":"b","S":"CCC","t":"2026-07-02T14:01:00Z","o":"5.96","h":6,"l":5.9,"c":6,"v":10,"n":7.9,"vw":5.95},'
        '{"T":"b","S":"DDD","t":"2026-07-02T14:01:00Z","o":1,"h":1,"l":1,"c":1,"v":1,"n":null},'
        '{"T":"b","S":"EEE","t":null,"o":1,"h":1,"l":1,"c":"n/a","v":1},'
        '{"T":"b","S":"FFF","t":null,"o":1,"h":1,"l":1,"c":1,"v":1},'
        '{"T":"t","S":"GGG"}, 5]'),
    (3, 'ping'),
    (4, '{"T":"b","S":"HHH"}'),
    (5, '[{"T":"b","S":"AAA","t":"2026-07-02T14:00:00Z","o":100,"h":110,"l":90,"c":108,"v":1000'),
]

CRYPTO_FRAMES = [
    (10, '{"data":{"e":"kline","k":{"s":"AAAUSDT","t":1783000800000,"i":"1m",'
         '"o":"100","h":"110","l":"90","c":"108","v":"12.5","n":42,"x":true}}}'),
    (11, '{"data":{"e":"kline","k":{"s":"AAAUSDT","t":1783000800250,"i":"1s",'
         '"o":"100","h":"110","l":"90","c":"108","v":"12.5","n":42,"x":false}}}'),
    (12, '{"data":{"e":"24hrTicker","k":{}}}'),
    (13, '{"result":null,"id":4}'),
    (14, '{"data":{"e":"kline","k":{"s":"AAAUSDT","t":"1783000800000","i":"1m",'
         '"o":"100","h":"110","l":"90","c":"108","v":"12.5","n":42,"x":true}}}'),
    (15, '{"data":{"e":"kline","k":{"s":"AAAUSDT","t":1783000800000,"i":"1m",'
         '"o":"x","h":"110","l":"90","c":"108","v":"12.5","n":42,"x":true}}}'),
    (16, '{"data":{"e":"kline"'),
    (17, '{"e":"kline","k":{"s":"AAAUSDT","t":1783000800000,"i":"1m",'
         '"o":"100","h":"110","l":"90","c":"108","v":"12.5","n":42,"x":true}}'),
]


@pytest.fixture(scope="module")
def frames(spark):
    schema = "frame_id long, received_at timestamp, payload string"
    stock = spark.createDataFrame([(i, T0, p) for i, p in STOCK_FRAMES], schema)
    crypto = spark.createDataFrame([(i, T0, p) for i, p in CRYPTO_FRAMES], schema)
    return stock, crypto


def test_stock_frames(frames):
    rows = {(r.frame_id, r.item_pos): r for r in feeds.normalize_stock_frames(frames[0]).collect()}
    assert set(rows) == {(1, 1), (2, 0), (2, 3)}
    a = rows[(1, 1)]
    assert (a.symbol, a.market, a.timestamp, a.close, a.price, a.trades, a.vwap, a.closed, a.interval) == (
        "AAA", "stock", "2026-07-02T14:00:00Z", 108.0, 108.0, 0, 0.0, True, "1Min")
    c = rows[(2, 0)]
    assert (c.open, c.trades, c.vwap) == (5.96, 7, 5.95)
    assert rows[(2, 3)].timestamp is None


def test_crypto_frames(frames):
    rows = {r.frame_id: r for r in feeds.normalize_crypto_frames(frames[1]).collect()}
    assert set(rows) == {10, 11}
    r = rows[10]
    assert (r.symbol, r.market, r.timestamp, r.open, r.volume, r.trades, r.vwap, r.closed, r.interval) == (
        "AAAUSDT", "crypto", "2026-07-02T14:00:00+00:00", 100.0, 12.5, 42, None, True, "1m")
    assert rows[11].timestamp == "2026-07-02T14:00:00.250000+00:00" and rows[11].closed is False


def test_merge_and_closed(frames):
    merged = feeds.merge_feeds(feeds.normalize_stock_frames(frames[0]), feeds.normalize_crypto_frames(frames[1]))
    assert merged.count() == 5
    assert feeds.closed_bars(merged).count() == 4
    assert feeds.closed_bars(merged, keep_open=True).count() == 5


def test_frame_rejects(frames):
    got = {(r.source, r.frame_id, r.item_pos): r.reason for r in feeds.frame_rejects(*frames).collect()}
    assert got == {
        ("stock", 1, 2): "bad_item", ("stock", 2, 1): "bad_item", ("stock", 2, 2): "bad_item",
        ("stock", 3, None): "not_array", ("stock", 4, None): "not_array", ("stock", 5, None): "not_array",
        ("crypto", 12, None): "not_kline", ("crypto", 13, None): "not_kline", ("crypto", 14, None): "bad_item",
        ("crypto", 15, None): "bad_item", ("crypto", 16, None): "bad_json", ("crypto", 17, None): "not_kline",
    }


def test_watchlist_and_market_hours(spark):
    wl = spark.createDataFrame(
        [(1, "core", "aaa"), (2, "core", " BBB"), (3, "core", "AAA"), (4, "night", "CCC")],
        "entry_id long, list_name string, symbol string")
    assert sorted(r.symbol for r in feeds.watchlist_symbols(wl, "core").collect()) == [" BBB", "AAA"]
    with pytest.raises(ValueError):
        feeds.watchlist_symbols(wl, "missing")
    bars = spark.createDataFrame(
        [(1, "2026-07-03T13:30:00Z"), (2, "2026-07-03T20:00:00Z"), (3, "2026-07-03T20:00:01Z"),
         (4, "2026-07-04T14:00:00Z"), (5, "bad"), (6, "2026-07-03T13:29:59Z")],
        "seq long, timestamp string")
    kept = sorted(r.seq for r in feeds.market_hours(bars).collect())
    assert kept == [1, 2]
    assert sorted(r.seq for r in feeds.market_hours(bars, zone="America/New_York").collect()) == [1, 2]


def test_boolean_price_is_not_a_number(spark):
    # A made-up frame whose open is a JSON boolean.
    frames = spark.createDataFrame(
        [(1, T0, '[{"T":"b","S":"AAA","t":"2026-07-02T14:00:00Z","o":true,"h":1,"l":1,"c":1,"v":1}]')],
        "frame_id long, received_at timestamp, payload string")
    assert feeds.normalize_stock_frames(frames).count() == 0


def test_numbers_too_large_for_a_double_are_not_texts(spark):
    item = lambda o: f'{{"T":"b","S":"AAA","t":"x","o":{o},"h":1,"l":1,"c":1,"v":1}}'
    frame = "[" + ",".join(item(o) for o in ("1e999", '"Infinity"', "-1e999", '"NaN"', '" 1.5e1 "', "true")) + "]"
    bars = feeds.normalize_stock_frames(spark.createDataFrame([(1, T0, frame)], "frame_id long, received_at timestamp, payload string"))
    assert [(r.item_pos, r.open) for r in bars.orderBy("item_pos").collect()] == [(0, float("inf")), (2, float("-inf")), (4, 15.0)]


def test_code_that_reads_frames_is_small_enough_to_be_compiled(frames, capsys):
    """The JVM runs larger methods uncompiled, which takes several times as long."""
    merged = feeds.merge_feeds(feeds.normalize_stock_frames(frames[0]), feeds.normalize_crypto_frames(frames[1]))
    quality.enrich_bars(feeds.closed_bars(merged)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
