"""Feed and contract jobs against plain-Python readings of the same rules."""

import math
import os

import duckdb
import pytest

from tickloom.plans import feeds

from . import brute

CONFORM_FIELDS = ["symbol", "market", "timestamp", "open", "high", "low", "close", "price", "volume",
                  "trades", "vwap", "price_range", "body_size", "upper_shadow", "lower_shadow", "is_bullish"]


def _norm(t):
    return tuple("nan" if isinstance(x, float) and math.isnan(x) else x for x in t)


@pytest.fixture(scope="module")
def duck():
    return duckdb.connect()


def _read(duck, small_dir, table, cols):
    return duck.sql(f"SELECT {cols} FROM read_parquet('{os.path.join(small_dir, table + '.parquet')}')").fetchall()


def test_stock_frames(spark, duck, small_dir):
    want = set()
    for frame_id, payload in _read(duck, small_dir, "stock_frames", "frame_id, payload"):
        want.update(_norm(r) for r in brute.stock_rows(frame_id, payload))
    got = {_norm(tuple(r)) for r in feeds.normalize_stock_frames(spark, small_dir).collect()}
    assert got == want


def test_crypto_frames_and_rejects(spark, duck, small_dir):
    frames = _read(duck, small_dir, "crypto_frames", "frame_id, payload")
    results = {f: brute.crypto_row(f, p) for f, p in frames}
    want = {_norm(row) for row, _ in results.values() if row}
    got = {_norm(tuple(r)) for r in feeds.normalize_crypto_frames(spark, small_dir).collect()}
    assert got == want
    rejects = {r.frame_id: r.reason for r in feeds.frame_rejects(spark, small_dir).collect() if r.source == "crypto"}
    assert rejects == {f: reason for f, (row, reason) in results.items() if row is None}


def _compare_signals(got_rows, want, key_cols):
    assert len(got_rows) == len(want)
    for r in got_rows:
        key = tuple(r[c] for c in key_cols) + (r.signal_type,)
        direction, value = want[key]
        if r.signal_type == "prediction":
            # Near-ties may go either way; away from them the direction must agree.
            if abs(value) > 1e-9 * abs(r.predicted_price):
                assert r.direction == direction, key
        else:
            assert r.direction == direction, key
            assert math.isclose(r.confidence, value, rel_tol=1e-9, abs_tol=1e-12), key


def test_frames_to_signals_history_order(spark, small_dir):
    from tickloom.operators import quality, signals

    merged = feeds.feeds.closed_bars(feeds.merged_bars(spark, small_dir))
    scored = signals.scored_bars(quality.enrich_bars(merged)).toPandas()
    key = ["source", "frame_id", "item_pos"]
    want = brute.signals_by_history(scored, key, ["time", "received_at", "source", "frame_id", "item_pos"])
    _compare_signals(feeds.frames_to_signals(spark, small_dir).collect(), want, key)
