"""Spark jobs against their reference SQL run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from tickloom.plans import bars, series, stored
from tickloom.sql import ORACLE_SQL
from tickloom.streaming import platform

JOBS = {
    "clean_bars": bars.clean_bars,
    "validate_bars": bars.validate_bars,
    "closed_bars": bars.closed_bars,
    "enrich_bars": bars.enrich_bars,
    "quality_drop_report": bars.quality_drop_report,
    "repeated_bar_messages": bars.repeated_bar_messages,
    "list_symbols": bars.list_symbols,
    "anomaly_signals": bars.anomaly_signals,
    "candle_features": bars.candle_features,
    "bar_table_rows": bars.bar_table_rows,
    "trend_signals": bars.trend_signals,
    "latest_close_change": bars.latest_close_change,
    "recent_bars_all_symbols": bars.recent_bars_all_symbols,
    "anomalous_bars": bars.anomalous_bars,
    "anomaly_summary_by_symbol": bars.anomaly_summary_by_symbol,
    "out_of_order_bars": bars.out_of_order_bars,
    "watchlist_bars": bars.watchlist_bars,
    "recent_signals": stored.recent_signals,
    "scan_table": stored.scan_table,
    "stored_signal_summary": stored.stored_signal_summary,
    "latest_signal_per_type": stored.latest_signal_per_type,
    "recent_signals_all_symbols": stored.recent_signals_all_symbols,
    "rollup_candles": series.rollup_candles,
    "intraday_vwap_drift": series.intraday_vwap_drift,
    "compact_bar_table": platform.compact_bar_table,
}
TABLES = ["market_bars", "signal_log", "watchlist"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, duck, small_dir, name):
    df = JOBS[name](spark, small_dir)
    got = _rows(df.collect())
    rel = duck.sql(ORACLE_SQL[name])
    cols = [c for c in df.columns]
    want = _rows(duck.sql(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({rel.sql_query()})").fetchall())
    assert len(got) == len(want)
    assert got == want
