"""Plan shape: what the optimiser makes of the jobs."""

import contextlib
import io

from tickloom.plans import bars, feeds


def _plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    plan = _plan(bars.closed_bars(spark, small_dir))
    assert "PushedFilters: [IsNotNull(closed), EqualTo(closed,true)]" in plan
    scan = _plan(bars.trend_signals(spark, small_dir))
    read_schema = [line for line in scan.splitlines() if "ReadSchema" in line][0]
    assert "kafka_timestamp" not in read_schema and "vwap" not in read_schema


def test_top_n_per_symbol_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(bars.recent_bars_all_symbols(spark, small_dir))
    before_shuffle = plan.split("Exchange")[1] if "Exchange" in plan else plan
    assert "WindowGroupLimit" in plan and "WindowGroupLimit" in before_shuffle


def test_signal_history_partitions_by_symbol_and_day(spark, small_dir):
    plan = _plan(bars.anomaly_signals(spark, small_dir))
    assert "hashpartitioning(symbol" in plan and "_bucket" in plan
