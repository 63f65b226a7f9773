"""Every reference SQL statement, by job name (DuckDB dialect)."""

from tickloom.plans import bars, series, stored

ORACLE_SQL = {
    "clean_bars": bars.CLEAN_BARS_SQL,
    "validate_bars": bars.VALIDATE_BARS_SQL,
    "closed_bars": bars.CLOSED_BARS_SQL,
    "enrich_bars": bars.ENRICH_BARS_SQL,
    "quality_drop_report": bars.QUALITY_DROP_REPORT_SQL,
    "repeated_bar_messages": bars.REPEATED_BAR_MESSAGES_SQL,
    "list_symbols": bars.LIST_SYMBOLS_SQL,
    "anomaly_signals": bars.ANOMALY_SIGNALS_SQL,
    "candle_features": bars.CANDLE_FEATURES_SQL,
    "bar_table_rows": bars.BAR_TABLE_ROWS_SQL,
    "trend_signals": bars.TREND_SIGNALS_SQL,
    "latest_close_change": bars.LATEST_CLOSE_CHANGE_SQL,
    "recent_bars_all_symbols": bars.RECENT_BARS_ALL_SYMBOLS_SQL,
    "anomalous_bars": bars.ANOMALOUS_BARS_SQL,
    "anomaly_summary_by_symbol": bars.ANOMALY_SUMMARY_BY_SYMBOL_SQL,
    "out_of_order_bars": bars.OUT_OF_ORDER_BARS_SQL,
    "watchlist_bars": bars.WATCHLIST_BARS_SQL,
    "recent_signals": stored.RECENT_SIGNALS_SQL,
    "scan_table": stored.SCAN_TABLE_SQL,
    "stored_signal_summary": stored.STORED_SIGNAL_SUMMARY_SQL,
    "latest_signal_per_type": stored.LATEST_SIGNAL_PER_TYPE_SQL,
    "recent_signals_all_symbols": stored.RECENT_SIGNALS_ALL_SYMBOLS_SQL,
    "rollup_candles": series.ROLLUP_CANDLES_SQL,
    "intraday_vwap_drift": series.INTRADAY_VWAP_DRIFT_SQL,
    "compact_bar_table": series.COMPACT_BAR_TABLE_SQL,
}
