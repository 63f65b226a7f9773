"""tickloom: Spark jobs for one-minute market price bars.

The package turns vendor feeds and broker records into one typed bar record,
cleans and validates bars, derives candle features, scores per-symbol trend,
anomaly and price-prediction signals, and serves the stored bars and signals.
Every function takes and returns DataFrames, so the same code runs over
historical tables and Structured Streaming sources.
"""

