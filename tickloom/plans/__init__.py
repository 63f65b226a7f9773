"""Named jobs: each takes a SparkSession and a data folder and returns a DataFrame.

The folder holds one Parquet dataset per table (``market_bars``,
``feed_envelopes``, ``stock_frames``, ``crypto_frames``, ``watchlist``,
``signal_log``).  Jobs that write (sinks, streams) put their output and
checkpoints under the session's ``spark.checkpoint.dir``.
"""
