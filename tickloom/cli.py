"""Run one named job and write its result: ``python -m tickloom JOB DATA_DIR OUTPUT``.

Batch jobs write their DataFrame to OUTPUT (Parquet by default).  Stream jobs
run until they have consumed their input, keep their checkpoints under the
session's ``spark.checkpoint.dir``, and their final table is written too.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import bars, envelopes, feeds, moves, series, stored
from tickloom.streaming import jobs as streams
from tickloom.streaming import platform


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that reads a data folder, by name."""
    named = {}
    for module in (bars, envelopes, feeds, moves, series, stored):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                named[name] = fn
    for name in ["scan_raw_stream", "market_counts", "sink_clean_topics", "ingest_clean_bars", "sink_bars",
                 "sink_signals", "score_bar_signals", "sink_partitioned", "stream_signals",
                 "stream_anomaly_alerts", "stream_publish_vendor_bars", "jdbc_sink_retries", "signals_to_database"]:
        named[name] = getattr(streams, name)
    for name in ["compact_bar_table", "backfill_bar_table", "signal_corrections"]:
        named[name] = getattr(platform, name)
    named.pop("vendor_records", None)
    named.pop("enriched_envelopes", None)
    return named


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tickloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tickloom-{args.job}").getOrCreate()
    result = jobs()[args.job](spark, args.data_dir)
    result.write.format(args.format).mode(args.mode).save(args.output)


if __name__ == "__main__":
    main()
