"""Each stream job over the whole table equals its batch counterpart."""

import tempfile

from pyspark.sql import functions as F

from tickloom.operators import quality, serving, signals
from tickloom.operators.ordered import number_bucket
from tickloom.plans import bars, feeds
from tickloom.sources.tables import read_table
from tickloom.streaming import jobs as streams
from tickloom.streaming.sources import TopicSource


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_signal_stream_equals_arrival_order_batch(spark, small_dir):
    got = streams.stream_signals(spark, small_dir)
    scored = signals.scored_bars(quality.enrich_bars(read_table(spark, small_dir, "market_bars")))
    wide = signals.score_bars(signals.with_history(scored, order=("seq",), bucket=number_bucket("seq")))
    want = signals.signal_rows(wide)
    cols = ["seq", "signal_type", "direction", F.round("confidence", 9).alias("c")]
    _same(got.select(*cols), want.select(*cols))


def test_vendor_stream_equals_batch(spark, small_dir):
    _same(streams.stream_publish_vendor_bars(spark, small_dir), feeds.publish_vendor_bars(spark, small_dir))


def _clean_topics(spark, small_dir):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/topics"
    streams.sink_clean_topics(spark, small_dir, topics_path=path)
    return TopicSource(path=path)


def test_signal_table_round_trip(spark, small_dir):
    written = streams.sink_signals(spark, small_dir)
    _same(written, bars.all_signals(spark, small_dir).select(*written.columns))
