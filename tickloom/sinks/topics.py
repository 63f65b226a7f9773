"""Appending keyed records to topics.

With ``bootstrap_servers`` the records go to Kafka through Spark's Kafka sink
(the connector package must be on the classpath).  Without it they go to a
file topic: a Parquet dataset partitioned by ``topic`` whose rows carry the
same ``key``/``value`` bytes, readable as a batch table or a file stream.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Producer settings for Kafka writes: wait for all replicas, compress batches,
# and give the producer a short window to fill them.
KAFKA_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.compression.type": "gzip", "kafka.linger.ms": "10"}


@dataclass(frozen=True)
class TopicTarget:
    path: str | None = None
    bootstrap_servers: str | None = None
    options: dict = field(default_factory=lambda: dict(KAFKA_PRODUCER_OPTIONS))


def _as_binary(c: str) -> F.Column:
    return F.col(c).cast("binary")


def broker_record(records: DataFrame) -> DataFrame:
    """Records as the Kafka sink takes them; columns beside topic, key and value travel as headers."""
    rest = [c for c in records.columns if c not in ("topic", "key", "value")]
    headers = [F.array(*(F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in rest)).alias("headers")] if rest else []
    return records.select("topic", _as_binary("key").alias("key"), _as_binary("value").alias("value"), *headers)


def append_records(records: DataFrame, target: TopicTarget) -> None:
    """Append ``records`` (``topic``, ``key``, ``value`` plus any identity
    columns) to the topics they name.  Kafka writes are at-least-once."""
    if target.bootstrap_servers:
        (broker_record(records)
         .write.format("kafka")
         .option("kafka.bootstrap.servers", target.bootstrap_servers)
         .options(**target.options)
         .save())
        return
    records.write.mode("append").partitionBy("topic").parquet(target.path)


def read_file_topic(spark, path: str, topics: list[str] | None = None) -> DataFrame:
    """Batch read of a file topic, restricted to ``topics`` by partition pruning."""
    df = spark.read.parquet(path)
    return df if topics is None else df.filter(F.col("topic").isin(*topics))


def append_records_stream(records: DataFrame, target: TopicTarget, checkpoint: str):
    """A stream writer appending ``records`` to the topics they name, with its
    own checkpoint: Kafka's sink when servers are given, else a file topic
    (exactly once per micro-batch thanks to the file sink's commit log)."""
    if target.bootstrap_servers:
        return (broker_record(records)
                .writeStream.format("kafka")
                .option("kafka.bootstrap.servers", target.bootstrap_servers)
                .options(**target.options)
                .option("checkpointLocation", checkpoint))
    return (records.writeStream.format("parquet").outputMode("append").partitionBy("topic")
            .option("path", target.path).option("checkpointLocation", checkpoint))
