"""Stream sources.

Broker topics are read with Spark's Kafka source when servers are given.
Offline, a topic is a folder of Parquet files of envelopes (the Kafka
source's columns); Spark's file source picks up new files as they land, and
``max_files_per_trigger`` bounds each micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TopicSource:
    path: str | None = None
    bootstrap_servers: str | None = None
    max_files_per_trigger: int | None = None
    options: dict = field(default_factory=dict)
    #: Columns of a file topic; needed to read one that holds nothing yet.
    schema: StructType | None = None


def read_topic_stream(spark: SparkSession, source: TopicSource, topics: list[str]) -> DataFrame:
    """Envelopes of ``topics`` as a stream, from the earliest offset, not failing
    when retained offsets were lost."""
    if source.bootstrap_servers:
        return (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source.bootstrap_servers)
            .option("subscribe", ",".join(topics))
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
            .option("includeHeaders", "true")
            .options(**source.options)
            .load()
        )
    return read_file_stream(spark, source.path, source.max_files_per_trigger, source.schema).filter(F.col("topic").isin(*topics))


def read_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                     schema: StructType | None = None) -> DataFrame:
    """A Parquet table (a file or a folder of files) read as a stream; files are
    taken oldest first, so arrival order is kept across micro-batches.  With a
    ``schema`` it is a folder that may hold nothing yet."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if schema:
        return reader.parquet(path)
    if _is_file(spark, path):
        # The file source watches folders; a single-file table is watched through
        # its folder with a filter on its name.
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name
