"""Token ids of a corpus in compressed block files, written in doc_id order and read back in parallel."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickloom.llm import rans
from tickloom.llm.tokens import byte_encoder, rows
from tickloom.session import run_dir

#: A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 20
INDEX = "part int, block int, docs array<bigint>, lengths array<bigint>"
SEGMENTS = "array<struct<words: binary, states: binary, ids: bigint, crc: bigint>>"


def _arrow(schema: str) -> pa.Schema:
    """The Arrow form of this module's few column kinds."""
    segment = pa.struct([("words", pa.binary()), ("states", pa.binary()), ("ids", pa.int64()), ("crc", pa.int64())])
    kinds = {"part": pa.int32(), "block": pa.int32(), "docs": pa.list_(pa.int64()), "lengths": pa.list_(pa.int64()), "used": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()), "ids": pa.binary(), "segments": pa.list_(segment)}
    return pa.schema([(name, kinds[name]) for name in schema.split()])


def write(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Encode all texts, end each document with id 0, and write block files under `path`.

    Null texts count as empty.  Rows go in ascending order of doc_id, null ids
    first, rows with equal ids by text; other columns are left out.  Under `path`
    lie `blocks` and what reading needs besides: `starts` and `frequencies`.
    """
    spark = docs.sparkSession
    raw_schema, block_schema = _arrow("part block docs lengths used counts ids"), _arrow("part block docs lengths segments")

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = byte_encoder(vocabulary), TaskContext.get().partitionId(), 0
        held: list[tuple[int, bytes]] = []
        size = 0

        def close() -> pa.RecordBatch:
            ids = b"".join(i for _, i in held)
            counts = np.bincount(np.frombuffer(ids, "<u4"))
            used = np.flatnonzero(counts)
            return pa.RecordBatch.from_pylist(
                [{"part": part, "block": block, "docs": [d for d, _ in held], "lengths": [len(i) // 4 for _, i in held], "used": used, "counts": counts[used], "ids": ids}], raw_schema
            )

        for some in rows(batches, "doc_id", "text"):
            for (doc, _), ids in zip(some, encoder.encode([t for _, t in some]), strict=True):
                held.append((doc, ids + bytes(4)))
                size += len(ids) // 4 + 1
                if size >= BLOCK_IDS:
                    yield close()
                    held, size, block = [], 0, block + 1
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    raw_path = run_dir(spark, "token-ids")
    ordered.mapInArrow(tokenize, f"{INDEX}, used array<bigint>, counts array<bigint>, ids binary").write.option("compression", "zstd").parquet(raw_path)
    raw = spark.read.parquet(raw_path)
    # A row per id of the vocabulary at most.
    used = raw.select(F.inline(F.arrays_zip("used", "counts"))).toDF("id", "count")
    used.groupBy("id").agg(F.sum("count").alias("count")).coalesce(1).write.parquet(f"{path}/frequencies")
    # Where each block begins: sums within a part, then over the parts, which are as many as the writer had tasks.
    # A small table of its own, so that reading can place the blocks without moving them.
    sizes = raw.select("part", "block", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    earlier = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(F.sum("size").over(before.orderBy("part")), F.lit(0)).alias("parts"))
    inside = F.coalesce(F.sum("size").over(before.partitionBy("part").orderBy("block")), F.lit(0))
    sizes.withColumn("inside", inside).join(earlier, "part").select("part", "block", (F.col("parts") + F.col("inside")).alias("begin")).write.parquet(f"{path}/starts")
    table = read_table(spark, path)

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                (row,) = batch.slice(k, 1).to_pylist()
                row["segments"] = rans.encode(np.frombuffer(row.pop("ids"), "<u4"), table)
                yield pa.RecordBatch.from_pylist([row], block_schema)

    raw.drop("used", "counts").mapInArrow(compress, f"{INDEX}, segments {SEGMENTS}").write.option("compression", "none").parquet(f"{path}/blocks")


def read_table(spark: SparkSession, path: str) -> rans.Table:
    """The frequency table that all blocks share."""
    found = spark.read.parquet(f"{path}/frequencies").toPandas()
    counts = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    counts[found["id"]] = found["count"]
    return rans.Table.of(counts)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Per document: doc_id, start (ids of all documents before it), n_tokens and ids, from the files alone."""
    table = read_table(spark, path)

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                (row,) = batch.slice(k, 1).to_pylist()
                ids = np.concatenate([rans.decode(s, table) for s in row["segments"]]).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["docs"], pa.int64()), pa.array(row["begin"] + starts, pa.int64()), pa.array(row["lengths"], pa.int64()), pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends, strict=True)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    placed = spark.read.parquet(f"{path}/blocks").join(spark.read.parquet(f"{path}/starts"), ["part", "block"])
    return placed.select("docs", "lengths", "segments", "begin").mapInArrow(expand, "doc_id long, start long, n_tokens long, ids binary")


def checksums(found: DataFrame) -> DataFrame:
    """Replace the ids of `read` by their CRC-32."""
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
