"""SimHash fingerprints of word shingles, and groups of documents whose fingerprints nearly agree.

Fingerprints within two bits of each other are found through a covering code:
the words of the perfect Hamming code of length 63 serve as anchors, and every
63-bit value lies within one bit of exactly one anchor.  Two linked fingerprints
have a midpoint at most one bit from each, and the anchor that covers it is at
most two bits from each.  So each fingerprint is copied to its anchors within
two bits, 32 at most, and only fingerprints at one anchor are compared.  An
anchor can hold no more than about four thousand different fingerprints,
however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.components import components
from tickloom.llm.tokens import rows

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the shingles' XXH64 hashes; 0 for a text without words.

    Words are split at ASCII white space after lower-casing A-Z.  A text with
    fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 65536):
        part = words[at : at + 65536 + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and the fingerprint as a long, for every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows(batches, "doc_id", "text"):
            found = [fingerprint(t, shingle_words) for _, t in part]
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in part], pa.int64()), pa.array(found, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, print long")


def anchors(prints: DataFrame) -> DataFrame:
    """Each fingerprint (`print`) once for every anchor within two bits of its low 63 bits."""
    # Bit positions count from 1.  The code's words are the values whose set positions XOR to 0.
    position_masks = [sum(1 << (p - 1) for p in range(1, 64) if p >> j & 1) for j in range(6)]
    syndrome = sum((F.bit_count(F.col("print").bitwiseAND(F.lit(m))) % 2 * (1 << j) for j, m in enumerate(position_masks)), F.lit(0))

    def bit(position: Column) -> Column:  # position 0 stands for no bit
        return F.shiftrightunsigned(F.call_function("shiftleft", F.lit(1).cast("long"), position), 1)

    # Flipping positions p and p ^ syndrome leads to an anchor.
    other = F.col("position").bitwiseXOR(F.col("syndrome"))
    return (
        prints.select("print", syndrome.cast("int").alias("syndrome"), F.explode(F.array(*map(F.lit, range(64)))).alias("position"))
        .where((F.col("position") < other) | ((F.col("syndrome") == 0) & (F.col("position") == 0)))
        .select("print", F.col("print").bitwiseAND(F.lit((1 << 63) - 1)).bitwiseXOR(bit(F.col("position"))).bitwiseXOR(bit(other)).alias("anchor"))
    )


def spanning_links(prints: list[int], max_bits: int) -> list[tuple[int, int]]:
    """Links within `max_bits` that connect all fingerprints which such links connect, without a cycle."""
    values = np.array(prints, np.int64).view(np.uint64)
    left, out = np.ones(len(values), bool), []
    for root in range(len(values)):
        if not left[root]:
            continue
        left[root], queue = False, [root]
        while queue:
            at = queue.pop()
            near = np.flatnonzero(left & (np.bitwise_count(values ^ values[at]) <= max_bits)).tolist()
            left[near] = False
            queue += near
            out += [(prints[at], prints[k]) for k in near]
    return out


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints `print` within `max_bits` bits."""
    if not 0 <= max_bits <= 2:
        raise ValueError("the anchors find fingerprints within at most 2 bits")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows(batches, "prints"):
            found = [link for (prints,) in part for link in spanning_links(prints, max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    shared = anchors(prints).groupBy("anchor").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return shared.select("prints").mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document its fingerprint (16 hex digits) and the smallest doc_id it reaches over links.

    Documents link if their fingerprints differ in at most `max_bits` bits.
    Null and empty texts have fingerprint 0 and link like any other.  Repeated
    rows stay; a row with a null doc_id takes part but names no component.
    Other columns are left out.
    """
    found = fingerprints(docs, shingle_words).checkpoint()
    # Copies share a fingerprint: from here on each stands for all of them.
    classes = found.groupBy("print").agg(F.min("doc_id").alias("first")).checkpoint()
    links = near_links(classes.select("print"), max_bits)
    ends = links.join(classes.toDF("a", "a_first"), "a").join(classes.toDF("b", "b_first"), "b")
    joined = components(ends.select(F.col("a_first").alias("a"), F.col("b_first").alias("b")))
    named = classes.join(joined, classes["first"] == joined["node"], "left").select("print", F.coalesce("component", "first").alias("component_id"))
    return found.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
