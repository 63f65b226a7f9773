"""Near duplicates by the Jaccard similarity of word shingles.

A document's signature holds the low bits of `CHUNKS` x `CHUNK` least hashes of its
shingles.  Signatures that differ in at most 2 * `CHUNKS` - 1 values agree, in one
chunk at least, but for one value.  So each signature is entered once for every
chunk and value left out, and all pairs within that distance meet at an entry.
Texts with a similarity of 0.8 are missed once in 350,000 pairs.

Met pairs are confirmed on the full shingle sets, in two steps that avoid comparing
all members of a large group with each other.  First every text is compared with
the one at each entry that has the fewest shingles of its own.  What these links
connect needs no further comparison; only texts that still stand apart at a
shared entry are compared with the others there, and only if the shingles that
both can share, inside that one text and beyond it, would suffice.  (Inside, they share
nothing that either lacks.)
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.components import components
from tickloom.llm.tokens import rows

CHUNKS, CHUNK = 12, 6
FACTORS = np.random.default_rng(11).integers(1 << 62, size=(CHUNKS * CHUNK, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The distinct XXH64 hashes of a text's word shingles, ascending.

    Words are split at ASCII white space after lower-casing A-Z.  A text with fewer
    words than a shingle is one shingle; a text without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    runs = zip(*(found[k:] for k in range(words))) if len(found) >= words else [found]
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(b" ".join(r)) for r in runs), np.uint64))


def signature(hashes: np.ndarray) -> bytes:
    """16 bits of each factor's least product with a hash."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[at : at + 4096] * FACTORS).min(1))
    return ((least * MIX) >> np.uint64(48)).astype("<u2").tobytes()


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """For every row its doc_id, n_shingles, a digest of its shingle set (`same`) and its signature; both null without words."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows(batches, "doc_id", "text"):
            sets = [shingles(t, words) for _, t in part]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([d for d, _ in part], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "same", "signature"],
            )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, same binary, signature binary")


def entries(signed: DataFrame) -> DataFrame:
    """`id` and, for every chunk and value left out of it, an `entry`: what two signatures with one error in the chunk share."""
    keys = []
    for at in range(0, CHUNKS * CHUNK, CHUNK):
        for out in range(at, at + CHUNK):
            before, after = F.substring("signature", 2 * at + 1, 2 * (out - at)), F.substring("signature", 2 * out + 3, 2 * (at + CHUNK - out - 1))
            keys.append(F.xxhash64(F.lit(out), before, after))
    return signed.select("id", F.explode(F.array(*keys)).alias("entry"))


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """`same` and the shingle hashes of every row's text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows(batches, "text"):
            sets = [shingles(t, words) for (t,) in part]
            yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["same", "hashes"])

    return docs.select("text").mapInArrow(run, "same binary, hashes array<bigint>")


def marks(hashes: np.ndarray) -> np.ndarray:
    """A set of hashes as 256 bits, never more of them set than there are hashes."""
    bits = np.zeros(256, np.uint8)
    bits[hashes.view(np.uint64) % np.uint64(256)] = 1
    return np.packbits(bits).view(np.int64)


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of ids with the size of their sets' intersection, `both`, whether that is `percent` % of the union (`alike`), and `marks` of what a lacks of b (`lacks`)."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            one, other = batch.column(2), batch.column(3)
            for k in range(batch.num_rows):
                x, y = one[k].values.to_numpy(), other[k].values.to_numpy()
                union = len(np.unique(np.concatenate([x, y])))
                found.append((len(x) + len(y) - union, 100 * (len(x) + len(y) - union) >= percent * union, marks(np.setdiff1d(y, x, assume_unique=True))))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([n for n, _, _ in found], pa.int64()), pa.array([ok for _, ok, _ in found], pa.bool_()), pa.array([m for _, _, m in found], pa.list_(pa.int64()))], ["a", "b", "both", "alike", "lacks"])

    found = pairs.join(sets.select(F.col("id").alias("a"), F.col("hashes").alias("x")), "a").join(sets.select(F.col("id").alias("b"), F.col("hashes").alias("y")), "b")
    return found.select("a", "b", "x", "y").mapInArrow(run, "a long, b long, both long, alike boolean, lacks array<bigint>")


def links(docs: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all `classes` (id, doc_id, same, signature) which similar texts connect."""
    every = entries(classes).repartition("entry")  # one shuffle for what follows
    shared = every.groupBy("entry").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("entry")
    met = every.join(shared, "entry").checkpoint()
    # Only texts that met another one are read again for their shingles.
    some = classes.join(met.select("id").distinct(), "id", "left_semi").select("id", "doc_id", "same").checkpoint()
    texts = docs.join(some, docs["doc_id"].eqNullSafe(some["doc_id"]), "left_semi")
    sets = shingle_sets(texts, words).join(some, "same").dropDuplicates(["id"]).select("id", "hashes").checkpoint()
    own = sets.select("id", F.explode("hashes").alias("hash")).groupBy("hash").agg(F.min("id").alias("id"), F.count("*").alias("texts")).where("texts = 1").groupBy("id").agg(F.count("*").alias("own"))
    sizes = sets.select("id", F.size("hashes").alias("size")).join(own, "id", "left").select("id", "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
    # A link needs an intersection of so much of both sizes together, and no text shares more than `common`.
    part = percent / (100 + percent)
    able = lambda common, size, other: F.col(common) + 1e-6 >= part * (F.col(size) + other)
    met = met.join(sizes.where(able("common", "size", percent / 100 * F.col("size"))), "id").checkpoint()

    centre = F.max_by("id", F.struct(F.col("common") / F.col("size"), "size", "id")).alias("centre")
    centred = met.join(met.groupBy("entry").agg(centre), "entry").checkpoint()
    stars = compared(centred.where("id <> centre").select(F.col("id").alias("a"), F.col("centre").alias("b")).distinct(), sets, percent).checkpoint()
    near = stars.where("alike").select("a", "b")
    groups = centred.join(components(near).withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sized = groups.groupBy("entry", "component").agg(F.count("*").alias("members"))
    largest = sized.groupBy("entry").agg(F.max_by("component", F.struct("members", "component")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    # What two texts share lies inside the entry's centre, of which each holds a known part, or beyond it.
    inside = F.coalesce("both", "size")
    apart = (
        groups.join(largest, "entry").join(stars.select(F.col("a").alias("id"), F.col("b").alias("centre"), "both", "lacks"), ["id", "centre"], "left")
        .join(sizes.select(F.col("id").alias("centre"), F.col("size").alias("centre_size")), "centre")
        .select("entry", "id", "component", "largest", "size", inside.alias("inside"), (F.col("common") - inside).alias("beyond"),
        "centre_size", F.coalesce("lacks", F.array(*[F.lit(0).cast("long")] * 4)).alias("lacks")).checkpoint()
    )
    one = apart.where("component <> largest").select("entry", *(F.col(c).alias(f"a_{c}") for c in ("id", "component", "size", "inside", "beyond", "lacks")))
    # Of the centre they cannot share what either lacks.
    lacking = sum((F.bit_count(F.col("a_lacks")[k].bitwiseOR(F.col("lacks")[k])) for k in range(4)), F.lit(0))
    most = F.least("a_inside", "inside", F.col("centre_size") - lacking) + F.greatest(F.least("a_beyond", "beyond"), F.lit(0))
    rest = one.join(apart, "entry").where((F.col("a_component") != F.col("component")) & (most + 1e-6 >= part * (F.col("a_size") + F.col("size"))))
    pairs = rest.select(F.least("a_id", "id").alias("a"), F.greatest("a_id", "id").alias("b")).distinct()
    return near.unionByName(compared(pairs, sets, percent).where("alike").select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row doc_id, n_shingles, the smallest doc_id that it reaches over links, and whether that is its own (`kept`).

    Texts link if the intersection of their sets of `words`-word shingles is at
    least `percent` % of the union (80 or more).  Null texts and texts without words
    link with nothing.  Repeated rows stay.  A row without a doc_id takes part, but
    names no group and is never kept.  Other columns are left out.
    """
    if not 80 <= percent <= 100:
        raise ValueError("signatures find texts with a similarity of 80 % or more")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = signatures(docs, words).checkpoint()
    # Texts with equal sets are one class from here on.
    classes = found.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature")).withColumn("id", F.xxhash64("same")).checkpoint()
    joined = components(links(docs, classes, words, percent))
    grouped = classes.join(joined, classes["id"] == joined["node"], "left").select("same", "doc_id", F.coalesce("component", "id").alias("component"))
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = found.join(grouped.join(names, "component").select("same", "component_id"), "same", "left")
    component = F.coalesce("component_id", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
