"""Packing documents into training sequences of a fixed number of tokens.

A grouping genetic algorithm: a solution is a set of bins (sequences), and a
crossover copies whole well-filled bins from one parent into the other, drops
the bins that now hold a document twice, and puts the displaced documents back
where they fit best.  The pieces are split into shards; several islands evolve
each shard apart from each other and pass their best solution on between
epochs, as rows of a shuffle.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tokens import rows, word_encoder

#: Pieces that one island packs at a time.
SHARD_PIECES = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CHILDREN = 6

Bins = list[list[int]]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int) -> DataFrame:
    """Cut each document's ids and an end id 0 into pieces of `capacity`; the last may be shorter.

    Returns doc_id, piece, start, length and the ids' CRC-32.  A null text is
    an empty document: one piece that holds only the end id.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, width = word_encoder(vocabulary), 4 * capacity
        for part in rows(batches, "doc_id", "text"):
            found = []
            for (doc, _), ids in zip(part, encoder.encode([t for _, t in part]), strict=True):
                ids += bytes(4)
                cuts = range(0, len(ids), width)
                found += [(doc, k, at // 4, len(cut := ids[at : at + width]) // 4, zlib.crc32(cut)) for k, at in enumerate(cuts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    read = docs.select(F.col("doc_id").cast("long"), "text")
    return read.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(bins: Bins, items: Iterable[int], sizes: list[int], capacity: int) -> Bins:
    """Put each item into the fullest bin that still has room, largest items first; opens new bins as needed."""
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0  # has bit r set if some bin has room r
    for b, held in enumerate(bins):
        left = capacity - sum(sizes[i] for i in held)
        room[left].append(b)
        mask |= 1 << left
    for i in sorted(items, key=sizes.__getitem__, reverse=True):
        size = sizes[i]
        if fits := mask >> size:
            left = size + (fits & -fits).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                mask ^= 1 << left
            bins[b].append(i)
        else:
            left, b = capacity, len(bins)
            bins.append([i])
        room[left - size].append(b)
        mask |= 1 << (left - size)
    return bins


def cross(one: Bins, other: Bins, sizes: list[int], capacity: int, rng: random.Random) -> Bins:
    """A child of `one` that takes over well-filled bins of `other`."""
    filled = [b for b in other if sum(sizes[i] for i in b) >= 0.99 * capacity]
    taken = rng.sample(filled, len(filled) // 3)
    held = {i for b in taken for i in b}
    kept, loose = [], []
    for b in one:
        if held.isdisjoint(b) and sum(sizes[i] for i in b) >= 0.9 * capacity:
            kept.append([*b])
        else:
            loose += [i for i in b if i not in held]
    return best_fit([*kept, *([*b] for b in taken)], loose, sizes, capacity)


def cost(bins: Bins, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better, then fuller ones."""
    return len(bins), -sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def evolve(sizes: list[int], known: list[Bins], capacity: int, seed: int) -> Bins:
    """The best solution after one epoch, starting from `known` ones; never worse than the best of those."""
    rng = random.Random(seed)
    least = -(-sum(sizes) // capacity)
    people = [*known]
    while len(people) < POPULATION:
        early = rng.sample(range(len(sizes)), len(sizes) // 8 if people else 0)
        late = set(early)
        people.append(best_fit(best_fit([], early, sizes, capacity), [i for i in range(len(sizes)) if i not in late], sizes, capacity))
    people = sorted(((cost(b, sizes, capacity), k, b) for k, b in enumerate(people)))
    for k in range(CHILDREN):
        if people[0][0][0] == least:
            break
        (_, _, one), (_, _, other) = rng.sample(people, 2)
        child = cross(one, other, sizes, capacity, rng)
        people = sorted([*people, (cost(child, sizes, capacity), POPULATION + k, child)])[:POPULATION]
    return people[0][2]


def solutions(group: pd.DataFrame) -> tuple[pd.DataFrame, list[int], list[Bins]]:
    """A shard's pieces in a fixed order, their sizes, and each solution that the rows carry."""
    pieces = group.drop_duplicates("id").sort_values("id")
    place = {i: k for k, i in enumerate(pieces["id"])}
    known = []
    for _, rows_ in group.dropna(subset="bin").sort_values("id").groupby("origin"):
        bins: dict[int, list[int]] = {}
        for i, b in zip(rows_["id"], rows_["bin"], strict=True):
            bins.setdefault(int(b), []).append(place[i])
        known.append([*bins.values()])
    return pieces, pieces["length"].tolist(), known


def assign(pieces: DataFrame, capacity: int) -> DataFrame:
    """For pieces (id, length) the sequence_id of each and its offset there.

    Ids must be unique.  A piece as long as a sequence fills one by itself.
    """
    shards = max(1, -(-pieces.count() // SHARD_PIECES))

    def epoch(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found, sizes, known = solutions(group)
        best = evolve(sizes, known, capacity, hash(key))
        number = {i: b for b, held in enumerate(best) for i in held}
        return pd.DataFrame({"shard": key[0], "island": key[1], "id": found["id"], "length": found["length"], "bin": [number[k] for k in range(len(found))]})

    def settle(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found, sizes, known = solutions(group)
        best = min(known, key=lambda b: cost(b, sizes, capacity))
        ids, out = found["id"].tolist(), []
        for b, held in enumerate(best):
            at = 0
            for i in held:
                out.append((ids[i], key[0] * (2 * SHARD_PIECES * ISLANDS) + b, at))
                at += sizes[i]
        return pd.DataFrame(out, columns=["id", "sequence_id", "offset"])

    # A shard's size varies around SHARD_PIECES by a few hundredths, so its bins' numbers stay below the factor above.
    state = pieces.select(
        F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
        F.explode(F.array(*map(F.lit, range(ISLANDS)))).alias("island"),
        "id", "length", F.lit(None).cast("int").alias("bin"), F.lit(0).alias("origin"),
    )
    for _ in range(EPOCHS):
        best = state.groupBy("shard", "island").applyInPandas(epoch, "shard long, island int, id long, length long, bin int")
        # Each island keeps its best solution and sends it to the next one.
        state = best.select(
            "shard", F.explode(F.array("island", (F.col("island") + 1) % ISLANDS)).alias("to"), "id", "length", "bin", F.col("island").alias("origin")
        ).withColumnRenamed("to", "island")
    return best.withColumnRenamed("island", "origin").groupBy("shard").applyInPandas(settle, "id long, sequence_id long, offset long")


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents into few sequences of at most `capacity` tokens.

    Returns a row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset.  Null texts count as empty; repeated rows and
    null or repeated doc_ids are packed as rows of their own; other columns
    are left out.  An empty table gives an empty result.
    """
    # Written once: the ids below must not change when a lost task runs again.
    pieces = token_pieces(docs, vocabulary, capacity).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    full = F.col("length") == capacity
    placed = assign(pieces.where(~full).select("id", "length"), capacity)
    columns = ("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
    alone = pieces.where(full).withColumns({"sequence_id": -1 - F.col("id"), "offset": F.lit(0).cast("long")})
    return pieces.where(~full).join(placed, "id").select(*columns).unionByName(alone.select(*columns))
