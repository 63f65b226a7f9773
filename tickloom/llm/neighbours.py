"""Approximate nearest neighbours by inner product.

The vectors are dealt over shards of bounded size.  Each shard gets a
hierarchical navigable small-world graph, kept as one flat array of neighbours
per layer.  Queries go in blocks to every shard, walk down its layers, and the
shards' best finds are merged.  Building and searching advance many vectors at
a time with numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARD_VECTORS = 8192
QUERY_BLOCK = 1024
#: Neighbours per vector, and vectors kept in view while building and while searching.
LINKS = 32
BUILD_WIDTH = 64
SEARCH_WIDTH = 200


def lift(vectors: np.ndarray) -> np.ndarray:
    """Add a component that gives all vectors the same length; their inner products with queries stay."""
    squares = (vectors * vectors).sum(1)
    return np.hstack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))[:, None]])


def walk(base: np.ndarray, links: np.ndarray, wanted: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The `width` best vectors that each wanted one reaches from its entry, best first; -1 where there are fewer."""
    count = len(wanted)
    ids, scores = np.full((count, width), -1), np.full((count, width), -np.inf, np.float32)
    ids[:, 0], scores[:, 0] = entry, np.einsum("qd,qd->q", wanted, base[entry])
    done, seen = np.zeros((count, width), bool), np.zeros((count, len(links) + 1), bool)  # the last column is for -1
    seen[:, -1] = True
    seen[np.arange(count), entry] = True
    active = np.arange(count)
    while len(active):
        open_scores = np.where(done[active] | (ids[active] < 0), -np.inf, scores[active])
        at = open_scores.argmax(1)
        going = open_scores[np.arange(len(active)), at] > -np.inf
        active, at = active[going], at[going]
        done[active, at] = True
        near = links[ids[active, at]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        found = np.where(fresh, np.einsum("qd,qmd->qm", wanted[active], base[near]), -np.inf)
        every = np.hstack([scores[active], found])
        best = np.argpartition(-every, width - 1, axis=1)[:, :width]
        scores[active] = np.take_along_axis(every, best, 1)
        ids[active] = np.where(scores[active] > -np.inf, np.take_along_axis(np.hstack([ids[active], near]), best, 1), -1)
        done[active] = np.take_along_axis(np.hstack([done[active], np.zeros(near.shape, bool)]), best, 1)
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def choose(base: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Up to LINKS neighbours from candidates sorted best first: those nearer to the vector than to a chosen one, then the best others."""
    width = ids.shape[1]
    near = base[ids]
    alike = np.einsum("qad,qbd->qab", near, near)
    taken = np.zeros(ids.shape, bool)
    for k in range(width):
        taken[:, k] = (ids[:, k] >= 0) & ~((alike[:, k] > scores[:, k, None]) & taken).any(1)
    rank = np.where(ids < 0, 2 * width, np.where(taken, 0, width)) + np.arange(width)
    order = np.argsort(rank, axis=1)[:, :LINKS]
    out = np.full((len(ids), LINKS), -1)
    out[:, : order.shape[1]] = np.take_along_axis(ids, order, 1)
    return out


def build(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, list[np.ndarray]]:
    """The order of the vectors, highest layer first, and each layer's neighbour array, top layer first.

    A layer of n vectors holds the first n in that order.
    """
    rng = np.random.default_rng(seed)
    levels = np.floor(-np.log(1 - rng.random(len(vectors))) / np.log(LINKS)).astype(int)
    order = np.argsort(-levels, kind="stable")
    base, layers = lift(vectors)[order], []
    for level in range(levels.max(), -1, -1):
        size = int((levels >= level).sum())
        links = np.full((size, LINKS), -1)
        at = 1
        while at < size:
            new = np.arange(at, min(size, 2 * at, at + 512))
            entry = descend(base, layers, base[new])
            entry[entry >= at] = 0  # itself, or one that is not linked here yet
            ids, scores = walk(base, links[:at], base[new], entry, BUILD_WIDTH)
            links[new] = choose(base, ids, scores)
            # Link back: each neighbour chooses anew among its own neighbours and the best new ones.
            target, source = links[new].ravel(), np.repeat(new, LINKS)
            target, source = target[target >= 0], source[target >= 0]
            alike = np.einsum("ed,ed->e", base[target], base[source])
            by = np.lexsort((-alike, target))
            target, source, alike = target[by], source[by], alike[by]
            owners, first = np.unique(target, return_index=True)
            place = np.arange(len(target)) - np.repeat(first, np.diff([*first, len(target)]))
            row, kept = np.searchsorted(owners, target), place < LINKS
            ids = np.full((len(owners), 2 * LINKS), -1)
            ids[:, :LINKS] = links[owners]
            ids[row[kept], LINKS + place[kept]] = source[kept]
            scores = np.where(ids >= 0, np.einsum("qd,qmd->qm", base[owners], base[ids]), -np.inf)
            best = np.argsort(-scores, axis=1, kind="stable")
            links[owners] = choose(base, np.take_along_axis(ids, best, 1), np.take_along_axis(scores, best, 1))
            at = int(new[-1]) + 1
        layers.append(links)
    return order, layers


def descend(base: np.ndarray, layers: list[np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Where to enter the next layer: the best vector that a greedy walk finds in each layer above."""
    entry = np.zeros(len(wanted), int)
    for links in layers:
        entry = walk(base, links, wanted, entry, 1)[0][:, 0]
    return entry


def search(base: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, count: int) -> np.ndarray:
    """For each query at least `count` places in `base`, best first; -1 where there are fewer."""
    wanted = np.hstack([queries, np.zeros((len(queries), 1), np.float32)])
    return walk(base, layers[-1], wanted, descend(base, layers[:-1], wanted), max(SEARCH_WIDTH, 2 * count))[0]


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of vectors that are not null or zero and hold finite numbers only."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """For each query the `count` nearest vectors found, by inner product in double precision.

    Both tables have vec_id and embedding, all embeddings of one length.  A query
    does not find its own vec_id.  Returns query_id, rank from 1, vec_id and score;
    ties go to the smaller vec_id.  Vectors that are null, zero or not finite take
    no part.  Of equal vectors only the `count` + 1 with the smallest ids can be in
    a result, so a class of copies enters its graph once, with those ids.
    """
    vectors, queries = usable(vectors), usable(queries)
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    classes = vectors.dropDuplicates(["vec_id"]).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
    classes = classes.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).checkpoint()
    shards = max(1, -(-classes.count() // SHARD_VECTORS))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))

    def graph(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("ids", key=lambda ids: ids.str[0])
        base = np.array(group["embedding"].tolist(), np.float32)
        order, layers = build(base)
        return pd.DataFrame([{
            "shard": key[0], "vectors": base[order].tobytes(), "ids": [group["ids"].iloc[k].tolist() for k in order],
            "layers": [layer.astype("<i4").tobytes() for layer in layers],
        }])

    def find(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            index = left.iloc[0]
            base = np.frombuffer(index["vectors"], np.float32).reshape(len(index["ids"]), -1)
            layers = [np.frombuffer(x, "<i4").reshape(-1, LINKS).astype(np.int64) for x in index["layers"]]
            wanted = np.array(right["embedding"].tolist(), np.float32)
            lifted = lift(base)
            for at in range(0, len(wanted), 256):
                part = wanted[at : at + 256]
                for query, vector, places in zip(right["vec_id"].iloc[at : at + 256], part, search(lifted, layers, part, count), strict=True):
                    places = places[places >= 0]
                    scores = (base[places].astype(np.float64) * vector.astype(np.float64)).sum(1)
                    found = sorted((-s, i) for s, p in zip(scores.tolist(), places, strict=True) for i in index["ids"][p] if i != query)
                    out += [(query, i, -s) for s, i in found[:count]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    index = (
        classes.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards))).groupBy("shard")
        .applyInPandas(graph, "shard long, vectors binary, ids array<array<bigint>>, layers array<binary>").checkpoint()
    )
    every = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = queries.dropDuplicates(["vec_id"]).withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "shard": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))})
    found = every.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(find, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
