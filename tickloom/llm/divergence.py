"""How differently the sources of a corpus use words, language by language.

Terms are counted by sorting pointers: every word of a batch is a place in the
batch's Arrow text buffer, and the places are sorted by the bytes found there,
eight at a time, only ties being looked at further (a multikey quicksort over
eight-byte letters).  Runs of equal words then give a term's occurrences and
documents in each source, which Spark adds up.

Shares of a group's words are whole numbers of billionths, smoothed by one
occurrence per term, and compared by a chi-square distance in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Which bytes belong to words, and what they become: ASCII letters in lower case, and all of other characters.
LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Bytes of text that are sorted together.
SLICE = 1 << 22
#: Words are told apart by so many slices of eight bytes; what follows is compared as a whole.
SLICES = 8
BILLION = 1_000_000_000


def word_places(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in a text buffer; a word never crosses a border between texts."""
    inside = np.concatenate([[False], LETTER[data], [False]])
    first, last = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cut = borders[inside[borders] & inside[borders + 1]]
    first[cut] = last[cut] = True
    return np.flatnonzero(first), np.flatnonzero(last)


def sort_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings equal words together, keeping their places' order, and a number for each word in it: equal for equal words."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data), ">u8", padded, strides=(1,)) if len(data) else np.zeros(0, ">u8")
    order, number = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    unsorted = np.arange(len(starts))  # places in `order` whose words are not told apart yet
    for depth in range(SLICES + 1):
        if not len(unsorted):
            break
        words = order[unsorted]
        left = np.clip(sizes[words] - 8 * depth, 0, None)
        if depth < SLICES:
            at = np.minimum(starts[words] + 8 * depth, max(len(data) - 1, 0))
            keys = eight[at].astype(np.uint64)
            shift = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
            keys = np.where(left > 0, keys >> shift << shift, np.uint64(0))
        else:
            tails = [data[s + 8 * depth : s + n].tobytes() for s, n in zip(starts[words].tolist(), sizes[words].tolist(), strict=True)]
            ranks = {t: k for k, t in enumerate(sorted(set(tails)))}
            keys = np.array([ranks[t] for t in tails], np.uint64)
        groups = number[unsorted]
        sort = np.argsort(keys, kind="stable")
        if depth:
            sort = sort[np.argsort(groups[sort], kind="stable")]
        words, keys, groups, left = words[sort], keys[sort], groups[sort], left[sort]
        order[unsorted] = words
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (groups[1:] != groups[:-1])])
        runs = np.flatnonzero(new)
        number[unsorted] = unsorted[runs][np.cumsum(new) - 1]  # a run is named by its first place
        lengths = np.diff(np.append(runs, len(words)))
        unsorted = unsorted[np.repeat((lengths > 1) & (np.maximum.reduceat(left, runs) > 8), lengths)]
    return order, number


def count_slice(texts: pa.Array, owners: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """For texts sorted by owner: owner, term, occurrences and documents of each term that an owner's texts hold."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = FOLDED[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    starts, ends = word_places(data, np.unique(offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]))
    order, number = sort_words(data, starts, ends - starts)
    docs = np.searchsorted(offsets, starts[order], "right") - 1
    own = owners[docs]
    new = np.ones(len(order), bool)
    new[1:] = (number[1:] != number[:-1]) | (own[1:] != own[:-1])
    runs = np.flatnonzero(new)
    other = new.copy()
    other[1:] |= docs[1:] != docs[:-1]
    some = order[runs]
    sizes = (ends - starts)[some]
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    letters = data[np.arange(cuts[-1]) + np.repeat(starts[some] - cuts[:-1], sizes)]
    terms = pa.LargeStringArray.from_buffers(len(some), pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
    return own[runs], terms, np.diff(np.append(runs, len(order))), np.add.reduceat(other, runs) if len(runs) else runs


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, and in how many places (`hits`) and documents (`docs`) the term stands; an empty term without hits names each group."""
    names = ["lang", "source", "term", "hits", "docs"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = list(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
            groups = sorted({*pairs})
            code = {g: k for k, g in enumerate(groups)}
            owners = np.array([code[p] for p in pairs])
            order = np.argsort(owners, kind="stable")
            sizes = batch.column(2).cast(pa.large_string()).take(pa.array(order))
            part = np.cumsum(np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[: len(order) + 1])) // SLICE
            found = [(np.arange(len(groups)), pa.array([""] * len(groups)), np.zeros(len(groups), np.int64), np.zeros(len(groups), np.int64))]
            for _, some in groupby(range(len(order)), key=part.__getitem__):
                at = list(some)
                found.append(count_slice(sizes.slice(at[0], len(at)), owners[order[at]]))
            for own, terms, hits, documents in found:
                group = [pa.DictionaryArray.from_arrays(pa.array(own, pa.int32()), pa.array([g[k] for g in groups], pa.string())).cast(pa.string()) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*group, terms, pa.array(hits, pa.int64()), pa.array(documents, pa.int64())], names)

    given = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = given.mapInArrow(run, "lang string, source string, term string, hits long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("hits").alias("hits"), F.sum("docs").alias("docs"))


def share(hits: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of a group's words, in billionths, plus one."""
    return F.call_function("div", F.lit(BILLION) * (F.coalesce(hits, F.lit(0)) + 1), total + terms) + 1


def distance_sums(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """For places `one` and `other` in each language's list of sources, the distance summed over all terms.

    A task holds one number for each pair of a language's sources.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs):
                rows = batch.column(1).filter(pa.array(langs == lang))
                shares = rows.flatten().to_numpy().reshape(len(rows), -1)
                own = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
                for k, row in enumerate(own):
                    apart = shares[:, k : k + 1] - shares
                    row += (apart * apart // shares).sum(0)
        for lang, found in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found), pa.string()), pa.array(range(len(found)), pa.int32()), pa.array(list(found), pa.list_(pa.int64()))], ["lang", "one", "values"])

    hits = F.map_from_entries("hits")
    shares = F.transform("sources", lambda s: share(F.try_element_at(F.col("by_source"), s["source"]), s["total"], s["terms"]))
    found = kept.select("lang", hits.alias("by_source")).join(sources, "lang").select("lang", shares.alias("shares"))
    return found.mapInArrow(run, "lang string, one int, values array<bigint>").select("lang", "one", F.posexplode("values").alias("other", "value")).groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """How far each source's use of words lies from other sources' of its language, and which terms set it apart.

    Reads text, lang and source; nulls count as empty.  Terms are runs of ASCII letters
    and of characters beyond ASCII, A-Z in lower case; a language keeps those in at
    least `least_docs` of its rows.  Returns lang, source, part, item, value, rank.
    In part `pair` an item is another source and value the distance to it; in part
    `term` an item is one of the `top` terms that the source uses more than its language
    does, and value that term's distance.  Every group has its pairs, also one
    without words.  Other columns are left out.
    """
    counts = term_counts(docs).checkpoint()
    kept = (
        counts.where("term <> ''").groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("hits").alias("all_hits"), F.collect_list(F.struct("source", "hits")).alias("hits"))
        .where(F.col("docs") >= least_docs).checkpoint()
    )
    used = kept.select("lang", "term", "all_hits", F.inline("hits"))
    totals = used.groupBy("lang", "source").agg(F.sum("hits").alias("total"))
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_hits").alias("all_total"))
    known = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    groups = (
        counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .select("lang", "source", known("total"), known("terms"), known("all_total")).checkpoint()
    )
    ranked = lambda found: found.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))

    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total", "terms"))).alias("sources"))
    pairs = sources.select("lang", "sources", F.posexplode("sources").alias("one", "own")).select("lang", "one", F.col("own.source").alias("source"), F.posexplode("sources").alias("other", "its")).where("one <> other")
    distances = pairs.join(distance_sums(kept, sources), ["lang", "one", "other"], "left")
    pair = ranked(distances.select("lang", "source", F.lit("pair").alias("part"), F.col("its.source").alias("item"), known("value")))

    p, q = share(F.col("hits"), F.col("total"), F.col("terms")), share(F.col("all_hits"), F.col("all_total"), F.col("terms"))
    apart = used.join(groups, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q")).where("p > q")
    term = ranked(apart.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))).where(F.col("rank") <= top)
    return pair.unionByName(term)
