"""Periodic runs in texts: stretches of words that repeat with a period at least three times.

Periods under `DIRECT` words are found by comparing a text with itself, shifted.  For longer
ones, positions are selected at every scale by the hashes of the words after them, so
that equal contexts have equal selected positions (a string synchronising set).  A
run then holds two selected positions with the same context one period apart, and
such pairs propose periods.  Hashes inside stretches of a much smaller period are
left out of the selection, as they would select every position; those stretches
are runs themselves and were found at a smaller scale.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tokens import rows

#: Periods below this, one and a half times the smallest scale, need no selected positions.
DIRECT = 12
#: A run's length: at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words of several texts that are searched together.
TOGETHER = 1 << 17
NONE = np.iinfo(np.uint64).max
SPACE = re.compile(r"[\x20\x09-\x0D]+")


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A hash of two hashes, in this order."""
    x = (a ^ (a >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Contexts:
    """Hashes of the 2**k words from each position on, for every k."""

    def __init__(self, words: np.ndarray):
        first = words.astype(np.uint64) + np.uint64(1)
        self.levels = [mix(first, first)]

    def __getitem__(self, k: int) -> np.ndarray:
        while len(self.levels) <= k:
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(mix(last[:-half], last[half:]) if len(last) > half else last[:0])
        return self.levels[k]

    def extend(self, a: np.ndarray, b: np.ndarray, step: int, longest: int) -> np.ndarray:
        """For pairs of positions a < b, how many words from them on (step 1), or before them (-1), are equal: under `longest`."""
        out = np.zeros(len(a), np.int64)
        for k in range(longest.bit_length() - 1, -1, -1):
            width, hashes = 1 << k, self[k]
            if len(hashes):
                low, high = (a + out, b + out) if step > 0 else (a - out - width, b - out - width)
                fits = (low >= 0) & (high < len(hashes))
                out += width * (fits & (hashes[low * fits] == hashes[high * fits]))
        return out


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` values in a row."""
    done, out = 1, values
    while done < width:
        more = min(done, width - done)
        out = np.minimum(out[:-more], out[more:]) if len(out) > more else out[:0]
        done += more
    return out


def direct(words: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) of at least three periods and eight words, for periods under `DIRECT`."""
    out = []
    for period in range(1, min(DIRECT, len(words))):
        edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False)).reshape(-1, 2)
        length = edges[:, 1] - edges[:, 0] + period
        found = edges[length >= max(8, LEAST_PERIODS * period)]
        out.append(np.column_stack([found[:, 0], found[:, 1] + period, np.full(len(found), period)]))
    return np.concatenate([np.zeros((0, 3), np.int64), *out])


def primitive(runs: np.ndarray) -> np.ndarray:
    """Of runs with the same words, that with the smallest period: the others are its multiples."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.diff(runs[:, 0], prepend=-1).astype(bool) | np.diff(runs[:, 1], prepend=-1).astype(bool)]


def find(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs (start, end, period) in word numbers, for texts of at most `longest` words."""
    runs, contexts = primitive(direct(words)), Contexts(words)
    k = 3
    while 9 << k <= 2 * longest:  # a run at this scale has three periods of 1.5 * 2**k words
        scale = 1 << k
        hashes = contexts[k].copy()
        small = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
        marks = np.zeros(len(words) + 1, np.int64)
        np.add.at(marks, small[:, 0], 1)
        np.add.at(marks, small[:, 1] - scale + 1, -1)
        hashes[np.cumsum(marks)[: len(hashes)] > 0] = NONE
        lowest = least(hashes, scale + 1)
        ends = np.minimum(hashes[: len(lowest)], hashes[scale : scale + len(lowest)])
        chosen = np.flatnonzero((ends == lowest) & (lowest != NONE))
        context = contexts[k + 1]
        chosen = chosen[chosen < len(context)]
        order = chosen[np.argsort(context[chosen], kind="stable")]
        keys, pairs = context[order], []
        for apart in range(1, 10):  # such a context recurs after more than a third of the scale
            same = np.flatnonzero(keys[apart:] == keys[:-apart]) if len(keys) > apart else keys[:0].astype(int)
            a, b = order[same], order[same + apart]
            near = (2 * (b - a) >= 3 * scale) & (b - a < 3 * scale)
            pairs.append(np.column_stack([a[near], b[near]]))
        a, b = np.concatenate(pairs).T
        if len(a):
            before, after = contexts.extend(a, b, -1, longest), contexts.extend(a, b, 1, longest)
            found = np.unique(np.column_stack([a - before, b + after, b - a]), axis=0)
            found = found[found[:, 1] - found[:, 0] >= LEAST_PERIODS * found[:, 2]]
            runs = primitive(np.concatenate([runs, found]))
        k += 1
    return runs[runs[:, 1] - runs[:, 0] >= LEAST_WORDS]


def text_runs(texts: list[str | None]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Each text's words and its runs (start, length, period), by start and period."""
    split = [[w for w in SPACE.split(t or "") if w] for t in texts]
    order = sorted(range(len(texts)), key=lambda k: len(split[k]))
    out: list[np.ndarray] = [np.zeros((0, 3), np.int64)] * len(texts)
    room, group = 0, 0
    groups = []
    for k in order:  # texts of similar length go together, as many as fit
        room += len(split[k]) + 1
        if room > TOGETHER:
            room, group = len(split[k]) + 1, group + 1
        groups.append((group, k))
    for _, some in groupby(groups, key=lambda g: g[0]):
        members = [k for _, k in some if len(split[k]) >= LEAST_WORDS]
        if not members:
            continue
        sizes = np.array([len(split[k]) + 1 for k in members])
        starts = np.cumsum(sizes) - sizes
        # A number of its own after each text keeps runs from crossing into the next.
        words = pa.array([w for k in members for w in (*split[k], None)], pa.large_string()).dictionary_encode().indices
        words = pc.fill_null(words, -1).to_numpy().astype(np.int64)
        words[starts + sizes - 1] = len(words) + np.arange(len(members))
        found = find(words, int(sizes.max()))
        owner = np.searchsorted(starts, found[:, 0], "right") - 1
        found = np.column_stack([found[:, 0] - starts[owner], found[:, 1] - found[:, 0], found[:, 2]])
        cuts = np.searchsorted(owner, np.arange(len(members) + 1))
        for k, a, b in zip(members, cuts[:-1], cuts[1:], strict=True):
            out[k] = found[a:b][np.lexsort((found[a:b, 2], found[a:b, 0]))]
    return zip(split, out, strict=True)


def collapse(words: list[str], runs: np.ndarray) -> str:
    """The words joined by spaces, of every run only its first period."""
    if not len(runs):
        return " ".join(words)
    marks = np.zeros(len(words) + 1, np.int64)
    np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
    np.add.at(marks, runs[:, 0] + runs[:, 1], -1)
    return " ".join([words[k] for k in np.flatnonzero(np.cumsum(marks[:-1]) == 0)])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Per row doc_id, its `runs` (start, length, period: word numbers) and the text `collapsed` to one period of each run.

    A run is a stretch of at least 24 words and three periods that cannot be made
    longer; the period is its smallest.  Words are split at ASCII white space.  Null
    texts count as empty and have no runs; repeated rows stay; other columns are left out.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows(batches, "doc_id", "text"):
            runs, texts = [], []
            for words, found in text_runs([t for _, t in part]):
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found.tolist()])
                texts.append(collapse(words, found))
            yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in part], pa.int64()), pa.array(runs, run_type), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of `periodic_runs` the number of runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    Of runs with as many repetitions that with the smallest start counts, then that with the smallest period.
    """
    # Repetitions are compared as fractions, by multiplying crosswise.
    better = lambda x, best: x["length"] * best["period"] > best["length"] * x["period"]
    best = F.when(F.size("runs") > 0, F.aggregate("runs", F.element_at("runs", 1), lambda best, x: F.when(better(x, best), x).otherwise(best)))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
