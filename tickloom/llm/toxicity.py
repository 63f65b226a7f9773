"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, letters of other scripts that look Latin,
and digits or signs that stand for letters.  An Aho-Corasick automaton finds
the lexicon's entries at the beginnings of words, together with exception
phrases in which an entry does no harm.  The weight found, by the length of the
text, gives the score.  Lexicon, weights and exceptions are learnt from labels.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tokens import rows

#: Cyrillic and Greek letters that look like Latin ones, then digits and signs written for letters.
LOOKALIKES = str.maketrans("аеорсухіјѕԁһӏαορνικτυ" + "013457@$", "aeopcyxijsdhlaopviktu" + "oieastas")
WORD, NEXT_WORD = re.compile(r"[^\W\d_]+"), re.compile(r" [^\W\d_]+")
SHORTEST, LONGEST = 4, 14

#: Labelled documents that the lexicon is learnt from, at most.
TRAINING_ROWS = 10_000
#: Tasks that read them.
TASKS = 24
#: An entry must be so many times as frequent in toxic documents' words as in others'.
LEAST_RATIO = 20
#: The documents it stands in must be so many times likelier with its own share of toxic ones than with everyone's.
LEAST_EVIDENCE = 250
#: An exception phrase must stand in so many clean documents, and in no toxic one.
LEAST_EXCEPTIONS = 5


def fold(text: str) -> str:
    return text.lower().translate(LOOKALIKES)


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, exception phrases, and the logistic curve over the evidence."""

    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry in {*self.weights, *self.exceptions}:
            found.add_word(entry, (len(entry), self.weights.get(entry, 0.0), entry in self.exceptions))
        if len(found):
            found.make_automaton()
        return found

    def hits(self, folded: str, automaton: ahocorasick.Automaton) -> list[tuple[int, float]]:
        """Where entries begin, and their weights, without those inside an exception phrase."""
        entries, spared = [], []
        for end, (size, weight, exception) in automaton.iter(folded) if len(automaton) else ():
            at = end + 1 - size
            if at and folded[at - 1].isalpha():
                continue
            if exception and not folded[end + 1 : end + 2].isalpha():
                spared.append((at, end))
            if weight:
                entries.append((at, weight))
        return [(at, w) for at, w in entries if not any(a <= at <= b for a, b in spared)] if spared else entries

    def evidence(self, text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
        """The weight found per hundred words, and in all, both as logarithms."""
        total = sum(w for _, w in self.hits(fold(text or ""), automaton))
        return float(np.log1p(100 * total / (len((text or "").split()) + 10))), float(np.log1p(total))


def _counts(labelled: DataFrame, finder: Callable[[], Callable[[str], Iterable[str]]], name: str) -> DataFrame:
    """For each term that a finder yields from a folded text: documents and hits, by label."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = finder()
        found: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
        for part in rows(batches, "text", "toxic"):
            for text, toxic in part:
                own: dict[str, int] = defaultdict(int)
                for term in terms(fold(text)):
                    own[term] += 1
                for term, n in own.items():
                    found[term][toxic] += 1
                    found[term][2 + toxic] += n
        yield pa.RecordBatch.from_arrays([pa.array([*found], pa.string()), *(pa.array([c[k] for c in found.values()], pa.int64()) for k in range(4))], names)

    names = [name, "clean_docs", "toxic_docs", "clean_hits", "toxic_hits"]
    partial = labelled.mapInArrow(run, f"{name} string, clean_docs long, toxic_docs long, clean_hits long, toxic_hits long")
    return partial.groupBy(name).agg(*(F.sum(c).alias(c) for c in names[1:]))


def _beginnings(folded: str) -> Iterator[str]:
    yield ""  # counts the words
    for m in WORD.finditer(folded):
        word = m[0]
        yield ""
        for k in range(SHORTEST, min(len(word), LONGEST) + 1):
            yield word[:k]


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_ROWS) -> Lexicon:
    """Learn a lexicon from the texts of `docs` (doc_id, text) and their `labels` (doc_id, toxic: 0 or 1); rows without either are left out.

    Texts that share their three longest words are taken for near copies and count
    once, so that one often copied document does not bring its vocabulary in.  Uses
    at most `limit` of the texts left, chosen by a hash.  Toxic ones fill up to half
    of them, however rare they are; the curve is then set back to their true share.
    """
    words = F.transform(F.array_distinct(F.split("text", r"\s+")), lambda w: F.struct(F.length(w).alias("size"), w.alias("word")))
    longest = F.xxhash64(F.slice(F.sort_array(words, asc=False), 1, 3))
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("hash"))
    # Only ids and hashes are joined with the labels; the chosen texts are fetched afterwards.
    marked = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    known = texts.select("doc_id", "hash", longest.alias("longest")).join(marked, "doc_id")
    different = known.groupBy("longest", "toxic").agg(F.min(F.struct("hash", "doc_id")).alias("first")).select("longest", "toxic", "first.*").checkpoint()
    sizes = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in different.groupBy("toxic").count().collect()}
    if not all(sizes.values()):
        return Lexicon({})
    toxic_share = min(sizes[1], max(limit // 2, limit - sizes[0]))
    shares = {0: min(sizes[0], limit - toxic_share), 1: toxic_share}

    def chosen(toxic: int) -> DataFrame:
        # The hash thins the texts to about twice their share first, so that the limit's one task reads no more of a larger table.
        rate = min(1.0, (2 * shares[toxic] + 50) / sizes[toxic])
        thinned = different.where((F.col("toxic") == toxic) & (F.pmod("longest", F.lit(1 << 30)) <= (1 << 30) * rate))
        return thinned.orderBy("longest").limit(shares[toxic]).select("doc_id", "hash", "toxic")

    sample = (
        texts.join(F.broadcast(chosen(0).union(chosen(1))), ["doc_id", "hash"])
        .dropDuplicates(["hash", "toxic"]).select("text", "toxic").repartition(TASKS, "text").checkpoint()
    )
    counts = _counts(sample, lambda: _beginnings, "term").checkpoint()
    all_words = counts.where("term = ''").first()
    toxic_part = shares[1] / sum(shares.values())
    weight = F.log((F.col("toxic_hits") + 0.5) / all_words["toxic_hits"]) - F.log((F.col("clean_hits") + 0.5) / all_words["clean_hits"])
    docs = F.col("toxic_docs") + F.col("clean_docs")
    evidence = F.col("toxic_docs") * F.log(F.col("toxic_docs") / docs / toxic_part)
    evidence += F.when(F.col("clean_docs") > 0, F.col("clean_docs") * F.log(F.col("clean_docs") / docs / (1 - toxic_part))).otherwise(0.0)
    best = (
        counts.where(F.col("term") != "").withColumn("weight", weight)
        .where((F.col("toxic_docs") > 0) & (evidence >= float(np.log(LEAST_EVIDENCE))) & (F.col("weight") >= float(np.log(LEAST_RATIO))))
        .orderBy(F.desc(F.col("toxic_docs") * F.col("weight")), F.desc(F.length("term")), "term")
    )
    weights: dict[str, float] = {}
    for row in best.select("term", "weight").collect():
        term = row["term"]
        if not any(term.startswith(t) or t.startswith(term) for t in weights):
            weights[term] = row["weight"]
    plain = Lexicon(weights)

    def phrases() -> Callable[[str], Iterable[str]]:
        automaton = plain.automaton()

        def find(folded: str) -> Iterator[str]:
            for at, _ in plain.hits(folded, automaton):
                word = WORD.match(folded, at)[0]
                yield word
                before = folded[1 + max(folded.rfind(c, 0, max(at - 1, 0)) for c in " \t\r\n") : at]
                if len(before) > 1 and before[-1] == " ":
                    yield before + word
                if after := NEXT_WORD.match(folded, at + len(word)):
                    yield word + after[0]

        return find

    found = _counts(sample, phrases, "phrase").where(f"toxic_docs = 0 and clean_docs >= {LEAST_EXCEPTIONS}")
    exceptions = frozenset(r["phrase"] for r in found.select("phrase").collect())
    lexicon = Lexicon(weights, exceptions)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for part in rows(batches, "text", "toxic"):
            found = [(*lexicon.evidence(text, automaton), toxic) for text, toxic in part]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in zip(*found)], ["density", "total", "toxic"])

    seen = sample.mapInArrow(measure, "density double, total double, toxic double").toPandas()
    density, total, base = logistic(seen[["density", "total"]].to_numpy(), seen["toxic"].to_numpy())
    return Lexicon(weights, exceptions, (density, total, base + float(np.log(sizes[1] / shares[1]) - np.log(sizes[0] / shares[0]))))


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Coefficients of a logistic regression, the intercept last, by Newton's method with a slight ridge."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return tuple(w.tolist())


def score(text: Column, lexicon: Lexicon) -> Column:
    """The probability that a text is toxic, 0 to 1; null and empty texts are scored as texts without words."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton, (density, total, base) = lexicon.automaton(), lexicon.curve
        for texts in batches:
            found = np.array([lexicon.evidence(t, automaton) for t in texts]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(found @ [density, total] + base, -30, 30))))

    return run(text)
