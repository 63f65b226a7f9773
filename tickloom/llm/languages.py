"""Language identification with a string kernel.

Two texts are as alike as the character n-grams (one to three letters) that
both contain: the blended-spectrum presence kernel.  Nyström landmarks, a
sample of the training texts, stand in for the kernel's full feature space, and
one ridge regression per language separates it from the rest.  As the kernel is
an inner product of presence vectors, landmarks and weights fold into one
matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: n-grams are hashed to so many places.
PLACES = 1 << 15
#: Labelled texts that the regression is fitted on, and landmarks among them, at most.
TRAINING_ROWS = 4000
LANDMARKS = 400
RIDGE = 1e-3
#: How steeply the regressions' lead over each other turns into a score.
STEEPNESS = 8.0
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")  # fractions and Roman numerals are no letters


def has_letter(text: str | None) -> bool:
    return bool(text and LETTER.search(text))


def presence(texts: list[str]) -> np.ndarray:
    """A row per text of length 1, equal and above 0 at each n-gram that the text contains."""
    out = np.zeros((len(texts), PLACES), np.float32)
    for row, text in zip(out, texts, strict=True):
        for at in range(0, max(1, len(text)), 1 << 20):  # overlaps by two letters
            codes = np.frombuffer(f" {text[at : at + (1 << 20) + 2].lower()} ".encode("utf-32-le", "surrogatepass"), "<u4").copy()
            codes[(codes < 97) | ((codes > 122) & (codes < 0xC0))] = 32  # all that is no letter
            pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
            triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
            for grams in (codes, pairs, triples):
                row[(grams * np.uint32(0xC2B2AE35)) >> np.uint32(17)] = 1
    out /= np.sqrt(out.sum(1, keepdims=True))
    return out


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # place x language

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The language and a score from 0 to 1; `und` and 0 for texts without a letter."""
        known = [k for k, t in enumerate(texts) if has_letter(t)]
        out = [(UNKNOWN, 0.0)] * len(texts)
        if known and self.languages:
            leads = presence([texts[k] for k in known]) @ self.weights
            odds = np.exp(STEEPNESS * (leads - leads.max(1, keepdims=True)))
            best = odds.argmax(1)
            for k, b, s in zip(known, best.tolist(), (1 / odds.sum(1)).tolist(), strict=True):
                out[k] = (self.languages[b], s)
        return out


def fit(labelled: DataFrame, limit: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from rows with text and lang; rows where either is null, or the text has no letter, are left out.

    Uses at most `limit` different texts, evenly from all languages by a hash of
    the text.  Without any training text the model answers `und` throughout.
    """
    known = labelled.where("lang is not null").where(F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("hash"))
    different = known.select("lang", "hash").distinct().checkpoint()
    sizes = different.groupBy("lang").agg(F.count("*").alias("size"))
    share = max(1, limit // max(1, sizes.count()))
    # A hash thins every language to about twice its share first, so that a frequent one is not sorted in one task.
    thinned = different.join(F.broadcast(sizes), "lang").where(F.pmod("hash", F.lit(1 << 20)) * F.col("size") <= (2 * share + 50) * (1 << 20))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = thinned.withColumn("place", place).where(F.col("place") <= share).select("lang", "hash")
    found = known.join(F.broadcast(chosen), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).toPandas().sort_values(["hash", "lang"])
    if not len(found):
        return LanguageModel([], np.zeros((PLACES, 0), np.float32))
    names = sorted(found["lang"].unique())
    texts = found["text"].tolist()
    landmarks = presence(texts[:LANDMARKS])
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])  # the landmarks' kernel to the power -1/2
    features = np.vstack([presence(texts[at : at + 128]) @ landmarks.T for at in range(0, len(texts), 128)]) @ root
    targets = np.where(found["lang"].to_numpy()[:, None] == np.array(names, object), 1.0, -1.0)
    weights = np.linalg.solve(features.T @ features + RIDGE * len(texts) * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(names, (landmarks.T @ (root @ weights)).astype(np.float32))


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred, score and has_letter for each text.

    Where lang_pred is `und`, has_letter tells a text that the model knows no language for from one in no language.
    """

    @F.pandas_udf("lang_pred string, score double, has_letter boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            values = texts.tolist()
            found = [x for at in range(0, len(values), 64) for x in model.predict(values[at : at + 64])]
            yield pd.DataFrame(found, columns=["lang_pred", "score"]).assign(has_letter=[has_letter(t) for t in values])

    return run(text)
