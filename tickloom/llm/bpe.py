"""Byte-pair encoding by guess and check, and decoding.

A word is first covered greedily with the longest tokens of the vocabulary.
That guess is the exact encoding if no merge could have joined the two sides of
any boundary between its tokens.  All boundaries of a batch of new words are
checked together with numpy; only words that fail are merged step by step.

Works with vocabularies in the `tokenizers` JSON format that mark word ends
with a suffix and drop white space.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tokens import WordEncoder, rows

#: Stands for the word-end suffix inside this module; no byte is written as a line feed.
END = "\n"
NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if visible in Latin-1, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class WordBpe(WordEncoder):
    """Encoder and decoder for one vocabulary file."""

    def prepare(self, path: str, model: dict) -> None:
        self.letters = byte_letters()
        vocab = {self._own(t): i for t, i in model["vocab"].items()}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.text = [""] * size
        for token, i in [*model["vocab"].items(), *self.special.items()]:
            self.text[i] = token
        # How each token arises: by which merge (its rank), and of which two tokens.
        self.born = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair, whole = (vocab[self._own(a)], vocab[self._own(b)]), vocab[self._own(a) + self._own(b)]
            self.ranks.setdefault(pair, (rank, whole))
            if self.born[whole] < 0:
                self.born[whole], self.left[whole], self.right[whole] = rank, *pair
        keys = np.array([a * size + b for a, b in self.ranks], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.ranks.values()], np.int64)[order]

        # A token that merging its own letters does not give can never be right: leave it out of the guesses.
        made = np.flatnonzero(self.born >= 0)
        sound = np.ones(size, bool)
        sound[made] = self.apart(self.left[made], self.right[made], self.born[made])
        for i in made[np.argsort(self.born[made])]:
            sound[i] &= sound[self.left[i]] and sound[self.right[i]]
        self.vocab = {t: i for t, i in vocab.items() if sound[i]}
        self.base = vocab
        #: Length of the longest token that begins with these two letters.
        self.reach: dict[str, int] = {}
        for token in self.vocab:
            self.reach[token[:2]] = max(len(token), self.reach.get(token[:2], 1))

    def _own(self, token: str) -> str:
        return token[: -len(self.suffix)] + END if token.endswith(self.suffix) else token

    def apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = NEVER) -> np.ndarray:
        """For each pair of adjacent tokens: does every merge of rank under `before` leave their boundary alone?

        Goes back in time: undo the younger of the two tokens at the boundary
        and ask whether the pair that stood there then would have merged first.
        """
        fine = np.ones(len(a), bool)
        at, a, b = np.arange(len(a)), a.copy(), b.copy()
        a_ends, b_ends = np.full(len(a), before), np.full(len(a), before) - 1  # of equal ranks the leftmost merges first
        while len(at):
            key = a * len(self.born) + b
            found = np.searchsorted(self.pair_keys, key).clip(max=len(self.pair_keys) - 1)
            rank = np.where(self.pair_keys[found] == key, self.pair_ranks[found], NEVER)
            joins = (rank < a_ends) & (rank <= b_ends)
            fine[at[joins]] = False
            undo_a = self.born[a] > self.born[b]
            more = ~joins & (np.maximum(self.born[a], self.born[b]) >= 0)
            a_ends, b_ends = np.where(undo_a, self.born[a], a_ends), np.where(undo_a, b_ends, self.born[b])
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
            at, a, b, a_ends, b_ends = (x[more] for x in (at, a, b, a_ends, b_ends))
        return fine

    def guess(self, word: str) -> list[int]:
        """Cover a word from the left with the longest tokens."""
        out, at, end, vocab, reach = [], 0, len(word), self.vocab, self.reach
        while at < end:
            stop = min(end, at + reach.get(word[at : at + 2], 1))
            while True:
                if stop != end - 1 and (i := vocab.get(word[at:stop])) is not None:  # the end mark never stands alone
                    break
                stop -= 1
                if stop == at:
                    raise ValueError(f"no token covers {word[at]!r}")
            out.append(i)
            at = stop
        return out

    def merge(self, word: str) -> list[int]:
        """Merge a word's letters pair by pair, lowest rank first, leftmost among equals."""
        ids = [self.base[c] for c in [*word[:-2], word[-2:]]]
        size, ranks = len(ids), self.ranks
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]  # neighbours that are left
        heap = [(*found, at, ids[at], ids[at + 1]) for at in range(size - 1) if (found := ranks.get((ids[at], ids[at + 1])))]
        heapify(heap)
        while heap:
            _, whole, at, left, right = heappop(heap)
            other = after[at]
            if other == size or ids[at] != left or ids[other] != right:  # merged with something else meanwhile
                continue
            ids[at], ids[other] = whole, -1
            after[at] = end = after[other]
            if end < size:
                before[end] = at
            for a, b in ((before[at], at), (at, end)):
                if a >= 0 and b < size and (found := ranks.get((ids[a], ids[b]))):
                    heappush(heap, (*found, a, ids[a], ids[b]))
        return [i for i in ids if i >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Guess all words, check all boundaries at once, and merge the words that fail."""
        spelt = [(w if w.isascii() and w.isprintable() else "".join(map(self.letters.__getitem__, w.encode()))) + END for w in words]
        guesses = [self.guess(w) for w in spelt]
        sizes = np.fromiter(map(len, guesses), np.int64, len(guesses))
        flat = np.fromiter((i for g in guesses for i in g), np.int64, int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = inner[~self.apart(flat[inner], flat[inner + 1])]
        for k in np.unique(owner[wrong]):
            guesses[k] = self.merge(spelt[k])
        return [array("I", g).tobytes() for g in guesses]

    def decode(self, ids: bytes) -> str:
        """Tokens as the vocabulary writes them, joined by spaces, special ones included."""
        return " ".join(map(self.text.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=4)
def word_bpe(path: str) -> WordBpe:
    """One encoder, with what it remembers, per vocabulary and Python worker."""
    return WordBpe(path)


def encode_decode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text and decode it again.

    Returns `key`, `n_tokens`, `ids` (little-endian unsigned 32-bit ids) and
    `decoded`.  A null text counts as empty; each row is encoded by itself, so
    repeated keys and rows stay as they are.  Other columns are left out.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(vocabulary)
        for part in rows(batches, "key", "text"):
            ids = bpe.encode([t for _, t in part])
            decoded = [bpe.decode(i) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in part], keys), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                [key, "n_tokens", "ids", "decoded"],
            )

    read = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    keys = pa.int64()
    return read.mapInArrow(run, f"`{key}` long, n_tokens long, ids binary, decoded string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document, the number of its tokens and SHA-256 digests of its ids and of their decoded text."""
    return encode_decode(docs, vocabulary).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )
