"""Token ids of whole texts, encoded piece by piece between spaces.

Vocabularies split a text before they merge bytes, and never across a space
that precedes a visible character.  So texts are cut at their spaces, each
distinct piece is encoded once and remembered while it is in use, and a text's
ids are its pieces' ids joined.  Arrow finds the distinct pieces of a batch of texts.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Pieces, and words, that a worker takes in before it forgets those not used since as many came before.
MEMORY = 200_000
#: Longer pieces seldom repeat and are forgotten at once.
LONG_PIECE = 100
SPACES = regex.compile(r"\s+", regex.V1)


def load_tokenizer(path: str):
    """A vocabulary of the `tokenizers` library, without truncation and padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def library_ids(tokenizer, text: str) -> np.ndarray:
    (found,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)  # the only call that keeps no offsets
    return np.array(found.ids, "<u4")


class Memory:
    """Ids of the texts used last, in two parts: when the recent part is full it becomes the older one, which is dropped."""

    def __init__(self) -> None:
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def missing(self, texts: Iterable[str]) -> list[str]:
        """Those of the distinct `texts` that are not remembered; all others are in the recent part afterwards."""
        if len(self.recent) > MEMORY:
            self.recent, self.older = {}, self.recent
        recent, older, out = self.recent, self.older, []
        for text in texts:
            if text not in recent:
                if text in older:
                    recent[text] = older[text]
                else:
                    out.append(text)
        return out


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids; a subclass says how to encode pieces."""

    def __init__(self) -> None:
        self.pieces = Memory()

    def encode_new(self, pieces: list[str]) -> list[bytes]:
        raise NotImplementedError

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        pieces = split.flatten().dictionary_encode()
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = self.pieces.missing(distinct)
        known = self.pieces.recent
        known.update(zip(new, self.encode_new(new), strict=True))
        found = [known[p] for p in distinct]
        for piece in new:
            if len(piece) > LONG_PIECE:
                del known[piece]
        # Every piece's ids, taken from those of the distinct ones.
        sizes, codes = np.fromiter(map(len, found), np.int64, len(found)) // 4, pieces.indices.to_numpy()
        taken = sizes[codes]
        ends = np.concatenate([[0], np.cumsum(taken)])
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], taken)
        ids = np.frombuffer(b"".join(found), "<u4")[places].tobytes()
        return [ids[a:b] for a, b in pairwise((4 * ends[split.offsets.to_numpy()]).tolist())]


class ByteEncoder(PieceEncoder):
    """Encodes with the `tokenizers` library and a byte-level vocabulary, adding no special tokens.

    As a run of spaces may be one token, texts with two spaces in a row are encoded whole.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = load_tokenizer(path)
        size = self.tokenizer.get_vocab_size()
        #: Which tokens begin with a space (written as U+0120).
        self.spaced = np.array([(self.tokenizer.id_to_token(i) or "").startswith("\u0120") for i in range(size)])

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """No space precedes a text's first piece, so that is encoded by itself."""
        cut = [(t or "", "", None) if "  " in (t or "") else (t or "").partition(" ") for t in texts]
        rest = super().encode([rest if space else None for _, space, rest in cut])
        return [library_ids(self.tokenizer, first).tobytes() + ids for (first, _, _), ids in zip(cut, rest, strict=True)]

    def encode_new(self, pieces: list[str]) -> list[bytes]:
        """Encodes plain pieces, each after a space, many as one text; each begins where a token begins with a space."""
        plain = [p for p in pieces if p and not p[0].isspace()]
        # The library is fastest on texts of a few thousand letters.
        ids = np.concatenate([np.zeros(0, "<u4"), *(library_ids(self.tokenizer, " " + " ".join(plain[at : at + 256])) for at in range(0, len(plain), 256))])
        data, cuts = ids.tobytes(), [*(np.flatnonzero(self.spaced[ids]) * 4).tolist(), len(ids) * 4]
        found = dict(zip(plain, (data[a:b] for a, b in pairwise(cuts)), strict=True))
        return [found[p] if p in found else library_ids(self.tokenizer, f" {p}").tobytes() for p in pieces]


class WordEncoder(PieceEncoder):
    """Encodes with a vocabulary that marks word ends with a suffix and drops white space.

    Pieces are cut further into words, which are remembered as well.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.suffix = spec["model"]["end_of_word_suffix"]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if not self.suffix or spec["decoder"] or split["behavior"] != "Removed":
            raise ValueError(f"{path}: only vocabularies with a word-end suffix and no decoder are supported")
        self.words = regex.compile(split["pattern"]["Regex"], regex.V1)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.known_words = Memory()
        self.prepare(path, spec["model"])

    def prepare(self, path: str, model: dict) -> None:
        """Get ready to encode words: here, with the `tokenizers` library."""
        self.tokenizer = load_tokenizer(path)
        self.closing = np.array([(self.tokenizer.id_to_token(i) or "").endswith(self.suffix) for i in range(self.tokenizer.get_vocab_size())])

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Encodes all words as one text; each ends where a token carries the suffix."""
        ids = library_ids(self.tokenizer, " ".join(words))
        data, cuts = ids.tobytes(), [0, *(np.flatnonzero(self.closing[ids]) * 4 + 4).tolist()]
        return [data[a:b] for a, b in pairwise(cuts)]

    def split(self, text: str) -> list[str | int]:
        """A text's words, folded as the vocabulary wants them, and its special tokens as ids."""
        if text.isascii() and text.isprintable() and not self.specials.search(text):  # the usual case, in which nothing needs folding
            lower = text if text.islower() else text.lower()  # one string in both memories
            return [lower] if text.isalpha() else self.words.findall(lower)
        out: list[str | int] = []
        at = 0
        for m in [*self.specials.finditer(text), None]:
            part = SPACES.sub(" ", unicodedata.normalize("NFC", text[at : m.start() if m else None]))
            out += self.words.findall("".join(map(str.lower, part)))  # letter by letter: a word's end changes no letter
            if m:
                out.append(self.special[m[0]])
                at = m.end()
        return out

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        return super().encode([t and t.replace("\n", " ") for t in texts])

    def encode_new(self, pieces: list[str]) -> list[bytes]:
        split = [self.split(p) for p in pieces]
        new = self.known_words.missing({w for words in split for w in words if type(w) is str})
        known = self.known_words.recent
        known.update(zip(new, self.encode_words(new), strict=True))
        out = [b"".join([known[w] if type(w) is str else array("I", [w]).tobytes() for w in words]) for words in split]
        for word in new:
            if len(word) > LONG_PIECE:
                del known[word]
        return out


@lru_cache(maxsize=4)
def byte_encoder(path: str) -> ByteEncoder:
    """One encoder, with what it remembers, per vocabulary and Python worker."""
    return ByteEncoder(path)


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """As `byte_encoder`, for a vocabulary of words."""
    return WordEncoder(path)


def rows(batches: Iterable[pa.RecordBatch], *columns: str, size: int = 256) -> Iterator[list[tuple]]:
    """The named columns of Arrow batches as lists of at most `size` Python tuples."""
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            part = batch.slice(at, size)
            yield list(zip(*(part.column(c).to_pylist() for c in columns), strict=True))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
