"""Compressed token files: a range asymmetric numeral system with fixed frequency tables.

A block holds whole documents' ids.  Its ids are dealt over parallel lanes that
share one stream of 32-bit words, so numpy codes a row of ids at a time.  After
every `SEGMENT` rows the block keeps a checkpoint (the lanes' states and the
place in the stream), from which decoding can start, and each segment has a
checksum of its ids.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

#: Frequencies of a table sum to 2 ** SCALE.
SCALE = 20
LANES = 1024
SEGMENT = 256
LOW = np.uint64(1 << 31)
WORD = np.uint64(32)


@dataclass(frozen=True)
class Table:
    """Frequencies, where each id's range starts, and the id that owns each slot."""

    size: np.ndarray
    start: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> Table:
        """Scale counts to 2 ** SCALE, at least 1 for every id, so that any id can be written."""
        spare = (1 << SCALE) - len(counts)
        if spare < 0:
            raise ValueError(f"more than {1 << SCALE} different ids")
        total = max(1, int(counts.sum()))
        size = 1 + np.array([int(c) * spare // total for c in counts], np.int64)
        size[int(np.argmax(counts))] += (1 << SCALE) - int(size.sum())
        start = np.cumsum(size) - size
        return cls(size.astype(np.uint64), start.astype(np.uint64), np.repeat(np.arange(len(counts), dtype=np.uint32), size))


def encode(ids: np.ndarray, table: Table) -> list[dict]:
    """Segments of a block in order: words, states (a checkpoint), count of ids and their checksum."""
    out = []
    for at in range(0, len(ids), LANES * SEGMENT):
        part = ids[at : at + LANES * SEGMENT]
        padded = np.zeros(-(-len(part) // LANES) * LANES, np.uint32)
        padded[: len(part)] = part
        state, words = np.full(LANES, LOW), []
        for row in padded.reshape(-1, LANES)[::-1]:
            size, start = table.size[row], table.start[row]
            full = state >= size << np.uint64(63 - SCALE)
            words.append(state[full].astype("<u4"))
            state = np.where(full, state >> WORD, state)
            times, rest = np.divmod(state, size)
            state = (times << np.uint64(SCALE)) + rest + start
        out.append({"words": np.concatenate(words[::-1]).tobytes(), "states": state.astype("<u8").tobytes(), "ids": len(part), "crc": zlib.crc32(part.astype("<u4").tobytes())})
    return out


def decode(segment: dict, table: Table) -> np.ndarray:
    """The ids of one segment; raises ValueError if they do not match the checksum."""
    words, state = np.frombuffer(segment["words"], "<u4").astype(np.uint64), np.frombuffer(segment["states"], "<u8").astype(np.uint64)
    count, at = segment["ids"], 0
    out = np.empty((-(-count // LANES), LANES), np.uint32)
    mask = np.uint64((1 << SCALE) - 1)
    for row in out:
        slot = state & mask
        row[:] = table.owner[slot]
        state = table.size[row] * (state >> np.uint64(SCALE)) + slot - table.start[row]
        short = np.flatnonzero(state < LOW)
        state[short] = (state[short] << WORD) | words[at : at + len(short)]
        at += len(short)
    ids = out.reshape(-1)[:count]
    if zlib.crc32(ids.astype("<u4").tobytes()) != segment["crc"]:
        raise ValueError("a token segment does not match its checksum")
    return ids
