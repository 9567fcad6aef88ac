"""Encoding whole texts piece by piece, so that a piece seen before is only looked up.

Word-level and byte-level tokenizers never let a token cross from a
non-blank to a blank character. A text can therefore be cut there, and each
distinct piece be encoded once per task. The memory for known pieces is
bounded: past the limit they are forgotten and learned again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_LIMIT = 1_200_000
CHARS_AT_ONCE = 4_000_000


class _Numbers(dict):
    """Numbers pieces in order of appearance and lists the new ones."""

    def __init__(self) -> None:
        self.new: list = []

    def __missing__(self, piece) -> int:
        n = self[piece] = len(self)
        self.new.append(piece)
        return n


class PieceEncoder:
    """ids of many pieces at once; `encode` gets the new pieces and returns a list of ids for each."""

    def __init__(self, encode: Callable[[list], list[list[int]]], limit: int = PIECE_LIMIT) -> None:
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 16, np.int64)

    def _learn(self) -> None:
        new, first = self.numbers.new, len(self.numbers) - len(self.numbers.new)
        self.numbers.new = []
        found = self.encode(new)
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        start = int(self.ends[first - 1]) if first else 0
        ends = start + np.cumsum(sizes)
        flat = np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum()))
        self.ends = _room(self.ends, len(self.numbers))
        self.ids = _room(self.ids, int(ends[-1]))
        self.ends[first:len(self.numbers)] = ends
        self.ids[start:int(ends[-1])] = flat

    def __call__(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of `texts` (lists of pieces) one after the other, and where each text's ids end."""
        if len(self.numbers) > self.limit:
            self._forget()
        count = sum(map(len, texts))
        which = np.fromiter((n for t in texts for n in map(self.numbers.__getitem__, t)), np.int64, count)
        if self.numbers.new:
            self._learn()
        starts = np.where(which > 0, self.ends[which - 1], 0)
        sizes = self.ends[which] - starts
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if count else 0
        ids = self.ids[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]
        pieces_end = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
        return ids, np.concatenate([[0], ends])[pieces_end]


def _room(a: np.ndarray, size: int) -> np.ndarray:
    return a if size <= len(a) else np.concatenate([a, np.zeros(max(size, 2 * len(a)) - len(a), a.dtype)])


def in_parts(batches: Iterable[pa.RecordBatch], text: str = "text",
             chars: int = CHARS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about `chars` characters (one row at least)."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(sizes):
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + chars, "right")))
            yield batch.slice(at, end - at)
            at = end


def texts_of(batch: pa.RecordBatch, text: str = "text") -> list[str]:
    """The texts of a batch; empty for null."""
    return [t or "" for t in batch[text].to_pylist()]


def free_name(name: str, taken: list[str]) -> str:
    """`name`, with as many underscores after it as it takes to differ from all columns there are."""
    while name.lower() in {t.lower() for t in taken}:
        name += "_"
    return name
