"""Canonical Huffman codes of limited length, with numpy encoding and table-driven decoding.

Bits are packed from the high end of each byte. A checkpoint is the bit at
which every `CHECKPOINT`-th id of a block starts, so all stretches between
checkpoints are decoded side by side.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
CHECKPOINT = 512


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Best code length of every symbol with a count above 0, at most max_bits (package-merge)."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need codes of more than {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    levels, packages = [], np.zeros(0)
    for _ in range(max_bits):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        levels.append(rank < len(leaves))  # which places of the merged list hold single symbols
        merged = merged[rank]
        packages = merged[0:len(merged) // 2 * 2:2] + merged[1::2]
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        singles = int(is_leaf[:take].sum())
        lengths[order[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, symbol), so the lengths alone restore them."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.uint64)
    if len(order):
        top = int(lengths.max())
        steps = np.uint64(1) << (top - lengths[order].astype(np.uint64))
        first = np.concatenate([[np.uint64(0)], np.cumsum(steps)[:-1]])
        codes[order] = first >> (top - lengths[order].astype(np.uint64))
    return codes


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbol and code length for every possible next `bits` bits."""
    bits = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.int64(1) << (bits - lengths[order].astype(np.int64))
    symbols = np.zeros(1 << bits, np.uint32)
    symbols[:int(spans.sum())] = np.repeat(order, spans)
    return symbols, np.maximum(lengths[symbols], 1).astype(np.int64), bits


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The packed bits of `ids` and the checkpoints."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    word = starts >> 5
    shifted = codes[ids] << (64 - size - (starts & 31)).astype(np.uint64)
    n_words = int(ends[-1] >> 5) + 2 if len(ids) else 1
    # Codes do not overlap, so adding them up sets the bits; sums stay below 2^32 and exact.
    high = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), n_words)
    low = np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words)
    packed = (high + low).astype(np.uint64).astype(">u4").tobytes()
    return packed[:(int(ends[-1]) + 7) // 8 if len(ids) else 0], starts[::CHECKPOINT]


def decode(packed: bytes, count: int, checkpoints: np.ndarray,
           table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The `count` ids of a block; one step decodes one id of every stretch."""
    symbols, sizes, bits = table
    data = np.frombuffer(packed + bytes(8), np.uint8).astype(np.uint32)
    windows = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    at = np.array(checkpoints, np.int64)
    out = np.zeros((CHECKPOINT, len(at)), np.uint32)
    last = 8 * len(packed)
    for step in range(min(CHECKPOINT, count)):
        window = windows[at >> 3] >> (32 - bits - (at & 7)).astype(np.uint32) & np.uint32((1 << bits) - 1)
        out[step] = symbols[window]
        at = np.minimum(at + sizes[window], last)
    return out.T.reshape(-1)[:count]
