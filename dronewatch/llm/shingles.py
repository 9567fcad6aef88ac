"""Sets of word shingles as sorted 64-bit hashes, and minima of many hash functions over them."""

from __future__ import annotations

import numpy as np
import xxhash

WORD_LIMIT = 500_000
_ODD = np.random.default_rng(7).integers(0, 1 << 32, 2048, dtype=np.uint32) | np.uint32(1)
_FLIP = np.random.default_rng(8).integers(0, 1 << 32, 2048, dtype=np.uint32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


_hashes = _WordHashes()


def forget_words() -> None:
    """Free the memory for known words, at the end of a task."""
    _hashes.clear()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, width: int) -> np.ndarray:
    """Distinct `width`-word shingles of a text, A-Z in lower case; a shorter text is one shingle.

    Words are separated by the ASCII blanks 0x20 and 0x09 to 0x0D.
    """
    words = text.encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(_hashes) > WORD_LIMIT:
        _hashes.clear()
    h = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(width, len(h))
    run = h[:len(h) - width + 1]
    for i in range(1, width):
        run = mix(run) + h[i:len(h) - width + 1 + i]
    return np.unique(mix(run))


def set_hash(values: np.ndarray) -> int:
    """One signed 64-bit hash of a whole set."""
    return int((mix(values + np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64)
                + np.uint64(len(values))).astype(np.int64))


def bands(sets: list[np.ndarray], n_bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per set n_bands hashes, each of the minima of `rows` hash functions, and a signature; all sets must have members.

    Two sets agree in one band with probability (Jaccard similarity) ** rows. The signature holds two bits of
    every minimum, to be compared with `agreeing`. They are taken after mixing: the lowest bits of a minimum itself
    depend on the shingle alone, so different minima would agree in all functions or in none.
    """
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    out = np.zeros((len(sets), n_bands), np.uint64)
    signature = np.zeros((len(sets), -(-n_bands * rows // 32)), np.uint64)
    for b in range(n_bands):
        for r in range(rows):
            i = b * rows + r
            least = np.minimum.reduceat((flat * _ODD[i]) ^ _FLIP[i], starts).astype(np.uint64)
            out[:, b] = mix(out[:, b] + least + np.uint64(i + 1))
            signature[:, i // 32] |= (mix(least + np.uint64(i + 1)) & np.uint64(3)) << np.uint64(2 * (i % 32))
    return out.astype(np.int64), signature


def agreeing(a: np.ndarray, b: np.ndarray, n_minima: int) -> np.ndarray:
    """For rows of two signature tables, how many of their minima agree in both bits."""
    other = a ^ b
    other = (other | (other >> np.uint64(1))) & np.uint64(0x5555555555555555)
    return n_minima - np.bitwise_count(other).sum(axis=1, dtype=np.int64)
