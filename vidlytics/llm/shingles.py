"""Word shingles of whole Arrow batches as 64-bit hashes, computed with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_rng = np.random.default_rng(20240501)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER] * ~_BLANK  # A-Z hash as a-z, white space as nothing
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, _STEP)]), dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string column, and the offsets of its rows; NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    data = texts.buffers()[2]
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each row's first word (with the total at the end)."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    blank = _BLANK[data]
    begins = np.empty(len(data), bool)
    begins[0] = True
    begins[1:] = blank[:-1]
    begins[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & ~blank)
    firsts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), firsts
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    size = 1 << int(lengths.max()).bit_length()
    return mixed(np.add.reduceat(_BYTE[data[starts[0] :]] * _powers(size)[place], starts - starts[0])), firsts


def windows(words: np.ndarray, size: int = WORDS) -> np.ndarray:
    """Hash of each run of ``size`` words; one hash of all words if there are fewer; nothing without words."""
    n = min(len(words), size)
    if not n:
        return words
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k : k + len(total)] * _powers(64)[k + 1]
    return mixed(total + np.uint64(n))


def shingle_sets(texts: pa.Array, size: int = WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each row."""
    words, firsts = word_hashes(texts)
    return [np.unique(windows(words[a:b], size)) for a, b in zip(firsts, firsts[1:], strict=False)]
