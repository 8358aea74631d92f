"""Hashes of word n-grams for many texts at once, and their MinHash bands."""

from __future__ import annotations

from functools import lru_cache
from math import ceil, log

import numpy as np

WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all others."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``string_hashes`` takes the hash of any stretch of ``data``."""
    up, _ = _powers(1 << max(22, len(data).bit_length()))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * up[: len(data)], dtype=np.uint64)])


def string_hashes(sums: np.ndarray, begins: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Hashes of the strings that begin at ``begins``, equal for equal strings wherever they lie."""
    _, down = _powers(1 << max(22, (len(sums) - 1).bit_length()))
    return mixed((sums[begins + lengths] - sums[begins]) * down[begins])


def text_shingles(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted, distinct hashes of the runs of five words in each text.

    Words are runs of anything but ASCII white space.  A text of one to four words has one shingle, all
    of it, and a text without words has none.
    """
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    words = string_hashes(byte_sums(data), begins, ends - begins)
    of_text = np.searchsorted(begins, np.cumsum([1, *(len(text) + 1 for text in texts)]))
    padded = np.concatenate([words, np.zeros(WORDS - 1, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        runs = runs * np.uint64(_BASE) + padded[k : k + len(words)]
    runs = mixed(runs)
    result = []
    for first, last in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True):
        if 0 < last - first < WORDS:
            whole = last - first
            for word in words[first:last].tolist():
                whole = (whole * _BASE + word) % (1 << 64)
            result.append(mixed(np.array([whole], np.uint64)))
        else:
            result.append(np.unique(runs[first : max(first, last - WORDS + 1)]))
    return result


def tune_bands(similarity: float, recall: float, most_hashes: int) -> tuple[int, int]:
    """Bands, and rows in each, that find pairs of the given similarity with the wanted recall.

    More rows a band admit fewer unlike pairs, so the longest bands that ``most_hashes`` allow are taken.
    """
    choices = [(ceil(log(1 - recall) / log(1 - similarity**rows)), rows) for rows in range(1, 17)]
    return max((c for c in choices if c[0] * c[1] <= most_hashes), key=lambda c: c[1])


def band_hashes(shingles: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash for each band of each text's MinHash signature; texts must have shingles."""
    if not shingles:
        return np.zeros((0, bands), np.int64)
    values = np.concatenate(shingles)
    starts = np.cumsum([0, *(len(s) for s in shingles[:-1])])
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    result = np.empty((len(shingles), bands), np.uint64)
    for band in range(bands):
        joined = np.full(len(shingles), band + 1, np.uint64)
        for factor in factors[band * rows : (band + 1) * rows]:
            joined = mixed(joined * np.uint64(_BASE) + np.minimum.reduceat(values * factor, starts))
        result[:, band] = joined
    return result.view(np.int64)
