"""Hashes of words and of word n-grams, computed over whole batches of documents at once."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of them don't cancel out."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the odd factor, modulo 2^64."""
    out = np.full(n, ODD)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word between ASCII white space, A-Z read as a-z, in order."""
    raw = np.frombuffer(text, np.uint8)
    if not len(raw):
        return np.zeros(0, np.uint64)
    inside = np.concatenate([[False], ~SPACES[raw], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Byte i of a word counts its value times the factor to the power i.
    owner = np.repeat(starts, np.diff(np.append(starts, len(raw))))
    place = np.concatenate([np.zeros(starts[0], np.int64), np.arange(starts[0], len(raw)) - owner])
    values = (LOWER[raw].astype(np.uint64) + np.uint64(1)) * powers(int(place.max()) + 1)[place]
    values[~inside[1:-1]] = 0
    return mixed(np.add.reduceat(values, starts) + lengths.astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per ``n`` consecutive words, in order; empty when there are fewer."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * ODD + words[i : i + count]
    return mixed(total)


def shingles(text: bytes, n: int = 5) -> np.ndarray:
    """The distinct ``n``-word shingles of a text as ascending hashes; a shorter text is one shingle."""
    words = word_hashes(text)
    return np.unique(ngram_hashes(words, min(n, len(words)))) if len(words) else words
