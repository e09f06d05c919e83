"""Hashed character and word n-grams of whole texts, for linear models.

A text is seen as relative n-gram frequencies, so the score of a linear model
is the mean weight over the text's n-gram positions and needs no counting.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from roamsettle.llm.arrays import split_words, string_bytes

_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)
BLOCK = 1 << 17     # n-grams whose weights are looked up at a time


def characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts and the row offsets into them."""
    raw, ends = string_bytes(texts)
    first = (raw & 0xC0) != 0x80
    codes = np.frombuffer(raw.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum(first)])[ends]


def character_ngrams(texts: pa.Array, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-gram starting at every character, with row offsets. N-grams
    at the end of a text run on into spaces, so every text with a character
    has as many n-grams as characters."""
    codes, ends = characters(texts)
    hashed = codes * _MULTIPLIERS[0]
    for i in range(1, size):
        following = np.full(len(codes), 32, np.uint32)
        following[:max(0, len(codes) - i)] = codes[i:]
        for back in range(1, i + 1):  # the last places of each text
            at = ends[1:] - back
            following[at[at >= ends[:-1]]] = 32
        hashed += following * _MULTIPLIERS[i]
        hashed ^= hashed >> np.uint32(15)
    return (hashed * np.uint32(0x2C1B3C6D) >> np.uint32(32 - bits)).astype(np.int32), ends


def word_ngrams(texts: pa.Array, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of ``size`` words starting at every word, with row offsets;
    at the end of a text they are shorter."""
    words = split_words(texts)
    h = words.hashes()
    total = h.copy()
    last = words.starts[1:][words.rows] if len(h) else np.zeros(0, np.int64)
    for i in range(1, size):
        inside = np.arange(len(h)) + i < last
        total[:max(0, len(h) - i)] += np.where(inside[:max(0, len(h) - i)], h[i:], 0) * np.uint64(2 * i + 1)
    mixed = (total ^ (total >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - bits)).astype(np.int32), words.starts


def row_means(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean of the values (1-D or 2-D) of each row; 0 for rows without any."""
    counts = np.diff(ends)
    out = np.zeros((len(counts), *values.shape[1:]), np.float64)
    full = counts > 0
    if full.any():
        out[full] = np.add.reduceat(values, ends[:-1][full], axis=0, dtype=np.float64)
        out[full] /= counts[full].reshape(-1, *[1] * (values.ndim - 1))
    return out


def mean_weights(weights: np.ndarray, index: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean of the rows of ``weights`` that ``index`` names, for each text; 0
    for texts without any. They are looked up in blocks, so the longest text
    takes no more memory than its index."""
    counts = np.diff(ends)
    full = np.flatnonzero(counts)
    first, out = ends[full], np.zeros((len(counts), weights.shape[1]))
    for a in range(0, len(index), BLOCK):
        block = slice(np.searchsorted(first, a, side="right") - 1, np.searchsorted(first, a + BLOCK))
        at = np.maximum(first[block], a) - a
        out[full[block]] += np.add.reduceat(weights[index[a:a + BLOCK]], at, axis=0, dtype=np.float64)
    out[full] /= counts[full][:, None]
    return out


def frequencies(index: np.ndarray, ends: np.ndarray, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-grams of each row with their relative frequencies."""
    out = []
    for a, b in zip(ends[:-1], ends[1:]):
        found, counts = np.unique(index[a:b], return_counts=True)
        out.append((found.astype(np.int64), counts / max(1, b - a)))
    return out
