"""Nearby codewords of the binary Golay code, as keys for fuzzy matching.

The code has 4096 words of 23 bits, and every 23-bit word lies within three
bits of exactly one of them. A word's *home* is the index of that codeword. Its
*near* indices are the homes of itself and of all words one bit away: one index
for a word within two bits of its codeword, and at most six for the others. Two
words that differ in at most two bits have a near index in common, as a word
between them is at most one bit from both; and the near indices of a word hold
the home of every word one bit away.
"""

from __future__ import annotations

from functools import cache

import numpy as np

BITS = 23
# x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 divides x^23 + 1.
GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of every value of every byte of a word, and the error (at
    most three bits) that leaves each of the 2048 remainders."""
    single = [_remainder(1 << bit) for bit in range(BITS)]
    of_byte = np.zeros((3, 256), np.uint32)
    for bit in range(BITS):
        byte, place = divmod(bit, 8)
        of_byte[byte, np.arange(256) >> place & 1 == 1] ^= np.uint32(single[bit])
    errors = np.zeros(2048, np.uint32)
    for a in range(BITS):
        for b in range(a, BITS):
            for c in range(b, BITS):
                flipped = {a} if a == b == c else {a, c} if a == b or b == c else {a, b, c}
                left = 0
                for bit in flipped:
                    left ^= single[bit]
                errors[left] = sum(1 << bit for bit in flipped)
    return of_byte, errors


def home(words: np.ndarray) -> np.ndarray:
    """Index (its upper 12 bits) of the codeword closest to each 23-bit word."""
    of_byte, errors = _tables()
    left = of_byte[0, words & 255] ^ of_byte[1, words >> 8 & 255] ^ of_byte[2, words >> 16]
    return (words ^ errors[left]) >> 11


def near(words: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray]:
    """Near indices of each word, as a sorted table with one row per word, and
    which of its entries are no repeats. ``bits``: how many can differ."""
    flips = np.concatenate([[0], 1 << np.arange(bits)]).astype(np.uint32)
    found = np.sort(home(words[:, None] ^ flips), axis=1)
    return found, np.concatenate([np.ones((len(words), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
