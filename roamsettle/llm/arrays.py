"""Vectorised text helpers that run inside Spark tasks, on Arrow batches.

A *word* is a maximal run of characters other than the six ASCII white-space
characters. Words of a slice of rows are handled as integer codes into a
dictionary of distinct words, so per-word work is done once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time inside a task; keeps the working arrays of a Python
# worker to some tens of MB whatever the size of the Arrow batches.
SLICE_BYTES = 3_000_000

_SEED = np.random.RandomState(20240501)
_BYTE_VALUES = _SEED.randint(0, 1 << 62, 256, dtype=np.int64).astype(np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def text_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """A text column with null as the empty string."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.string()), "")


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``limit`` bytes of text;
    a single longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
    ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string array and the row offsets into them."""
    if len(strings) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    ends = np.frombuffer(offsets, np.int32, len(strings) + 1, strings.offset * 4).astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0]:ends[-1]], ends - ends[0]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string, the same in every task."""
    raw, ends = string_bytes(strings)
    lengths = np.diff(ends)
    out = np.zeros(len(lengths), np.uint64)
    full = lengths > 0
    if full.any():
        place = np.arange(len(raw)) - np.repeat(ends[:-1], lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _ODD, np.uint64))
        out[full] = np.add.reduceat(_BYTE_VALUES[raw] * powers[place], ends[:-1][full])
    return mix(out + lengths.astype(np.uint64) * _ODD)


@dataclass
class Words:
    """The words of a slice of texts, in order."""

    codes: np.ndarray       # of each word, into ``distinct``
    starts: np.ndarray      # first word of each text; one more entry at the end
    distinct: pa.Array      # distinct words

    @property
    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_strings(self.distinct)[self.codes]


def split_words(texts: pa.Array) -> Words:
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    ends = parts.offsets.to_numpy().astype(np.int64)
    ends = ends - ends[0]
    present = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(present)])
    coded = flat.filter(pa.array(present)).dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), before[ends], coded.dictionary)


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and 64-bit hashes of all windows of ``size`` words; a text with
    fewer words (but one at least) has its whole sequence as one window."""
    h, counts = words.hashes(), np.diff(words.starts)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    rows = words.rows
    total = h * factors[0] if len(h) else h
    for i in range(1, size):
        total[:max(0, len(h) - i)] += h[i:] * factors[i]
    room = words.starts[1:][rows] - np.arange(len(h)) if len(h) else np.zeros(0, np.int64)
    full = room >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    extra = np.zeros(len(short), np.uint64)
    for n, row in enumerate(short):
        own = h[words.starts[row]:words.starts[row + 1]]
        extra[n] = (own * factors[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    out_rows, out = np.concatenate([rows[full], short]), np.concatenate([total[full], extra])
    if len(short):
        order = np.argsort(out_rows, kind="stable")
        out_rows, out = out_rows[order], out[order]
    return out_rows, mix(out)


def sum_by_row(values: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, weights=values, minlength=n)[:n]
