"""Packing documents into training windows with related neighbours.

All documents are encoded once, and the share of documents that hold each token
is counted over the whole corpus. Each document then goes where the others with
its most telling token go, wherever they were stored, and is packed there in
shards of bounded size. A shard is indexed by token with BM25 weights; a window
starts from a seed document and takes the seed's nearest unused neighbours,
best first, then those of the next unused document, until it is full. The last
one is cut where the window ends and its rest stays available, so windows hold
no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamsettle.llm.arrays import slices, text_of
from roamsettle.llm.shared import stored
from roamsettle.llm.tokens import encoder

SHARD_TOKENS = 500_000      # ids indexed together
FIRST_TERMS = 12            # rarest tokens looked up first; more follow while a window has room
K1, B = 1.2, 0.75           # the usual BM25 constants

PART_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint, token_ids array<int>")


def _names(schema: str) -> list[str]:
    return [f.split()[0] for f in schema.split(", ")]


def encoded_parts(docs: DataFrame, vocabulary: str, end_id: int, window: int) -> DataFrame:
    """Token ids of whole texts, with ``end_id`` behind each, in parts of at
    most ``window`` ids (little-endian 32-bit integers)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, ends = coder.encode(text_of(rows, "text"), end_id)
                ids, totals = ids.astype("<i4"), np.diff(ends)
                counts = -(-totals // window)
                row = np.repeat(np.arange(len(counts)), counts)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * window
                cuts = np.append(ends[row] + start, ends[-1])
                for a in range(0, len(row), 2000):
                    some, at = row[a:a + 2000], cuts[a:a + 2001]
                    data = pa.BinaryArray.from_buffers(pa.binary(), len(some), [
                        None, pa.py_buffer(((at - at[0]) * 4).astype(np.int32)), pa.py_buffer(ids[at[0]:at[-1]])])
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0).take(pa.array(some)), pa.array(start[a:a + 2000]), pa.array(np.diff(at)),
                         pa.array(totals[some]), data], _names(PART_SCHEMA))

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, PART_SCHEMA)


def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column and the number of ids of each row."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int32, len(column) + 1, column.offset * 4) // 4
    return np.frombuffer(data, "<i4", ends[-1])[ends[0]:], np.diff(ends)


def _counted(ids: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, token and number of every distinct token of every row, in order."""
    kind = np.int32 if len(lengths) * width < 1 << 31 else np.int64     # the narrower sorts faster
    keys = np.repeat(np.arange(len(lengths), dtype=kind) * kind(width), lengths) + ids.astype(kind, copy=False)
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] // width, keys[first] % width, np.diff(first, append=len(keys))


@dataclass
class Corpus:
    """What the corpus as a whole says about tokens."""

    holders: np.ndarray     # parts that hold each token
    parts: int
    mean: float             # ids of a part

    def weights(self, token: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """BM25 weight of a token found ``count`` times in ``length`` ids."""
        df = self.holders[token]
        return (np.log1p((self.parts - df + 0.5) / (df + 0.5)) * count * (K1 + 1)
                / (count + K1 * (1 - B + B * length / self.mean)))


def corpus_statistics(parts: DataFrame) -> Corpus:
    """Counts over all parts; the vocabulary bounds what reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(0, np.int64)
        for batch in batches:
            ids, lengths = _ids(batch.column(0))
            width = max(len(holders), int(ids.max(initial=0)) + 1)
            holders = np.pad(holders, (0, width - len(holders)))
            holders += np.bincount(_counted(ids, lengths, width)[1], minlength=width)
        token = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(holders[token])], ["token", "holders"])

    found = (parts.select("ids").mapInArrow(count, "token bigint, holders bigint")
             .groupBy("token").agg(F.sum("holders").alias("holders")).toPandas())
    holders = np.zeros(int(found.token.max()) + 1 if len(found) else 1, np.int64)
    holders[found.token.to_numpy(np.int64)] = found.holders
    total = parts.agg(F.count("*"), F.avg("length")).first()
    return Corpus(holders, total[0], total[1] or 1.0)


def with_topics(parts: DataFrame, corpus: Corpus, window: int) -> DataFrame:
    """Add ``topic``: the token of greatest weight among those that enough
    parts hold to fill a window."""
    shared = corpus.holders >= max(2, min(window / corpus.mean, corpus.parts / 2))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths = _ids(batch.column(4))
            row, token, count = _counted(ids, lengths, len(shared))
            weight = corpus.weights(token, count, lengths[row]) * shared[token]
            first = np.flatnonzero(np.diff(row, prepend=-1))
            best = np.flatnonzero(weight == np.maximum.reduceat(weight, first)[row]) if len(row) else row
            topic = np.zeros(len(lengths), np.int32)
            topic[row[best][::-1]] = token[best][::-1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(topic)], [*_names(PART_SCHEMA), "topic"])

    return parts.mapInArrow(choose, PART_SCHEMA + ", topic int")


class Shard:
    """Parts shorter than a window, waiting to be packed together. Each is a
    tuple of its document, its start there, its ids and the document's length."""

    def __init__(self, window: int, corpus: Corpus):
        self.window, self.corpus, self.parts, self.size = window, corpus, [], 0

    def add(self, part: tuple) -> None:
        self.parts.append(part)
        self.size += len(part[2])

    def _index(self) -> None:
        lengths = np.array([len(p[2]) for p in self.parts])
        row, token, count = _counted(np.concatenate([p[2] for p in self.parts]), lengths, len(self.corpus.holders))
        weight = self.corpus.weights(token, count, lengths[row])
        self.tokens = np.split(token, np.flatnonzero(np.diff(row)) + 1)
        order = np.argsort(token, kind="stable")
        self.row, self.weight = row[order], weight[order]
        self.found = np.bincount(token, minlength=len(self.corpus.holders))
        self.ends = np.concatenate([[0], np.cumsum(self.found)])

    def _related(self, seed: int, left: np.ndarray, room: int) -> np.ndarray:
        """The seed and unused parts that share its tokens, best first; rarer
        tokens are looked up first, and all of them unless the parts found
        already fill the ``room``."""
        if left[seed] >= room:
            return np.array([seed])
        terms = self.tokens[seed]
        terms = terms[self.found[terms] > 1]
        terms = terms[np.argsort(self.found[terms], kind="stable")]
        score, near, done, more = np.zeros(len(left)), np.zeros(0, np.int64), 0, FIRST_TERMS
        while done < len(terms) and left[near].sum() < room:
            spans = [slice(self.ends[t], self.ends[t + 1]) for t in terms[done:done + more].tolist()]
            score += np.bincount(np.concatenate([self.row[s] for s in spans]),
                                 np.concatenate([self.weight[s] for s in spans]), len(left))
            done, more = done + more, more * 2
            score[seed] = 0
            near = np.flatnonzero((score > 0) & (left > 0))
        if len(near) > room:    # each takes one place at least
            near = near[np.argpartition(-score[near], room)[:room]]
        return np.append(seed, near[np.argsort(-score[near], kind="stable")])

    def windows(self) -> Iterator[list]:
        """Full windows as lists of parts; what doesn't fill one stays."""
        if self.size < self.window:
            return
        self._index()
        left, following = np.array([len(p[2]) for p in self.parts]), 0
        while self.size >= self.window:
            room, out = self.window, []
            while room:
                while not left[following]:
                    following += 1
                order = self._related(following, left, room)
                order = order[:np.searchsorted(np.cumsum(left[order]), room) + 1]
                for i in order.tolist():
                    doc_id, start, ids, total = self.parts[i]
                    at = len(ids) - int(left[i])
                    out.append((doc_id, start + at, ids[at:at + room], total))
                    left[i] -= len(out[-1][2])
                    room -= len(out[-1][2])
            self.size -= self.window
            yield out
        rest = [(self.parts[i], int(left[i])) for i in np.flatnonzero(left)]
        self.parts = [(d, start + len(ids) - n, ids[len(ids) - n:].copy(), total) for (d, start, ids, total), n in rest]

    def remainder(self) -> Iterator[list]:
        """What is left when the parts end, cut into sequences whose lengths
        are powers of two, which need no padding either."""
        parts = self.parts
        for bit in reversed(range(self.window.bit_length())):
            room = 1 << bit
            if not self.size & room:
                continue
            out = []
            while room:
                doc_id, start, ids, total = parts[0]
                out.append((doc_id, start, ids[:room], total))
                parts = parts[1:] if len(ids) <= room else [(doc_id, start + room, ids[room:], total), *parts[1:]]
                room -= len(out[-1][2])
            yield out
        self.parts, self.size = [], 0


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, window: int = 2048,
                   keep_ids: bool = True) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of ``window`` ids.

    Returns one row per piece of a document: where the piece starts in its
    document, its length, CRC-32 and ids (null without ``keep_ids``), the
    document's length, the sequence that holds the piece and its place there.
    A null or empty text is its end id alone; rows that repeat are packed as
    documents of their own; other columns are ignored; an empty table gives no
    pieces. A document longer than a window first fills windows of its own.

    The encoded documents are written once to the shared checkpoint folder and
    shuffled once, by topic. Adaptive execution splits a topic that holds much
    of the corpus over several tasks.
    """
    parts = stored(encoded_parts(docs, vocabulary, end_id, window), "encoded-parts")
    corpus = corpus_statistics(parts)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(window, corpus)
        sequence, rows = TaskContext.get().partitionId() << 36, []

        def flushed(limit: int) -> Iterator[pa.RecordBatch]:
            if len(rows) > limit:
                columns = list(zip(*rows))
                ids = columns.pop()
                columns.append(ids if keep_ids else [None] * len(ids))
                types = [pa.int64()] * 7 + [pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                                 _names(PIECE_SCHEMA))
                rows.clear()

        def placed(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids), total, sequence, offset, ids))
                offset += len(ids)
            sequence += 1

        for batch in batches:
            ids, lengths = _ids(batch.column(4))
            ends = np.cumsum(lengths).tolist()
            for doc_id, start, n, total, end in zip(*[c.to_pylist() for c in batch.columns[:4]], ends):
                part = doc_id, start, ids[end - n:end], total
                if n == window:
                    placed([part])
                else:
                    shard.add(part)
                if shard.size >= SHARD_TOKENS:
                    for pieces in shard.windows():
                        placed(pieces)
                        yield from flushed(2000)
                yield from flushed(2000)
        for pieces in shard.windows():
            placed(pieces)
            yield from flushed(2000)
        for pieces in shard.remainder():
            placed(pieces)
        yield from flushed(0)

    return (with_topics(parts, corpus, window).hint("rebalance", F.col("topic"))
            .sortWithinPartitions("topic").mapInArrow(pack, PIECE_SCHEMA))
