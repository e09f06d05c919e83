"""Near duplicates by SimHash fingerprints, found with Golay-code keys.

A document's fingerprint has 64 bits; each is set if it is set in more than
half of the hashes of the document's word runs. Documents whose fingerprints
differ in at most four bits are linked, and linked documents form groups.

To find the links, a fingerprint is cut into three segments. If four bits
differ at most, then either one segment is the same and another one differs in
two bits at most, or two segments differ in exactly one bit each. Both cases
share a key made of codeword indices (see ``golay``):

- the same segment with a near index of another one;
- a near index of both segments on one side, their homes on the other. One
  differing bit changes a segment's parity, so that the first segment's parity
  tells the two sides apart, and the second one's goes into the key.

Only distinct fingerprints get keys. Fingerprints that share a key are compared
outright and linked as a tree, not pair by pair, so that a large group of near
copies adds a few links for each of its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamsettle.llm import golay
from roamsettle.llm.components import connected_components
from roamsettle.llm.shared import stored

MOST_DIFFERENT = 4
SEED = 42
SEGMENTS = ((0, 21), (21, 21), (42, 22))    # first bit and number of bits
# Fingerprints (8 bytes each) of one key that a task holds; the rows of a more
# frequent key are dealt out in blocks, and every two blocks meet in one task.
KEY_BLOCK = 2_000_000
SMALL_KEY = 16      # up to here all keys of a batch are compared at once


def fingerprint(text: str, size: int) -> int:
    """SimHash of the runs of ``size`` words of a text (repeats count), with
    A-Z in lower case; a shorter text is one run, and one without words has 0."""
    joined = b" ".join(text.encode().lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(spaces + 1).tolist()], [*spaces.tolist(), len(joined)]
    runs = zip(starts, ends[size - 1:]) if len(starts) >= size else [(0, len(joined))]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in runs], ">u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">u8")[0])


def with_fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", size) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of 64-bit fingerprints, with the row of each: any two fingerprints
    that differ in at most four bits share one."""
    parts = [(prints >> np.uint64(at) & np.uint64((1 << bits) - 1)).astype(np.uint32) for at, bits in SEGMENTS]
    homes = [golay.home(p) for p in parts]
    near = [golay.near(p, bits) for p, (_, bits) in zip(parts, SEGMENTS)]
    odd = [np.bitwise_count(p) & 1 for p in parts]
    keys, rows = [], []

    def add(family: int, high: np.ndarray, low: np.ndarray, at: np.ndarray) -> None:
        keys.append(np.int64(family) << 40 | high.astype(np.int64) << 13 | low)
        rows.append(at)

    for family, (i, j) in enumerate(permutations(range(3), 2)):
        row, place = np.nonzero(near[j][1])
        add(family, parts[i][row], near[j][0][row, place], row)
        if i < j:
            one = np.flatnonzero(odd[i])
            add(family + 6, homes[i][one], homes[j][one] << 1 | odd[j][one], one)
            even = np.flatnonzero(odd[i] == 0)
            first, place = np.nonzero(near[i][1][even])
            ours = even[first]
            index = near[i][0][ours, place]
            pair, place = np.nonzero(near[j][1][ours])
            row = ours[pair]
            add(family + 6, index[pair], near[j][0][row, place] << 1 | (1 - odd[j][row]), row)
    return np.concatenate(keys), np.concatenate(rows)


def _close(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b) <= MOST_DIFFERENT


def spanning_links(prints: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect the distinct fingerprints just as all links among
    them do, but as trees."""
    left, right, rest = [], [], prints
    while len(rest) > 1:
        waiting, rest = [rest[0]], rest[1:]
        while waiting and len(rest):
            one = waiting.pop()
            hit = _close(rest, one)
            found = rest[hit]
            left += [one] * len(found)
            right += found.tolist()
            waiting += list(found)
            rest = rest[~hit]
    return left, right


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each key; rows arrive sorted by key."""
    def link(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(starts, len(keys)))
        room = np.repeat(starts + sizes, sizes) - np.arange(len(keys))
        room[np.repeat(sizes > SMALL_KEY, sizes)] = 0
        left, right = [], []
        for step in range(1, SMALL_KEY):
            at = np.flatnonzero(room > step)
            at = at[_close(prints[at], prints[at + step])]
            left.append(prints[at])
            right.append(prints[at + step])
        for start, size in zip(starts[sizes > SMALL_KEY], sizes[sizes > SMALL_KEY]):
            a, b = spanning_links(np.unique(prints[start:start + size]))
            left.append(np.array(a, np.uint64))
            right.append(np.array(b, np.uint64))
        both = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(side.view(np.int64)) for side in np.ascontiguousarray(both)], ["a", "b"])

    kept_keys, kept = [], []
    for batch in batches:
        keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))     # the last key may go on in the next batch
        if last or (kept_keys and kept_keys[-1][-1] != keys[0]):
            yield link(np.concatenate([*kept_keys, keys[:last]]), np.concatenate([*kept, prints[:last]]))
            kept_keys, kept = [], []
        kept_keys.append(keys[last:])
        kept.append(prints[last:])
    if kept_keys:
        yield link(np.concatenate(kept_keys), np.concatenate(kept))


def _in_blocks(keyed: DataFrame, block: int) -> DataFrame:
    """Rows of every key with more than ``block`` fingerprints, dealt out so
    that any two of them share one of the new keys."""
    sizes = keyed.groupBy("key").count().where(F.col("count") > block).select(
        "key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.xxhash64(
        "key", F.least(own, other), F.greatest(own, other)))
    return keyed.join(sizes, "key", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array("key")).otherwise(meets)).alias("key"), "fingerprint")


def fingerprint_links(prints: DataFrame, block: int = KEY_BLOCK) -> DataFrame:
    """Links ``a``-``b`` between the distinct values of ``fingerprint`` that
    connect all those differing in at most four bits."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                own = batch.column(0).slice(at, 4096)
                found, rows = fuzzy_keys(own.to_numpy().view(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(found), pc.take(own, pa.array(rows))], ["key", "fingerprint"])

    keyed = prints.select("fingerprint").mapInArrow(keys, "key long, fingerprint long")
    if prints.count() > block:      # with fewer fingerprints no key has more
        keyed = _in_blocks(keyed, block)
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_links, "a long, b long").distinct()


def fingerprint_groups(docs: DataFrame, size: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest document id that can be reached over links, for every row.

    Null and empty texts have fingerprint zero and are linked like any other;
    repeated rows stay; other columns are ignored; an empty table gives an
    empty one.
    """
    own = stored(with_fingerprints(docs, size), "fingerprints")
    first = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    reached = connected_components(fingerprint_links(first)).withColumnRenamed("node", "fingerprint")
    classes = first.join(reached, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return own.join(classes.join(least, "component").select("fingerprint", "component_id"), "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
