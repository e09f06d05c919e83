"""Jaccard join of documents on word n-grams, with PartEnum signatures.

Sets of similar size can only reach the similarity threshold if they differ in
few elements, k at most. The domain of n-grams is hashed into groups of two
partitions, and there are more groups than can hold two differences each. So
two similar sets agree on a group but for one partition, and share one of the
signatures that every set gives for each group and each subset of its
partitions. Documents meet on shared signatures only.

Many sets that meet share little more than one line. A sketch of each set, one
bit for whether an odd number of its n-grams fall into a slot, shows at least
how many n-grams two sets differ in and rules most of those meetings out. It is
some fifty times smaller than the n-grams and never rules out a similar pair.

Documents connected by the other meetings form a group, and each is compared with the
group's centre, the n-grams that most of its sets hold, instead of with each
other. The number of n-grams in which a set differs from the centre settles
most pairs: if two sets are near enough to the centre they are similar. Any
other similar pair agrees on an n-gram in which both differ from the centre, so
those sets meet again in a smaller group for that n-gram, which holds half of
the former group at most. They meet on their rarest differences only, and only
if they can share enough of them. Groups of up to some hundred sets are compared
outright, in memory that is bounded. Work and rows follow the number of
differences, never the pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamsettle.llm.arrays import mix, slices, split_words, text_of, window_hashes
from roamsettle.llm.components import connected_components
from roamsettle.llm.shared import stored
from roamsettle.sources.tables import broadcast_if_small

SKETCHED_SETS = 256     # meetings of more sets are not looked at by sketches
SEEN_SETS = 500_000     # set identities that a task remembers
BROADCAST_IDS = 1_000_000   # up to so many names of sets are sent to all tasks
BROADCAST_CENTRES = 2_000   # and up to so many centres
CENTRE_SETS = 25        # sets that decide on the centre of a group
OUTRIGHT_SETS = 256     # groups of no more sets are compared outright,
OUTRIGHT_GRAMS = 2_000_000  # unless they hold more n-grams than this and more than CENTRE_SETS sets
COLUMNS = 8192          # n-grams looked at together when sets are compared outright
PARTS = 2           # partitions of a group, of which one may differ
SEEDS = 12          # partitionings tried for sets that leave partitions empty


def size_bands(percent: int, largest: int) -> np.ndarray:
    """First sizes of bands such that similar sets lie in the same band or in
    neighbouring ones."""
    starts = [1, 2]
    while starts[-1] <= largest or len(starts) < 4:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * 100 // percent + 1))
    return np.array([*starts, max(starts[-1] + 1, (starts[-1] - 1) * 100 // percent + 1)])


def distinct_windows(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of each text and the row offsets."""
    rows, hashes = window_hashes(split_words(pc.ascii_lower(texts)), size)
    ends = np.searchsorted(rows, np.arange(len(texts) + 1))
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        hashes[a:b].sort()
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[first], np.concatenate([[0], np.cumsum(first)])[ends]


def signatures(hashes: np.ndarray, ends: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """PartEnum signatures of sets given as in ``distinct_windows``, and the
    set each belongs to. Two different sets whose Jaccard similarity reaches
    ``percent`` share at least one."""
    sizes = np.diff(ends)
    bands = size_bands(percent, int(sizes.max(initial=1)))
    band = np.searchsorted(bands, sizes, side="right") - 1
    found, owner = [], []
    for joint in (0, 1):            # with the next larger band, and with the next smaller
        low = band - joint
        usable = (sizes > 0) & (low >= 0)
        low = np.maximum(low, 0)
        most = (100 - percent) * (bands[low + 1] + bands[low + 2] - 2) // (100 + percent)
        groups = most // PARTS + 1
        # As many partitions more as sets of this size usually leave empty.
        more = np.ceil(1.5 * groups * np.exp(-bands[low] / (groups * PARTS))).astype(np.int64)
        groups, spare = groups + more, more * PARTS
        open_sets = np.flatnonzero(usable & (most > 0))
        for seed in range(SEEDS):
            if not len(open_sets):
                break
            n, slots = sizes[open_sets], groups[open_sets] * PARTS
            base = np.concatenate([[0], np.cumsum(slots)])
            at = np.arange(n.sum()) + np.repeat(ends[open_sets] - np.concatenate([[0], np.cumsum(n)[:-1]]), n)
            element = mix(hashes[at] + np.uint64(seed * 2 + 1))
            part = ((element >> np.uint64(32)) * np.repeat(slots, n).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            slot = np.repeat(base[:-1], n) + part
            total = np.zeros(base[-1], np.uint64)
            np.add.at(total, slot, element)
            filled = np.bincount(slot, minlength=base[-1]) > 0
            row = np.repeat(np.arange(len(open_sets)), slots)
            empty = np.bincount(row[~filled], minlength=len(open_sets))
            again = empty > spare[open_sets]
            keep = filled | (seed == SEEDS - 1)
            place = (np.arange(base[-1]) - base[row]).astype(np.uint64)
            tag = (low[open_sets][row].astype(np.uint64) << np.uint64(32)) + (place << np.uint64(4)) + np.uint64(seed)
            found.append(mix(total ^ mix(tag))[keep])
            owner.append(open_sets[row][keep])
            # If two sets agree on empty partitions alone, both come back here with the next partitioning.
            open_sets = open_sets[again]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    owner = np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order], owner[order]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _identities(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set, which names it in all tables."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(99)), out=total[1:])
    return mix(total[ends[1:]] - total[ends[:-1]]).view(np.int64)


def _parities(hashes: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Sketch of each set: a power of two of bits, one or two for each n-gram,
    that tell whether an odd number of n-grams fall into a slot."""
    sizes = np.diff(ends)
    bits = np.maximum(8, 1 << np.ceil(np.log2(sizes + 1)).astype(np.int64))
    base = np.concatenate([[0], np.cumsum(bits)])
    slot = (mix(hashes ^ np.uint64(7)) & np.repeat(bits - 1, sizes).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(slot + np.repeat(base[:-1], sizes), minlength=base[-1]) & 1
    return pa.Array.from_buffers(pa.binary(), len(sizes), [
        None, pa.py_buffer((base // 8).astype(np.int32)), pa.py_buffer(np.packbits(odd.astype(bool)))])


def _named_sets(docs: DataFrame, size: int) -> DataFrame:
    """Size, name (``node``) and sketch of every document's set, and a hash of
    its text."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, ends = distinct_windows(text_of(part, "text"), size)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(np.diff(ends), pa.int64()),
                     pa.array(_identities(hashes, ends)), _parities(hashes, ends)],
                    ["doc_id", "text_hash", "n_shingles", "node", "parity"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        name, "doc_id bigint, text_hash bigint, n_shingles bigint, node bigint, parity binary")


def _signed_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """A row for every signature (``key``) of every set. A task signs equal
    sets once, so that a large group of copies doesn't fill the tables."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, ends = distinct_windows(text_of(part, "text"), size)
                nodes = _identities(hashes, ends)
                new = np.zeros(len(nodes), bool)
                for i, own in enumerate(nodes.tolist()):
                    new[i] = own not in seen
                    seen.add(own)
                if len(seen) > SEEN_SETS:
                    seen.clear()
                kept = np.repeat(new, np.diff(ends))
                found, owner = signatures(hashes[kept], np.concatenate([[0], np.cumsum(kept)])[ends], percent)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[owner]), pa.array(found.view(np.int64))], ["node", "key"])

    return docs.mapInArrow(sign, "node bigint, key bigint")


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """The n-grams of ``docs``, each named by its ``node``; of rows that repeat
    a ``doc_id`` only those with that set."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, ends = distinct_windows(text_of(part, "text"), size)
                out = pa.RecordBatch.from_arrays([part.column(0), _lists(hashes, ends)], ["node", "shingles"])
                yield out.filter(pc.equal(part.column(0), pa.array(_identities(hashes, ends))))

    return docs.select("node", "text").mapInArrow(windows, "node bigint, shingles array<bigint>")


def _centres(members: DataFrame, sets: DataFrame) -> DataFrame:
    """N-grams that more than half of a group's sets hold. Any set would do as
    a centre, so up to ``CENTRE_SETS`` sets of a group decide."""
    def majority(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres = []
            for held in batch.column(1):
                found, counts = np.unique(held.values.flatten().to_numpy(), return_counts=True)
                centres.append(found[2 * counts > len(held)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(centres, pa.list_(pa.int64()))], ["key", "centre"])

    place = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("node"), "node"))
    chosen = members.withColumn("place", place).where(F.col("place") <= CENTRE_SETS).select("key", "node")
    return (sets.join(broadcast_if_small(chosen, BROADCAST_IDS), "node")
            .groupBy("key").agg(F.collect_list("shingles").alias("held"))
            .mapInArrow(majority, "key bigint, centre array<bigint>"))


def _connected(similar: np.ndarray) -> np.ndarray:
    """The first row that each row of a symmetric matrix is connected with."""
    label = np.arange(len(similar))
    while True:
        nearest = np.where(similar, label, label[:, None]).min(axis=1)
        if (nearest == label).all():
            return label
        label = nearest


def _near_meetings(meetings: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` that connect all similar sets among those of each
    meeting (``key``, ``node``), and few others."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for held in batch.column(0):
                nodes, sizes, parity = held.values.flatten()
                nodes, sizes = nodes.to_numpy(), sizes.to_numpy()
                raw = [np.frombuffer(p, np.uint8) for p in parity.to_pylist()]
                width = min(map(len, raw))      # longer sketches fold to the shortest
                raw = np.array([np.bitwise_xor.reduce(x.reshape(-1, width)) for x in raw])
                differing = np.array([np.bitwise_count(raw ^ x).sum(axis=1, dtype=np.int64) for x in raw])
                first = _connected((100 + percent) * differing <= (100 - percent) * (sizes[:, None] + sizes))
                others = first != np.arange(len(first))
                a.append(nodes[others])
                b.append(nodes[first[others]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    sized = meetings.join(meetings.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("first")), "key")
    sketches = named.groupBy("node").agg(F.min(F.struct("n_shingles", "parity")).alias("sketch"))
    near = (sized.where(F.col("n") <= SKETCHED_SETS).select("key", "node").join(sketches, "node")
            .groupBy("key").agg(F.collect_list(F.struct("node", "sketch.n_shingles", "sketch.parity")).alias("held"))
            .select("held").mapInArrow(compare, "a bigint, b bigint"))
    return near.union(sized.where(F.col("n") > SKETCHED_SETS).select("node", "first")).distinct()


def _links_of_group(group: pa.Table, percent: int) -> pa.Table:
    """Links that connect the similar sets of one small group."""
    held = group.column("shingles").combine_chunks()
    nodes, sizes = group.column("node").to_numpy(), np.diff(held.offsets.to_numpy())
    _, column, holders = np.unique(held.flatten().to_numpy(), return_inverse=True, return_counts=True)
    row, several = np.repeat(np.arange(len(nodes)), sizes), holders[column] > 1
    row, column = row[several], (np.cumsum(holders > 1) - 1)[column[several]]
    order = np.argsort(column)
    row, column = row[order], column[order]
    common = np.zeros((len(nodes), len(nodes)), np.int64)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(nodes), COLUMNS), np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        common += (holds @ holds.T).astype(np.int64)
    common[np.diag_indices(len(nodes))] = sizes
    similar = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    first = _connected(similar)
    others = first != np.arange(len(first))
    return pa.table({"a": pa.array(nodes[others]), "b": pa.array(nodes[first[others]])})


def _shared_differences(apart: DataFrame, percent: int) -> DataFrame:
    """The differences on which sets of a group have to meet again, from a row
    for each ``element`` in which a set differs from the centre.

    At most ``missing`` differences of a set are not shared with a similar one,
    so the two share one of the first of each, as many and one, in any order
    common to the group. The order begins with differences on which nobody has
    to meet, which need no rows, and goes on with the rarest.

    Two sets share no more differences than either has to meet on. ``reach`` is
    what that makes of a set's excess at best: unless it and the other set's
    excess add up to no more than 0, the two aren't similar.
    """
    held = (apart.groupBy("key", "element").agg(F.count("*").alias("holders"), F.min("linked").alias("settled"))
            .where("holders > 1 and not settled").drop("settled"))
    own = Window.partitionBy("key", "node")
    first = stored(
        apart.join(broadcast_if_small(stored(held, "held"), BROADCAST_IDS), ["key", "element"])
        .withColumn("open", F.count("*").over(own))
        .withColumn("place", F.col("differs") - F.col("open") + F.row_number().over(own.orderBy("holders", "element")))
        .where("place <= missing + 1")
        .select("key", "element", "node", "grams", "linked", "excess",
                (F.col("excess") - 2 * (100 + percent) * F.col("open")).alias("reach")),
        "first-differences")
    best = stored(first.groupBy("key", "element").agg(F.min("excess").alias("least"), F.min("reach").alias("farthest")), "best")
    return (first.join(broadcast_if_small(best, BROADCAST_IDS), ["key", "element"])
            .where("excess + farthest <= 0 and reach + least <= 0"))


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar sets among those that share a group:
    ``members`` has the ``node`` of each set in the group ``key``, and the
    numbers of the group's sets and n-grams, ``n`` and ``grams``."""
    links = members.select(F.col("node").alias("a"), F.col("node").alias("b")).where("false")
    own, centre, alone, shared = F.col("shingles"), F.col("centre"), F.lit(100 - percent), F.lit(100 + percent)
    few = (F.col("n") <= CENTRE_SETS) | (F.col("n") <= OUTRIGHT_SETS) & (F.col("grams") <= OUTRIGHT_GRAMS)
    while not members.isEmpty():
        # The members' names are small next to their n-grams, which so stay where they are.
        small = sets.join(broadcast_if_small(members.where(few), BROADCAST_IDS), "node").select(
            "key", "node", "shingles")
        links = links.union(stored(small.groupBy("key").applyInArrow(
            lambda group: _links_of_group(group, percent), "a bigint, b bigint"), "small-links"))
        large = members.where(~few).select("key", "node")
        if large.isEmpty():
            break
        # Sets x and y are similar if (100 + percent) * |x ^ y| <= (100 - percent) * (|x| + |y|),
        # which holds if their excesses over the centre add up to no more than 0.
        compared = stored(
            sets.join(broadcast_if_small(large, BROADCAST_IDS), "node")
            .join(broadcast_if_small(stored(_centres(large, sets), "centres"), BROADCAST_CENTRES), "key")
            .withColumn("differing", F.concat(F.array_except(own, centre), F.array_except(centre, own)))
            .select("key", "node", (shared * F.size("differing") - alone * F.size(own)).alias("excess"),
                    # No more of the differences can be missing from a similar set.
                    F.ceil(alone * F.size(own) * (1 + 100 / percent) / shared).alias("most"), F.size(own).alias("grams"), "differing"),
            "compared")
        nearest = compared.groupBy("key").agg(F.min(F.struct("excess", "node")).alias("nearest"), F.max("excess").alias("farthest"))
        judged = compared.join(nearest, "key").withColumn("linked", F.col("excess") + F.col("nearest.excess") <= 0)
        links = links.union(judged.where("linked and node <> nearest.node")
                            .select(F.col("node").alias("a"), F.col("nearest.node").alias("b")))
        # The nearest set itself counts as linked; two linked sets need not meet again.
        # Sets x and y are similar if twice (100 + percent) times the differences that they
        # share is no less than their excesses together. The other set's excess is at least
        # the nearest one's, and above its negative if only sets not linked are to be met.
        other = F.when(F.col("linked"), -F.col("nearest.excess")).otherwise(F.col("nearest.excess"))
        share = F.greatest(F.lit(1), F.ceil((F.col("excess") + other) / (2 * shared)))
        apart = stored(
            judged.where(F.col("farthest") + F.col("nearest.excess") > 0)
            .select("key", "node", "grams", "excess", F.expr("linked or node = nearest.node").alias("linked"),
                    F.size("differing").alias("differs"), F.least(F.size("differing") - share, F.col("most")).alias("missing"),
                    F.explode("differing").alias("element")), "differences")
        smaller = _shared_differences(apart, percent).select(
            "node", "grams", "linked", F.xxhash64("key", "element").alias("key"))
        groups = (smaller.groupBy("key").agg(F.count("*").alias("n"), F.sum("grams").alias("grams"), F.min("linked").alias("settled"),
                                             F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("who"))
                  .where("n > 1 and not settled")
                  .groupBy("n", "grams", "who").agg(F.min("key").alias("key")))  # groups of the same sets once
        members = stored(smaller.drop("grams").join(groups, "key").select("key", "node", "n", "grams"), "members")
    return links


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The groups of ``similar_documents`` with what tells apart texts of the
    same ``doc_id``: ``text_hash`` of the row's own text, and
    ``component_hash`` of the text that, with ``component_id``, names the group.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    named = stored(_named_sets(docs, size), "named")
    worded = named.where("n_shingles > 0")
    # Near copies share many signatures, so meetings of the same sets are taken once.
    same = Window.partitionBy("key")
    meetings = stored(
        _signed_sets(docs, size, percent)
        .select("node", F.min("node").over(same).alias("first"), F.max("node").over(same).alias("last"),
                F.bit_xor(F.xxhash64("node")).over(same).alias("who"))
        .where("first <> last").select("node", F.xxhash64("first", "last", "who").alias("key")).distinct(), "meetings")
    met = connected_components(_near_meetings(meetings, worded, percent))
    grouped = met.union(met.select("component", "component").distinct()).toDF("node", "key")
    chosen = stored(worded.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("grams"))
                    .join(grouped, "node"), "chosen")
    sets = stored(_sets(docs.join(broadcast_if_small(chosen.select("doc_id", "node"), BROADCAST_IDS), "doc_id"), size), "sets")
    volumes = chosen.groupBy("key").agg(F.count("*").alias("n"), F.sum("grams").alias("grams"))
    members = stored(chosen.select("key", "node").join(volumes, "key"), "members")
    joined = connected_components(_links(members, sets, percent))
    # Few sets are similar to another; all others are groups of their own.
    grouped = worded.join(joined, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("smallest"))
    return (grouped.join(smallest, "component")
            .select("doc_id", "text_hash", "n_shingles", F.col("smallest.doc_id").alias("component_id"),
                    F.col("smallest.text_hash").alias("component_hash"))
            .union(named.where("n_shingles = 0").select(
                "doc_id", "text_hash", "n_shingles", F.col("doc_id").alias("component_id"),
                F.col("text_hash").alias("component_hash"))))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by the similarity of their word n-grams.

    A document's set holds its distinct runs of ``size`` words (A-Z in lower
    case); with fewer words, the whole sequence as one. Two documents link when
    their sets' Jaccard similarity is ``percent`` / 100 or more. Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id``
    reachable by links, for every row of ``docs``. Null texts and texts without
    words have no n-grams and link with nothing; rows that repeat a ``doc_id``
    are compared one by one. Other columns are ignored.
    """
    return similar_texts(docs, size, percent).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of ``similar_texts``: the one that
    names it. Texts that share a ``doc_id`` are judged apart, and of a row that
    repeats one is kept."""
    extra = stored(
        groups.groupBy(F.col("doc_id").alias("extra_id"), F.col("text_hash").alias("extra_hash"))
        .agg(F.count("*").alias("n"), F.expr("first(doc_id <=> component_id and text_hash = component_hash)").alias("names"))
        .where("n > 1 or not names"), "extra-copies")
    same = docs["doc_id"].cast("bigint").eqNullSafe(extra["extra_id"]) & (F.xxhash64(docs["text"]) == extra["extra_hash"])
    kept = docs.join(broadcast_if_small(extra, BROADCAST_IDS), same, "left_anti")
    repeated = extra.where("names")
    if repeated.isEmpty():
        return kept
    # Only rows that repeat are dealt by their text.
    return kept.union(docs.join(broadcast_if_small(repeated, BROADCAST_IDS), same, "left_semi").dropDuplicates(["doc_id", "text"]))
