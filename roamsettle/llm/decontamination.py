"""Finding benchmark passages in training documents by spaced seeds.

A seed hashes some words of a span and ignores the others, by a fixed mask, so
passages with replaced words still share seeds. The masks are chosen so that no
allowed choice of replaced words touches all of them. Seeds of all documents are
joined with those of the benchmark; around each hit the two texts are then laid
side by side and their equal words counted. DataFrame functions only.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamsettle.llm.shared import stored
from roamsettle.sources.tables import broadcast_if_small

SEED_WORDS = 5              # words that a seed compares; fewer if a short item has fewer equal ones
OVERLAP_WORDS = 13          # words looked at around a hit; a shorter item counts whole
EQUAL_PERCENT = 75          # of these must be equal
STRETCH_WORDS = 1000        # words of a document whose seeds are made at a time
BROADCAST_SEEDS = 2_000_000  # up to so many benchmark seeds are sent to all tasks
# Document ids (8 bytes each) that are sent to all tasks; more are joined with a shuffle.
BROADCAST_IDS = 4_000_000


@lru_cache
def masks(length: int) -> tuple[tuple[int, ...], ...]:
    """Word offsets that the seeds of a run of ``length`` words compare; the
    gaps may hold anything. Whichever words of the run are replaced, as many as
    the threshold allows, some mask fits between them at some start."""
    most = length * (100 - EQUAL_PERCENT) // 100
    open_patterns = {frozenset(replaced) for replaced in combinations(range(length), most)}
    possible = [(0, *rest) for rest in combinations(range(1, length), min(SEED_WORDS, length - most) - 1)]
    fits = {mask: {p for p in open_patterns if any(p.isdisjoint(k + start for k in mask) for start in range(length - mask[-1]))}
            for mask in possible}
    chosen = []
    while open_patterns:
        chosen.append(max(possible, key=lambda mask: (len(fits[mask] & open_patterns), -mask[-1])))
        open_patterns -= fits[chosen[-1]]
    return tuple(chosen)


def _words(text: Column) -> Column:
    """Words in lower case; none for a null or blank text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(words: Column, chosen: list[tuple[int, ...]]) -> Column:
    """Hashes of the words under each mask, one mask after the other; element i
    of a mask's part starts at word i. None start behind ``STRETCH_WORDS``."""
    last = F.least(F.size(words), F.lit(STRETCH_WORDS)) - 1
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))

    def masked(mask: tuple[int, ...]) -> Column:
        return F.transform(starts, lambda i: F.xxhash64(F.lit(sum(1 << k for k in mask)), *[F.get(words, i + k) for k in mask]))

    return F.concat(*[masked(mask) for mask in chosen])


def _run(words: Column) -> Column:
    """How many words of an item must lie side by side with a document's."""
    return F.least(F.lit(OVERLAP_WORDS), F.size(words))


def _seeded(rows: DataFrame, name: str, seeds: Column) -> DataFrame:
    """One row per seed, made by ``seeds`` from the hashed ``words`` and the
    ``run`` of the text: its identifier, the seed and where it starts.

    A text is taken in stretches, so that the memory for its seeds doesn't grow
    with its length. Each reaches into the next by what a mask may cover.
    """
    hashed = rows.select(name, F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    firsts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(STRETCH_WORDS))
    # The outer forms keep the optimizer from testing the arrays before making them, word by word.
    stretches = hashed.select(name, _run(F.col("words")).alias("run"), F.posexplode_outer(F.transform(
        firsts, lambda first: F.slice("words", first + 1, STRETCH_WORDS + OVERLAP_WORDS))).alias("stretch", "words"))
    return (stretches.select(name, "stretch", F.least(F.size("words"), F.lit(STRETCH_WORDS)).alias("n"), seeds.alias("seeds"))
            .select(name, "stretch", "n", F.posexplode_outer("seeds").alias("place", "seed"))
            .where("seed is not null")
            .select(name, "seed", (F.col("stretch") * STRETCH_WORDS + F.expr("place % greatest(n, 1)")).alias("start")))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``docs``
    (``doc_id``, ``text``), up to replaced words.

    Returns ``doc_id``, ``item_id``, ``equal_words`` and ``item_words``, one
    row for each pair in which some run of 13 words of the item, or all of a
    shorter item, has three in four words equal to the document's at the same
    distance. Case and punctuation don't count. Texts without words and rows
    without an identifier are never found; repeated rows count once; other
    columns are ignored.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    # Short items need masks of their own, which documents are hashed by only if there are such items.
    words = F.col("words")
    lengths = sorted(row[0] for row in items.select(_run(_words(F.col("text")))).distinct().collect() if row[0]) or [OVERLAP_WORDS]
    by_length = F.lit(None).cast("array<bigint>")
    for length in lengths:
        by_length = F.when(F.col("run") == length, _seeds(words, masks(length))).otherwise(by_length)
    known = _seeded(items, "item_id", by_length).withColumnRenamed("start", "item_start").distinct()
    every = sorted({mask for length in lengths for mask in masks(length)})
    hits = (_seeded(docs, "doc_id", _seeds(words, every)).join(broadcast_if_small(known, BROADCAST_SEEDS), "seed")
            .select("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("shift")).distinct())
    hits = stored(hits, "seed-hits")
    # Only documents with a hit are read again, and only their texts are moved.
    docs = docs.join(broadcast_if_small(hits.select("doc_id").distinct(), BROADCAST_IDS), "doc_id", "left_semi")
    shift, item = F.col("shift"), F.col("item")
    beside = F.concat(F.array_repeat(F.lit(""), F.greatest(-shift, F.lit(0))),
                      F.slice(_words(F.col("doc_text")), F.greatest(shift, F.lit(0)) + 1, F.size(item)))
    sides = (hits.join(items.select("item_id", _words(F.col("text")).alias("item")), "item_id")
             .join(docs.withColumnRenamed("text", "doc_text"), "doc_id")
             # Behind explode, the comparison runs once and not for every use below.
             .select("doc_id", "item_id", "item", F.explode(F.array(F.slice(F.zip_with(
                 item, beside, lambda a, b: F.when(a == b, 1).otherwise(0)), 1, F.size(item)))).alias("equal")))
    run = _run(item)
    best = F.array_max(F.transform(F.sequence(F.lit(1), F.size("item") - run + 1), lambda i: F.aggregate(
        F.slice("equal", i, run), F.lit(0), lambda total, x: total + x)))
    return (sides.where(100 * best >= EQUAL_PERCENT * run)
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.aggregate("equal", F.lit(0), lambda total, x: total + x)).alias("equal_words"),
                 F.max(F.size("item")).alias("item_words")))


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns as they are, that hold no passage of
    ``benchmark``."""
    leaks = stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks, BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)
