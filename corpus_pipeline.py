"""Preparing documents for training: five stages, each writing a table.

``STAGES`` lists them in order. Each takes ``(spark, docs, folder)``, works on
everything that the stage before kept, and returns the documents it keeps; the
last one returns packed training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamsettle.llm import decontamination, language, line_quality, packing, similar_sets
from roamsettle.llm.queries import vocabulary
from roamsettle.llm.shared import stored
from roamsettle.sources.tables import read_table

# Documents go only when the classifiers are rather sure.
LEAST_LANGUAGE, LEAST_QUALITY = 0.35, 0.3


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language.keep_languages(docs, language.train_languages(docs), LEAST_LANGUAGE)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents made up of bad lines."""
    model = line_quality.train_lines(docs, read_table(spark, folder, "labels"))
    return line_quality.keep_good(docs, model, LEAST_QUALITY)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similar_sets.keep_one_of_each(docs, similar_sets.similar_texts(docs, size=5, percent=80))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.remove_leaks(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
