"""The corpus operators applied to whole stored tables.

Each function takes ``(spark, folder)``, where ``folder`` holds ``documents``,
``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``. Tokenizer files
are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamsettle.llm import (decontamination, fill_middle, fingerprints, language, line_quality, packing, page_text,
                            quality_rules, similar_sets, token_files, url_filter)
from roamsettle.llm.samples import fold
from roamsettle.llm.shared import new_folder
from roamsettle.sources.tables import read_table

# Sites and folders whose pages are always taken or always left out.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token-ID files of all documents, read back as lengths and checksums."""
    path = new_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, vocabulary("byte_bpe_50k.json"), end_id=2)
    return token_files.token_digests(token_files.read_token_files(spark, path))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents by their lines; a third of the labels is held
    out of the training."""
    docs, held_out = read_table(spark, folder, "documents"), F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = line_quality.train_lines(docs, read_table(spark, folder, "labels").where(~held_out))
    return line_quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents; a quarter of them is held out of the training."""
    docs, held_out = read_table(spark, folder, "documents"), F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    model = language.train_languages(docs.where(~held_out))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for all documents."""
    docs = read_table(spark, folder, "documents")
    return quality_rules.apply_rules(docs, quality_rules.train_ngrams(docs, read_table(spark, folder, "labels")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word runs."""
    return similar_sets.similar_documents(read_table(spark, folder, "documents"), size=3, percent=90)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all web pages."""
    pages = read_table(spark, folder, "pages")
    return page_text.extract_text(pages, page_text.train_blocks(pages))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, as checksums."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"), end_id=1,
                                  keep_ids=False).drop("token_ids")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URLs of all web pages."""
    listed = spark.createDataFrame(URL_RULES, "entry string, verdict string")
    return url_filter.filter_urls(read_table(spark, folder, "pages"), listed)


def middle_filled(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut at whole lines and rearranged with the middle last, as
    checksums of the output and of the text read back from it."""
    made = fill_middle.fill_middle(read_table(spark, folder, "documents"))
    back = fill_middle.restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(back, 256).alias("restored_sha256"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in four bits at most."""
    return fingerprints.fingerprint_groups(read_table(spark, folder, "documents"))
