"""Bounded samples of labelled documents, for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its identifier's text, modulo."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def sample_labels(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` of the (``doc_id``, label) rows of every label,
    chosen by a hash of ``doc_id``; all rows of a rarer label."""
    rows = rows.select("doc_id", F.col(label).alias("label")).where("doc_id is not null and label is not null")
    rate = rows.groupBy("label").agg((F.lit(per_class) / F.count("*")).alias("rate"))
    place = F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(_PARTS)) / F.lit(_PARTS)
    return rows.join(F.broadcast(rate), "label").where(place < F.col("rate")).select("doc_id", "label").distinct()


def labelled_texts(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list]:
    """Whole texts and labels of a sample made by ``sample_labels``, which
    bounds what reaches the driver; ordered by ``doc_id``."""
    found = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").toPandas()
    found = found.sort_values(["doc_id", "label"], kind="stable")
    return found["text"].fillna("").tolist(), found["label"].tolist()
