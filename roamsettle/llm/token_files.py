"""Token-ID files: Parquet tables of encoded documents in document order.

Each file holds, per document, its identifier, the number of ids before it in
the file, its length and its ids as an integer list. Ids are dictionary
encoded (a vocabulary fits one dictionary page) and the other columns delta
encoded; row groups and pages are of fixed byte sizes and Parquet's page
indexes are written, so a reader can fetch the lengths alone, or the ids of a
range of documents, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamsettle.llm.arrays import slices, text_of
from roamsettle.llm.tokens import encoder

ROW_GROUP_BYTES = 64 << 20
PAGE_BYTES = 256 << 10
FILE_SCHEMA = "doc_id bigint, position bigint, n_tokens bigint, token_ids array<int>"


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) with a ``tokenizers`` vocabulary
    file, end each document with ``end_id`` and write the files to ``path``.

    Files and the rows in them ascend by ``doc_id`` (null first; equal ones by
    text). A null or empty text holds the end id alone. Other columns of
    ``docs`` are ignored, and an empty table gives files without rows.
    """
    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, position = encoder(vocabulary), 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = coder.encode(text_of(part, "text"), end_id)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(position + ends[:-1]), pa.array(np.diff(ends)), lists],
                    ["doc_id", "position", "n_tokens", "token_ids"])
                position += int(ends[-1])

    (ordered.mapInArrow(encode, FILE_SCHEMA).write
     .option("compression", "zstd").option("parquet.writer.version", "v2")
     .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .parquet(path))


def read_token_files(spark, path: str) -> DataFrame:
    """The written documents with ``start``, the number of ids in all earlier
    documents of all files."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path).withColumn("file", F.col("_metadata.file_path"))
    # One row per file, so the running total over files stays small.
    totals = files.groupBy("file").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy(F.asc_nulls_first("first_id"), "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    return (files.join(F.broadcast(starts), "file")
            .select("doc_id", (F.col("file_start") + F.col("position")).alias("start"), "token_ids", "file"))


def token_digests(tokens: DataFrame) -> DataFrame:
    """Length and CRC-32 of each document's ids (as little-endian unsigned
    32-bit integers), to compare copies of a token table."""
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint, file string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy()
            ids = lists.values.to_numpy().astype("<u4")
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(ends), pa.int64()),
                 pa.array(sums, pa.int64()), batch.column(3)],
                ["doc_id", "start", "n_tokens", "ids_crc32", "file"])

    return tokens.select("doc_id", "start", "token_ids", "file").mapInArrow(digest, schema)
