"""Landed files read from the folders in which they are dropped."""

from __future__ import annotations

from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_folders(spark: SparkSession, root: str, feeds: DataFrame) -> DataFrame:
    """A landing listing of the files below ``root`` that lie in a feed's
    ``landing_dir``; a file arrived when it was last written. Bytes are read
    only where ``content`` is used."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    below = urlparse(root).path.rstrip("/")
    path = F.substring("path", F.locate(f"{below}/", "path") + len(below), F.length("path"))
    files = files.select(
        path.alias("path"), F.substring_index(path, "/", -1).alias("name"), F.col("modificationTime").alias("arrived_at"),
        "length", "content", F.concat_ws("#", "path", "modificationTime").alias("row_id"))
    folders = feeds.select("org_name", F.rtrim("landing_dir", F.lit("/")).alias("landing_dir"))
    return files.join(folders, F.regexp_replace("path", "/[^/]*$", "") == F.col("landing_dir")).drop("landing_dir")
