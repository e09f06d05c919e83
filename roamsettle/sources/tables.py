"""Reading stored tables, writing intermediate ones, and bounding broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamsettle.session import checkpoint_dir

# Largest row count of a dimension table that is broadcast to every task.
# Configuration tables (feeds, country aliases) are far below it; a table that
# grows past it is joined with a shuffle instead.
BROADCAST_MAX_ROWS = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that is not in use yet, below the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back. Plans built on it
    start from a table whose size in bytes Spark knows, so that its broadcast
    threshold decides how a join runs."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most
    ``max_rows`` rows; otherwise return it unchanged so the join shuffles.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for the
    small configuration tables it is meant for.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
