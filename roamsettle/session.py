"""Spark session helpers.

Jobs never build their own session on a cluster; they take the one they are
given. ``local_session`` exists for tests and command-line runs on one machine.
"""

from __future__ import annotations

import os
import re
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
UTC_NAMES = {"UTC", "GMT", "GMT0", "UCT", "Z", "Zulu", "Universal", "Greenwich", "+00:00"}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "roamsettle") -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, AQE on)."""
    parts = shuffle_partitions or cores
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("ROAMSETTLE_DRIVER_MEMORY", "8g"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder that the session uses.

    That is the folder set on the Spark context, or else the one that
    ``spark.checkpoint.dir`` names. A cluster needs one of them, on storage
    that all executors share. A session on one machine without either gets a
    fresh private folder.
    """
    in_use = spark.sparkContext._jsc.sc().getCheckpointDir()
    if in_use.isDefined():
        return in_use.get()
    folder = spark.conf.get(CHECKPOINT_KEY, None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="roamsettle-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def require_utc(spark: SparkSession) -> None:
    """Stop unless the session works in UTC: months and the identifiers made
    from them depend on its time zone."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone.removeprefix("Etc/") not in UTC_NAMES:
        raise ValueError(f"set spark.sql.session.timeZone to UTC; it is {zone}")
