"""Continuous ingest: of a growing landing listing, or of landing folders.

A listing is a folder of Parquet files to which a collector adds what it found.
Structured Streaming reads each file of it once and hands it to the batch ingest
as a micro-batch. The ledger is the only state that counts: a micro-batch that
comes again after a failure finds its files there, or finds nothing and repeats
the whole step.

Landing folders are looked at again at each feed's interval. A file counts as
seen with its path, time and size, so that a file written anew in place is taken
up again, and only the bytes of new files are read.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roamsettle.plans.stored import ingest_files
from roamsettle.sources.folders import read_folders
from roamsettle.sources.landing import identified
from roamsettle.sources.tables import read_table, written
from roamsettle.sources.versions import VersionedTables


def stream_listing(spark: SparkSession, folder: str, tables: VersionedTables, listing: str, seconds: int | None = None,
                   files: int = 64, before_switch: Callable[[], None] = lambda: None) -> StreamingQuery:
    """Start the ingest of the listing at ``listing`` into ``tables``; its
    offsets lie beside them. It looks for new files every ``seconds``, or ends
    when it has read all files, if that is None, and takes up to ``files`` at once."""
    def take_up(batch: DataFrame, _: int) -> None:
        ingest_files(spark, folder, tables, landed=batch, before_switch=before_switch)

    stream = spark.readStream.schema(read_table(spark, folder, "landed_files").schema).option("maxFilesPerTrigger", files)
    return (identified(stream.parquet(listing)).writeStream.foreachBatch(take_up)
            .option("checkpointLocation", f"{tables.root}/stream")
            .trigger(**({"availableNow": True} if seconds is None else {"processingTime": f"{seconds} seconds"})).start())


def drain_listing(spark: SparkSession, folder: str, tables: VersionedTables, listing: str, **options) -> None:
    """Take up all that the listing holds now."""
    stream_listing(spark, folder, tables, listing, **options).awaitTermination()


def poll_folders(spark: SparkSession, folder: str, tables: VersionedTables, root: str, feeds: list[str] | None = None) -> bool:
    """Take up files that are new, or written anew, in the feeds' folders below
    ``root``. False if there was no new content."""
    found = read_folders(spark, root, read_table(spark, folder, "feeds"))
    if feeds is not None:
        found = found.where(F.col("org_name").isin(feeds))
    seen = ["path", "arrived_at", "length"]
    new = written(found.select(*seen).join(tables.read("seen_files"), seen, "left_anti"), "new-files")
    if new.isEmpty():
        return False
    return ingest_files(spark, folder, tables, landed=found.join(new, seen, "left_semi"), seen=new)


def watch_folders(spark: SparkSession, folder: str, tables: VersionedTables, root: str, stop: Callable[[], bool]) -> None:
    """Look into each feed's folder at its own interval until ``stop()``."""
    every = {r.org_name: r.poll_interval_s for r in read_table(spark, folder, "feeds").collect()}
    due = dict.fromkeys(every, time.monotonic())
    while not stop():
        now = time.monotonic()
        ready = [feed for feed, at in due.items() if at <= now]
        if ready:
            poll_folders(spark, folder, tables, root, ready)
            due |= {feed: now + every[feed] for feed in ready}
        time.sleep(min(1.0, max(0.0, min(due.values()) - time.monotonic())))
