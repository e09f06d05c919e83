"""Ingest jobs: new landed reports become stored monthly facts.

Each job works on a store of its own (see ``plans.stored``), which starts with
the tables of the given folder, and returns the monthly rows that it added, as
read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roamsettle.operators import store
from roamsettle.plans.stored import ingest_files, new_store, rows_ingested
from roamsettle.sources.tables import read_table

ADDED_COLUMNS = store.UPSERT_COLUMNS + ["uuid", "file_uuid"]


def report_to_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows that new ``hub_north`` reports add."""
    tables = new_store(spark, folder)
    ingest_files(spark, folder, tables, feeds=["hub_north"])
    return rows_ingested(tables, read_table(spark, folder, "file_ledger")).select(*ADDED_COLUMNS)


def multi_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows that new reports of every configured feed add, each read
    with its own feed's layout; content dedup is global across feeds."""
    tables = new_store(spark, folder)
    ingest_files(spark, folder, tables)
    return rows_ingested(tables, read_table(spark, folder, "file_ledger")).select(*ADDED_COLUMNS, "org_name")

