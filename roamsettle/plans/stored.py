"""Steps that change the stored tables: upserts, retractions and ingests.

All of them write through ``VersionedTables``, so that a step shows in all
tables at once or not at all. A file's ledger row appears together with its
monthly rows; a step that stopped halfway has changed nothing and is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamsettle.operators import matching, store
from roamsettle.plans.settlement import Settlement
from roamsettle.sources import landing
from roamsettle.sources.tables import new_folder, written
from roamsettle.sources.versions import VersionedTables

SCHEMAS = {
    "file_ledger": "uuid string, sha_256_hash string, uploaded_at timestamp, org_name string",
    "monthly_facts": "uuid string, file_uuid string, service_uuid string, commitment_uuid string, tap_uuid string, "
                     "service_rate_uuid string, date timestamp, volume double, charge_excluding_tax double, "
                     "service_type string, hpmn string, vpmn string, contract_uuid string",
    "daily_facts": "uuid string, file_uuid string, service_uuid string, commitment_uuid string, tap_uuid string, "
                   "date timestamp, volume double",
    "subscriber_links": "uuid string, daily_uuid string, monthly_uuid string, imsi string",
    "usage_rejects": "sha_256_hash string, row_pos int, block int, reason string",
    "contract_misses": "sha_256_hash string, home_pmn_code string, visitor_pmn_code string, ref_month timestamp, "
                       "reason string, rows long",
    "seen_files": "path string, arrived_at timestamp, length long",
}
ADOPTED = ("file_ledger", "monthly_facts", "daily_facts", "subscriber_links")


def settlement_tables(spark: SparkSession, root: str, folder: str) -> VersionedTables:
    """The store under ``root``; a new one starts with the tables in ``folder``."""
    month = F.date_format("date", "yyyy-MM")
    tables = VersionedTables(spark, root, SCHEMAS, {"monthly_facts": month, "daily_facts": month}, ADOPTED)
    tables.adopt(folder)
    return tables


def new_store(spark: SparkSession, folder: str) -> VersionedTables:
    """A store of its own below the session's shared folder."""
    return settlement_tables(spark, new_folder(spark, "settlement"), folder)


def _months(rows: DataFrame) -> list[str]:
    """Names of the months of some rows, as parts of the fact tables."""
    return [r[0] for r in rows.select(F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("none"))).distinct().collect()]


# ------------------------------------------------------------------ upsert


def upsert_monthly(tables: VersionedTables, plan: Settlement, how: Callable[..., DataFrame] = store.upsert_last) -> DataFrame:
    """Upsert the plan's accepted rows into the monthly table, where only the
    months that they touch are written anew. ``how`` is one of the upserts of
    ``operators.store``; returns its rows as written."""
    changes = written(how(plan.upsert_source(), tables.read("monthly_facts"), files=plan.file_uuids), "monthly-changes")
    write_changes(tables, changes, store.MONTHLY_KEY + (store.TERM_KEY if how is store.upsert_sum else []))
    return changes


def write_changes(tables: VersionedTables, changes: DataFrame, key: list[str] = store.MONTHLY_KEY,
                  before_switch: Callable[[], None] = lambda: None) -> None:
    """Put upserted rows into the monthly table."""
    tables.divide("monthly_facts")
    months = _months(changes.where(F.col("action") != "kept"))
    merged = store.merged_monthly(tables.read("monthly_facts", months), changes, key)
    tables.change(replace={"monthly_facts": (merged, months)}, before_switch=before_switch)


def restate_late_contracts(tables: VersionedTables, plan: Settlement) -> DataFrame:
    """Match the usage of processed files again where the pair's contract is
    newer than the file's ledger row, and upsert it. ``plan`` covers the known
    files; only usage of the pairs concerned is matched."""
    processed = plan.ledger.groupBy("sha_256_hash").agg(
        F.min_by(F.struct("uuid", "uploaded_at"), F.struct("uploaded_at", "uuid")).alias("f")).select("sha_256_hash", "f.*")
    newer = (plan.lookup.join(plan.valid_deals.select("contract_uuid", "updated_at"), "contract_uuid")
             .join(processed, "sha_256_hash").where("updated_at > uploaded_at").select(*plan.lookup.columns))
    matched = matching.match_usage(matching.eligible_usage(plan.usage, newer), plan.terms)
    files = processed.select("sha_256_hash", F.col("uuid").alias("file_uuid"))
    source = store.upsert_source(store.monthly_prepare(matched), files)
    changes = written(store.upsert_last(source, tables.read("monthly_facts")), "restated")
    write_changes(tables, changes)
    return changes


# ------------------------------------------------------------------ retraction


def _retraction(tables: VersionedTables, files: DataFrame, delete_links: bool = False) -> tuple[DataFrame, dict]:
    """The rows that a retraction concerns, and what it puts into the tables."""
    tables.divide("monthly_facts", "daily_facts")
    gone = files.select(F.col("uuid").alias("file_uuid")).distinct()
    months = {t: _months(tables.read(t).join(gone, "file_uuid", "left_semi")) for t in ("monthly_facts", "daily_facts")}
    after = store.file_retract_plan(files, *[tables.read(t) for t in ADOPTED], delete_links=delete_links)
    return after["affected"], {
        "file_ledger": after["file_ledger"], "subscriber_links": after["subscriber_links"],
        **{t: (tables.read(t, m).join(gone, "file_uuid", "left_anti"), m) for t, m in months.items()}}


def retract_files(tables: VersionedTables, files: DataFrame, delete_links: bool = False) -> DataFrame:
    """Remove the ledger rows ``files(uuid)`` and all that depends on them from
    the four tables, in one step; returns the rows concerned."""
    affected, replace = _retraction(tables, files, delete_links)
    affected = written(affected, "retracted")
    tables.change(replace=replace)
    return affected


# ------------------------------------------------------------------ ingest


def added_rows(plan: Settlement) -> DataFrame:
    """Monthly rows of the plan's new contents: one per natural key, the last
    row by (block, row_pos) winning; identifiers derived from the content and
    key, so reruns agree."""
    return store.upsert_last(plan.upsert_source(), plan.monthly, files=plan.file_uuids)


def _additions(plan: Settlement) -> dict[str, DataFrame]:
    """What the plan's new contents add to each table."""
    return {
        "monthly_facts": added_rows(plan),
        "usage_rejects": plan.rejects,
        "contract_misses": matching.contract_lookup_misses(plan.lookup, plan.table("deals"), plan.deal_status),
        "file_ledger": landing.ledger_additions(plan.kept),
    }


def ingest_files(spark: SparkSession, folder: str, tables: VersionedTables, landed: DataFrame | None = None,
                 feeds: list[str] | None = None, seen: DataFrame | None = None, before_switch: Callable[[], None] = lambda: None) -> bool:
    """Take up the contents of ``landed`` (the stored listing when None) that
    the ledger doesn't have: add their monthly rows, the rejected rows with
    their reason, the pairs without a contract and the ledger rows in one step.
    ``seen`` are listing rows to remember with it. False if nothing was new."""
    plan = Settlement(spark, folder, feeds=feeds, landed=landed, ledger=tables.read("file_ledger"),
                      monthly=tables.read("monthly_facts"), only_new=True)
    remember = {} if seen is None else {"seen_files": seen}
    if plan.kept.isEmpty():
        if remember:
            tables.change(append=remember)
        return False
    tables.change(append=_additions(plan) | remember, before_switch=before_switch)
    return True


def correct_reports(spark: SparkSession, folder: str, tables: VersionedTables, plan: Settlement,
                    before_switch: Callable[[], None] = lambda: None) -> None:
    """Put corrected reports in place of the versions that they replace.

    Contents that no path holds any more are retracted with all that depends on
    them, and corrections that the ledger doesn't have are taken up, in one
    step. ``plan`` holds the listing with all versions. A rerun changes nothing.
    """
    current = plan.versions.where("replaced_at IS NULL")
    replaced = (plan.versions.where("replaced_at IS NOT NULL").select("sha_256_hash").distinct()
                .join(current, "sha_256_hash", "left_anti"))
    ledger = tables.read("file_ledger")
    gone = written(ledger.join(replaced, "sha_256_hash", "left_semi").select("uuid"), "replaced-files")
    new = Settlement(spark, folder, landed=plan.landed.join(current.where("corrects"), "row_id", "left_semi"),
                     ledger=ledger, monthly=tables.read("monthly_facts"), only_new=True)
    if gone.isEmpty() and new.kept.isEmpty():
        return
    tables.change(replace=_retraction(tables, gone)[1], append=_additions(new), before_switch=before_switch)


def rows_ingested(tables: VersionedTables, before: DataFrame) -> DataFrame:
    """Stored monthly rows of the files that came into the ledger since it held
    the rows ``before``, with each file's fingerprint and feed."""
    files = tables.read("file_ledger").join(before.select("uuid"), "uuid", "left_anti").select(
        F.col("uuid").alias("file_uuid"), "sha_256_hash", "org_name")
    return tables.read("monthly_facts").join(files, "file_uuid")
