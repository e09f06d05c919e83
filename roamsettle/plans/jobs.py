"""Jobs: one function per report or step, each taking ``(spark, folder)``
where ``folder`` holds the stored tables as ``<name>.parquet``, and returning
a DataFrame with the documented columns.

These are thin projections of the shared ``Settlement`` plan and of the
operators. Jobs that change tables do so in a store of their own (see
``plans.stored``) and return the rows as read back from it; the ingests live in
``plans.ingest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamsettle.operators import attainment
from roamsettle.operators import deals as deal_ops
from roamsettle.operators import matching, pricing, reconciliation, store, usage, validation, volumes
from roamsettle.plans.settlement import Settlement
from roamsettle.plans.stored import added_rows, correct_reports, new_store, restate_late_contracts, retract_files, upsert_monthly
from roamsettle.sources import landing, reports
from roamsettle.sources.tables import read_table

# ---------------------------------------------------------------- intake


def file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files a feed takes: non-empty, named by its pattern, '.csv'."""
    s = Settlement(spark, folder)
    return landing.file_discovery(s.landed, s.feeds).select("path", "arrived_at", "name", "org_name", "length")


def file_name_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Owner token, owner network code and home/visiting type of each file."""
    s = Settlement(spark, folder)
    return landing.file_name_metadata(s.landed, s.feeds)


def file_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 content fingerprint of every landed file."""
    return landing.file_fingerprint(read_table(spark, folder, "landed_files"))


def file_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each new content once: earliest arrival, not already in the ledger."""
    s = Settlement(spark, folder)
    return landing.file_dedup(s.landed, s.feeds, s.ledger)


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted files skipped as duplicates, with the reason."""
    s = Settlement(spark, folder)
    return landing.duplicate_files(s.landed, s.feeds, s.ledger)


def ledger_register(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger rows added for new contents."""
    s, tables = Settlement(spark, folder), new_store(spark, folder)
    tables.change(append={"file_ledger": landing.ledger_register(s.landed, s.feeds, s.ledger)})
    return tables.read("file_ledger").join(s.ledger.select("uuid"), "uuid", "left_anti").select(
        "sha_256_hash", "org_name", "uuid", "uploaded_at")


def ledger_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger identifier of each accepted file's content."""
    s = Settlement(spark, folder)
    return landing.ledger_lookup(s.landed, s.feeds, s.ledger)


def report_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell of every data row of every kept report."""
    return reports.report_scan(Settlement(spark, folder).files)


def header_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and normalised header names of every kept report."""
    return reports.header_normalize(Settlement(spark, folder).files)


def report_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct report layouts per feed."""
    return reports.report_layouts(Settlement(spark, folder).files)


# ---------------------------------------------------------------- reshape


def service_type_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Call-type label and its service type, per report row."""
    r = Settlement(spark, folder).rows
    return r.where(F.col("p_call") > 0).select(
        "sha_256_hash", "row_pos", "call_type", F.col("row_service_type").alias("service_type"))


def country_to_iso3(spark: SparkSession, folder: str) -> DataFrame:
    """Home country text and its ISO alpha-3 code, per report row."""
    r = Settlement(spark, folder).rows
    return r.select("sha_256_hash", "row_pos", "country", F.col("home_country").alias("iso3"))


def partner_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Partner-code column of each report and the code in each row."""
    r = Settlement(spark, folder).rows
    return r.select("sha_256_hash", "row_pos", F.col("partner_column_used").alias("partner_column"), "partner_code")


def pmn_direction(spark: SparkSession, folder: str) -> DataFrame:
    """Home and visited network codes of each report row."""
    r = Settlement(spark, folder).rows
    return r.select("sha_256_hash", "row_pos", "home_pmn_code", "visitor_pmn_code")


def dimension_project(spark: SparkSession, folder: str) -> DataFrame:
    """Month text, currency and country codes of each report row."""
    r = Settlement(spark, folder).rows
    return r.select("sha_256_hash", "row_pos", "date", "currency_code", "home_country",
                    "destination_country", "called_country_code")


def measure_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """Volumes, charges, subscriber count and charge share per service block."""
    b = Settlement(spark, folder).blocks
    return b.select("sha_256_hash", "row_pos", "block", "volume_charged", "volume_chargeable",
                    "charge_excluding_tax", "charge_including_tax", "pct_of_total_charge", "imsi_used")


def service_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per report row and service block present in the header."""
    b = Settlement(spark, folder).blocks
    return b.select("sha_256_hash", "row_pos", "block", "service_name")


def charged_rows_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Service rows with a non-zero charge."""
    b = usage.charged(Settlement(spark, folder).blocks)
    return b.select("sha_256_hash", "row_pos", "block", "charge_excluding_tax", "charge_including_tax")


def usage_standardize(spark: SparkSession, folder: str) -> DataFrame:
    """Long usage: one row per charged report row and service block."""
    u = Settlement(spark, folder).usage
    return u.select("sha_256_hash", "row_pos", "block", *usage.LONG_COLUMNS)


def month_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Month of each usage row, floored to the first; invalid rows flagged."""
    u = Settlement(spark, folder).usage
    return u.select("sha_256_hash", "row_pos", "block", "date", "month",
                    F.col("month_valid").alias("valid"))


def destination_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Destination class of sms, voice_mo and volte usage rows."""
    u = Settlement(spark, folder).usage
    return u.where(F.col("service_type").isin(usage.DESTINATION_SERVICES)).select(
        "sha_256_hash", "row_pos", "block", "destination", F.col("destination_valid").alias("valid"))


def unknown_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Country spellings the alias table does not resolve."""
    return usage.unknown_countries(Settlement(spark, folder).rows)


# ---------------------------------------------------------------- deals


def deal_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct contract document parsed into a typed deal."""
    return Settlement(spark, folder).parsed.select(
        "contract_uuid", "parsed", "deal_type", "laterality", "start_period", "end_period",
        "client_uuid", "partner_uuid")


def deal_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Every default a parsed deal implies."""
    return deal_ops.deal_defaults(Settlement(spark, folder).parsed)


def service_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered destinations per direction, kind and service."""
    return deal_ops.service_destinations(Settlement(spark, folder).parsed)


def deal_to_perspective(spark: SparkSession, folder: str) -> DataFrame:
    """Stored deals seen by client and partner."""
    return deal_ops.deal_to_perspective(Settlement(spark, folder).parsed)


def deal_from_perspective(spark: SparkSession, folder: str) -> DataFrame:
    """Party views turned back into stored form."""
    return deal_ops.deal_from_perspective(Settlement(spark, folder).parsed)


def deal_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validity and broken rules of every contract document."""
    return Settlement(spark, folder).deal_status.select("contract_uuid", "valid", "rules")


def deal_terms_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Inbound terms of valid deals with list positions."""
    return Settlement(spark, folder).terms


def _rule(rule: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return validation.rule_violations(Settlement(spark, folder).parsed, rule)
    job.__name__ = f"rule_{rule}"
    job.__doc__ = f"Violations of deal rule {rule} as (contract_uuid, path, rule)."
    return job


check_party_codes = _rule("V1")
check_tier_threshold = _rule("V2")
check_tier_order = _rule("V3")
check_volume_commitment = _rule("V4")
check_rate_uniqueness = _rule("V5")
check_tap_currency = _rule("V6")
check_commitment_coverage = _rule("V7")
check_tap_coverage = _rule("V8")
check_contract_period = _rule("V9")
check_addendum_owner = _rule("V10")
check_laterality = _rule("V11")
check_balanced_symmetry = _rule("V12")


# ---------------------------------------------------------------- matching


def pair_reference_month(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid month per file and operator pair."""
    return Settlement(spark, folder).pairs


def contract_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Governing contract per file and operator pair."""
    return Settlement(spark, folder).lookup.select(
        "sha_256_hash", "home_pmn_code", "visitor_pmn_code", "ref_month", "contract_uuid")


def contract_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    """File and pairs without a contract, with the reason."""
    s = Settlement(spark, folder)
    return matching.contract_lookup_misses(s.lookup, s.table("deals"), s.deal_status)


def _matched(spark: SparkSession, folder: str, services: list[str]) -> DataFrame:
    return Settlement(spark, folder).matched.where(F.col("service_type").isin(services))


def rate_match(spark: SparkSession, folder: str) -> DataFrame:
    """First matching negotiated rate of each usage row."""
    return _matched(spark, folder, usage.MATCHED_SERVICES).select(
        "sha_256_hash", "row_pos", "block", "service_type", F.col("primary_service_uuid").alias("service_uuid"))


def commitment_match(spark: SparkSession, folder: str) -> DataFrame:
    """First matching commitment and its service rate of each usage row."""
    return _matched(spark, folder, usage.MATCHED_SERVICES).select(
        "sha_256_hash", "row_pos", "block", "service_type",
        F.col("primary_commitment_uuid").alias("commitment_uuid"),
        F.col("primary_service_rate_uuid").alias("service_rate_uuid"))


def tap_match(spark: SparkSession, folder: str) -> DataFrame:
    """First matching TAP rate of each usage row."""
    return _matched(spark, folder, usage.MATCHED_SERVICES).select(
        "sha_256_hash", "row_pos", "block", "service_type", F.col("primary_tap_uuid").alias("tap_uuid"))


def volte_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """VoLTE identifiers with the data-term fallback applied."""
    return _matched(spark, folder, ["volte"]).select(
        "sha_256_hash", "row_pos", "block", *matching.ID_COLUMNS)


def usage_match(spark: SparkSession, folder: str) -> DataFrame:
    """All four term identifiers of every matchable usage row."""
    return Settlement(spark, folder).matched.select(
        "sha_256_hash", "row_pos", "block", "service_type", *matching.ID_COLUMNS)


def pair_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, files and volume per ordered operator pair."""
    u = Settlement(spark, folder).usage
    return (
        u.where(matching.has_codes())
        .groupBy("home_pmn_code", "visitor_pmn_code")
        .agg(F.count("*").alias("rows"), F.countDistinct("sha_256_hash").alias("files"),
             F.sum("volume_charged").alias("volume_charged"))
    )


# ---------------------------------------------------------------- storage


def monthly_prepare(spark: SparkSession, folder: str) -> DataFrame:
    """Matched usage shaped for storage, with acceptance; rows that aren't
    accepted go to the rejects with their reason."""
    prepared = Settlement(spark, folder).prepared
    new_store(spark, folder).change(append={
        "usage_rejects": prepared.where(~F.col("accepted")).withColumn("reason", F.lit("bad_identifier"))})
    return prepared.select(
        "sha_256_hash", "row_pos", "block", "date", "volume", "charge_excluding_tax", "service_type",
        "hpmn", "vpmn", "contract_uuid", "service_uuid", "commitment_uuid", "tap_uuid",
        "service_rate_uuid", "accepted")


def usage_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows that are not stored, with the first reason."""
    tables = new_store(spark, folder)
    tables.change(append={"usage_rejects": Settlement(spark, folder).rejects})
    return tables.read("usage_rejects")


def _upsert(spark: SparkSession, folder: str, how) -> DataFrame:
    return upsert_monthly(new_store(spark, folder), Settlement(spark, folder), how).select(
        *store.UPSERT_COLUMNS, "action", "uuid")


def monthly_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert of all accepted rows; the last row per key wins."""
    return _upsert(spark, folder, store.upsert_last)


def monthly_upsert_first(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert keeping the first row per key and existing rows as they are."""
    return _upsert(spark, folder, store.upsert_first)


def monthly_upsert_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Lossless upsert adding volumes on a key extended by term identifiers."""
    return _upsert(spark, folder, store.upsert_sum)


def monthly_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The whole monthly table after the upsert of all accepted rows."""
    tables = new_store(spark, folder)
    upsert_monthly(tables, Settlement(spark, folder))
    return tables.read("monthly_facts")


def record_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows breaking their record type."""
    t = [read_table(spark, folder, n) for n in ("file_ledger", "monthly_facts", "daily_facts", "subscriber_links")]
    return store.record_conform(*t)


def referential_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys and rows with a missing parent."""
    t = [read_table(spark, folder, n) for n in ("file_ledger", "monthly_facts", "daily_facts", "subscriber_links")]
    return store.referential_check(*t)


def file_retract(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed or nulled when retracting the ledger files without an
    organisation."""
    return retract_files(new_store(spark, folder), read_table(spark, folder, "file_ledger").where("org_name IS NULL"))


# ---------------------------------------------------------------- reports


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "monthly_facts")


def contract_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored monthly rows of every contract in the deals table."""
    return volumes.contract_records(_monthly(spark, folder), read_table(spark, folder, "deals"))


def volume_by_rate(spark: SparkSession, folder: str) -> DataFrame:
    return volumes.volume_by(_monthly(spark, folder), "service_uuid")


def volume_by_commitment(spark: SparkSession, folder: str) -> DataFrame:
    return volumes.volume_by(_monthly(spark, folder), "commitment_uuid")


def volume_by_tap_rate(spark: SparkSession, folder: str) -> DataFrame:
    return volumes.volume_by(_monthly(spark, folder), "tap_uuid")


def volume_uncontracted(spark: SparkSession, folder: str) -> DataFrame:
    return volumes.volume_uncontracted(_monthly(spark, folder))


def contract_volume_report(spark: SparkSession, folder: str) -> DataFrame:
    return volumes.contract_volume_report(_monthly(spark, folder))


def pair_service_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    return volumes.pair_service_monthly_totals(_monthly(spark, folder))


def distinct_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return volumes.distinct_subscribers(_monthly(spark, folder), read_table(spark, folder, "subscriber_links"))


def distinct_subscribers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return volumes.distinct_subscribers_approx(_monthly(spark, folder), read_table(spark, folder, "subscriber_links"))


# ---------------------------------------------------------------- attainment


def _valid_and_monthly(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    s = Settlement(spark, folder)
    return s.valid_deals, s.monthly


def effective_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Every tier rate of every valid deal restated per minute, SMS or MB."""
    return attainment.effective_rate(Settlement(spark, folder).valid_deals)


def tier_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Volume achieved, tier reached and volume per tier of every inbound rate."""
    return attainment.tier_attainment(*_valid_and_monthly(spark, folder))


def financial_commitment_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Amount achieved and whether it is met, per financial commitment."""
    return attainment.financial_commitment_attainment(*_valid_and_monthly(spark, folder))


def volume_commitment_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Volume achieved in the committed unit, per volume commitment."""
    return attainment.volume_commitment_attainment(*_valid_and_monthly(spark, folder))


def tap_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Paid and chargeable amounts per TAP rate."""
    return attainment.tap_charges(*_valid_and_monthly(spark, folder))


def enhanced_deal(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid deal's inbound terms with attainment figures nested in."""
    return attainment.enhanced_deal(*_valid_and_monthly(spark, folder))


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Usage rows that cannot be stored, counted with their charged volume
    per feed, usage month (null when unreadable) and reason: the data-quality
    view of the intake."""
    s = Settlement(spark, folder)
    return (
        s.rejects.groupBy("org_name", "month", "reason")
        .agg(F.count("*").alias("rows"), F.sum("volume_charged").alias("volume_charged"))
    )


# ---------------------------------------------------------------- settling


def contract_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Charges reported, amount due at the tiers and shortfall per contract."""
    return pricing.contract_settlement(*_valid_and_monthly(spark, folder))


def net_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """What two networks owe each other per month and currency."""
    s = Settlement(spark, folder)
    return pricing.net_settlement(s.monthly, s.parsed)


def commitment_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Every commitment month by month towards its target."""
    return pricing.commitment_progress(*_valid_and_monthly(spark, folder))


def renewal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Each contract's reported usage priced at its own and the next terms."""
    s = Settlement(spark, folder)
    following = pricing.next_contracts(s.valid_deals)
    own = pricing.priced_usage(s.matched, s.valid_deals)
    # The same usage, matched as if the next contract governed it.
    moved = s.lookup.join(following, "contract_uuid").withColumnsRenamed(
        {"contract_uuid": "own_uuid", "next_contract_uuid": "contract_uuid"})
    again = matching.match_usage(matching.eligible_usage(s.usage, moved), s.terms)
    renewed = pricing.priced_usage(again, s.valid_deals).withColumnsRenamed(
        {"contract_uuid": "next_contract_uuid", "currency_code": "next_currency_code", "due": "next_due",
         "unrated_charge": "next_unrated_charge"})
    return own.join(following, "contract_uuid").join(renewed, "next_contract_uuid").select(
        "contract_uuid", "next_contract_uuid", "currency_code", "due", "unrated_charge", "next_currency_code", "next_due",
        "next_unrated_charge")


def late_contract_restate(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rows of processed files whose contract arrived or changed later,
    matched again and upserted."""
    return restate_late_contracts(new_store(spark, folder), Settlement(spark, folder, only_known=True)).select(
        *store.UPSERT_COLUMNS, "file_uuid")


# ---------------------------------------------------------------- reports on the intake


def party_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What the home and the visited network report about the same traffic."""
    return reconciliation.party_reconciliation(Settlement(spark, folder).usage)


def missing_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Months without a report from a network that reported before and after."""
    return reconciliation.missing_reports(Settlement(spark, folder).rows)


def report_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What each corrected report changes; the stored tables then hold the
    corrections in place of the versions before."""
    s = Settlement(spark, folder)
    correct_reports(spark, folder, new_store(spark, folder), s)
    return reconciliation.version_changes(s.version_usage)


def ingest_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files, stored and rejected rows and pairs without a contract per run."""
    s = Settlement(spark, folder, only_new=True)
    return reconciliation.ingest_run_report(
        s.table("ingest_runs"), s.kept, added_rows(s), s.rejects, s.lookup.where("contract_uuid IS NULL"))
