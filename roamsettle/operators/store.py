"""Monthly fact storage and table maintenance.

Stored tables:

- ``file_ledger(uuid, sha_256_hash, uploaded_at, org_name)``
- ``monthly_facts(uuid, file_uuid, service_uuid, commitment_uuid, tap_uuid,
  service_rate_uuid, date, volume, charge_excluding_tax, service_type, hpmn,
  vpmn, contract_uuid)``
- ``daily_facts(uuid, file_uuid, service_uuid, commitment_uuid, tap_uuid,
  date, volume)``
- ``subscriber_links(uuid, daily_uuid, monthly_uuid, imsi)``

Parquet has no MERGE, so an upsert is computed as the set of rows to insert or
replace; ``plans.stored`` then writes the touched months anew. Winners per key are picked
with ``max_by``/``min_by`` over explicit positions, never by arrival order.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamsettle.functions.columns import is_uuid, stable_uuid
from roamsettle.operators.matching import ID_COLUMNS, has_codes
from roamsettle.operators.usage import DESTINATION_SERVICES

MONTHLY_KEY = ["date", "file_uuid", "hpmn", "vpmn", "service_type"]
TERM_KEY = ["service_uuid", "commitment_uuid", "tap_uuid"]
UPSERT_COLUMNS = [
    "sha_256_hash", "date", "hpmn", "vpmn", "service_type", "volume", "charge_excluding_tax",
    "contract_uuid", "service_uuid", "commitment_uuid", "tap_uuid", "service_rate_uuid",
]
MONTHLY_COLUMNS = [
    "uuid", "file_uuid", "service_uuid", "commitment_uuid", "tap_uuid", "service_rate_uuid",
    "date", "volume", "charge_excluding_tax", "service_type", "hpmn", "vpmn", "contract_uuid",
]


def monthly_prepare(matched: DataFrame) -> DataFrame:
    """Matched usage shaped for storage; ``accepted`` is false when a
    non-null identifier is not a UUID. Identifiers are lower-cased and null
    texts become empty text. File context columns are carried along."""
    ids = ID_COLUMNS + ["contract_uuid"]
    ok = F.lit(True)
    for c in ids:
        ok = ok & (F.col(c).isNull() | is_uuid(F.col(c)))
    carried = [c for c in ("org_name", "path", "arrived_at") if c in matched.columns]
    return matched.select(
        "sha_256_hash", "row_pos", "block", *carried,
        F.col("month").alias("date"),
        F.col("volume_charged").alias("volume"),
        "charge_excluding_tax",
        F.coalesce(F.col("service_type"), F.lit("")).alias("service_type"),
        F.coalesce(F.col("home_pmn_code"), F.lit("")).alias("hpmn"),
        F.coalesce(F.col("visitor_pmn_code"), F.lit("")).alias("vpmn"),
        *[F.lower(F.col(c)).alias(c) for c in ids],
        ok.alias("accepted"),
    )


def reject_reason(usage_with_status: DataFrame) -> DataFrame:
    """Add ``reason``: why a usage row is not stored, the first that applies
    of null_code, bad_month, no_contract, bad_country_code, bad_identifier;
    null for stored rows. Expects ``contract_uuid`` (null when the pair has
    no contract) and ``accepted`` (null when never prepared)."""
    dest_bad = F.col("service_type").isin(DESTINATION_SERVICES) & ~F.coalesce(F.col("destination_valid"), F.lit(False))
    reason = (
        F.when(~has_codes(), F.lit("null_code"))
        .when(~F.col("month_valid"), F.lit("bad_month"))
        .when(F.col("contract_uuid").isNull(), F.lit("no_contract"))
        .when(F.coalesce(dest_bad, F.lit(False)), F.lit("bad_country_code"))
        .when(~F.coalesce(F.col("accepted"), F.lit(True)), F.lit("bad_identifier"))
    )
    return usage_with_status.withColumn("reason", reason)


def _order(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def upsert_source(prepared: DataFrame, file_uuids: DataFrame) -> DataFrame:
    """Accepted prepared rows with the ``file_uuid`` of their content
    (``file_uuids(sha_256_hash, file_uuid)``)."""
    return prepared.where("accepted").join(file_uuids, "sha_256_hash")


def touched_target(target: DataFrame, files: DataFrame) -> DataFrame:
    """Target rows that can share a key with the source: those of the files
    the source writes (``files(file_uuid)``). The file set is small next to
    the fact table, so this semi-join filters the target as it is scanned
    instead of shuffling all of it."""
    return target.join(files.select("file_uuid").distinct(), "file_uuid", "left_semi")


def _target_by_key(target: DataFrame, key: list[str]) -> DataFrame:
    """Per target key the row with the smallest uuid (values included)."""
    cols = [c for c in MONTHLY_COLUMNS if c not in key]
    nk = [F.col(k) for k in key]
    return (
        target.groupBy(*nk)
        .agg(F.min_by(F.struct(*cols), F.col("uuid")).alias("t"))
        .select(*key, *[F.col(f"t.{c}").alias(f"target_{c}") for c in cols])
    )


def _null_safe_join(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    cond = None
    r = right
    for k in key:
        r = r.withColumnRenamed(k, f"_r_{k}")
    for k in key:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in key])


def _insert_uuid(key: list[str]) -> Column:
    return stable_uuid(F.lit("monthly"), *[F.col(k) for k in key])


def upsert_last(source: DataFrame, target: DataFrame, carry: list[str] | None = None,
                files: DataFrame | None = None) -> DataFrame:
    """Insert or overwrite on the natural key; the last source row by
    (block, row_pos) wins; an update keeps the target row's uuid. ``carry``
    names extra source columns kept from the winning row; ``files`` may give
    the source's file identifiers when they are cheaper to read than the
    source itself."""
    carry = carry or []
    values = [c for c in UPSERT_COLUMNS if c not in MONTHLY_KEY] + carry
    keyed = source.groupBy(*MONTHLY_KEY).agg(
        F.max_by(F.struct(*values), _order(["block", "row_pos"])).alias("s"))
    kept = keyed.select(*MONTHLY_KEY, "s.*")
    t = _target_by_key(touched_target(target, source if files is None else files), MONTHLY_KEY)
    j = kept.join(t, MONTHLY_KEY, "left")
    hit = F.col("target_uuid").isNotNull()
    return j.select(
        *UPSERT_COLUMNS, "file_uuid", *carry,
        F.when(hit, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.when(hit, F.col("target_uuid")).otherwise(_insert_uuid(MONTHLY_KEY)).alias("uuid"),
    )


def upsert_first(source: DataFrame, target: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Keep the first source row per natural key; an existing target row
    stays as it is (action 'kept')."""
    keyed = source.groupBy(*MONTHLY_KEY).agg(
        F.min_by(F.struct(*[c for c in UPSERT_COLUMNS if c not in MONTHLY_KEY]), _order(["block", "row_pos"])).alias("s"))
    kept = keyed.select(*MONTHLY_KEY, "s.*")
    t = _target_by_key(touched_target(target, source if files is None else files), MONTHLY_KEY)
    j = kept.join(t, MONTHLY_KEY, "left")
    hit = F.col("target_uuid").isNotNull()
    values = ["volume", "charge_excluding_tax", "contract_uuid", "service_uuid", "commitment_uuid",
              "tap_uuid", "service_rate_uuid"]
    return j.select(
        "sha_256_hash", *[c for c in MONTHLY_KEY if c != "file_uuid"],
        *[F.when(hit, F.col(f"target_{c}")).otherwise(F.col(c)).alias(c) for c in values],
        "file_uuid",
        F.when(hit, F.lit("kept")).otherwise(F.lit("insert")).alias("action"),
        F.when(hit, F.col("target_uuid")).otherwise(_insert_uuid(MONTHLY_KEY)).alias("uuid"),
    ).select(*UPSERT_COLUMNS, "file_uuid", "action", "uuid")


def upsert_sum(source: DataFrame, target: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Lossless upsert: term identifiers join the key (nulls equal) and
    volumes and charges sharing a key are added; the other values come from
    the last row by (block, row_pos)."""
    key = MONTHLY_KEY + TERM_KEY
    keyed = source.groupBy(*key).agg(
        F.sum("volume").alias("volume"),
        F.sum(F.coalesce(F.col("charge_excluding_tax"), F.lit(0.0))).alias("charge_excluding_tax"),
        F.max_by(F.struct("sha_256_hash", "service_rate_uuid", "contract_uuid"),
                 _order(["block", "row_pos"])).alias("s"),
    ).select(*key, "volume", "charge_excluding_tax", "s.*")
    t = touched_target(target, source if files is None else files).groupBy(*[F.col(k) for k in key]).agg(F.min("uuid").alias("target_uuid"))
    j = _null_safe_join(keyed, t, key)
    hit = F.col("target_uuid").isNotNull()
    return j.select(
        *UPSERT_COLUMNS, "file_uuid",
        F.when(hit, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.when(hit, F.col("target_uuid")).otherwise(_insert_uuid(key)).alias("uuid"),
    )


def merged_monthly(target: DataFrame, upserted: DataFrame, key: list[str] = MONTHLY_KEY) -> DataFrame:
    """The monthly rows after an upsert: each written row stands in place of
    all target rows with its key, every other target row stays as it is."""
    new = upserted.where(F.col("action") != "kept").select(*MONTHLY_COLUMNS)
    keys = new.select(*[F.col(k).alias(f"_new_{k}") for k in key])
    same = functools.reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_new_{k}")) for k in key])
    return target.select(*MONTHLY_COLUMNS).join(keys, same, "left_anti").unionByName(new)


# ---------------------------------------------------------------- conformance

LEDGER_IDS = ["uuid"]
MONTHLY_IDS = ["uuid", "file_uuid", "service_uuid", "commitment_uuid", "tap_uuid", "service_rate_uuid", "contract_uuid"]
DAILY_IDS = ["uuid", "file_uuid", "service_uuid", "commitment_uuid", "tap_uuid"]
LINK_IDS = ["uuid", "daily_uuid", "monthly_uuid"]

REQUIRED = {
    "file_ledger": ["uuid", "sha_256_hash", "uploaded_at"],
    "monthly_facts": ["uuid", "file_uuid", "date", "volume", "service_type", "hpmn", "vpmn"],
    "daily_facts": ["uuid", "file_uuid", "service_uuid", "commitment_uuid", "tap_uuid", "date", "volume"],
    "subscriber_links": ["uuid", "imsi"],
}
IDS = {"file_ledger": LEDGER_IDS, "monthly_facts": MONTHLY_IDS, "daily_facts": DAILY_IDS,
       "subscriber_links": LINK_IDS}


def _violations(table: str, extra: list[Column]) -> Column:
    checks = [F.when(F.col(c).isNotNull() & ~is_uuid(F.col(c)), F.lit(f"bad_uuid:{c}")) for c in IDS[table]]
    checks += [F.when(F.col(c).isNull(), F.lit(f"missing:{c}")) for c in REQUIRED[table]]
    checks += extra
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def record_conform(ledger: DataFrame, monthly: DataFrame, daily: DataFrame, links: DataFrame) -> DataFrame:
    """Rows breaking their record type, one row per (table, uuid) with the
    sorted distinct violations of every row sharing that uuid."""
    bad_hash = [F.when(F.col("sha_256_hash").isNotNull() & ~F.col("sha_256_hash").rlike("^[0-9a-f]{64}$"),
                       F.lit("bad_hash"))]
    month_start = F.date_trunc("month", F.col("date")) == F.col("date")
    not_month = [F.when(F.col("date").isNotNull() & ~month_start, F.lit("not_month_start"))]
    parts = [
        ledger.select(F.lit("file_ledger").alias("table"), "uuid", _violations("file_ledger", bad_hash).alias("v")),
        monthly.select(F.lit("monthly_facts").alias("table"), "uuid", _violations("monthly_facts", not_month).alias("v")),
        daily.select(F.lit("daily_facts").alias("table"), "uuid", _violations("daily_facts", []).alias("v")),
        links.select(F.lit("subscriber_links").alias("table"), "uuid", _violations("subscriber_links", []).alias("v")),
    ]
    allv = parts[0]
    for p in parts[1:]:
        allv = allv.unionByName(p)
    return (
        allv.where(F.size("v") > 0)
        .select("table", "uuid", F.explode("v").alias("x"))
        .groupBy("table", "uuid")
        .agg(F.array_sort(F.collect_set("x")).alias("violations"))
    )


def referential_check(ledger: DataFrame, monthly: DataFrame, daily: DataFrame, links: DataFrame) -> DataFrame:
    """Repeated primary keys and children whose parent row is missing."""
    def dups(df: DataFrame, table: str) -> DataFrame:
        return (df.groupBy("uuid").agg(F.count("*").alias("rows")).where("rows > 1")
                .select(F.lit(table).alias("table"), "uuid", F.lit("duplicate_key").alias("problem"), "rows"))

    def orphans(df: DataFrame, table: str, ref: str, parent: DataFrame) -> DataFrame:
        p = parent.select(F.col("uuid").alias(ref)).distinct()
        return (df.where(F.col(ref).isNotNull()).join(p, ref, "left_anti")
                .groupBy("uuid").agg(F.count("*").alias("rows"))
                .select(F.lit(table).alias("table"), "uuid", F.lit(f"missing_parent:{ref}").alias("problem"), "rows"))

    out = [
        dups(ledger, "file_ledger"), dups(monthly, "monthly_facts"),
        dups(daily, "daily_facts"), dups(links, "subscriber_links"),
        orphans(monthly, "monthly_facts", "file_uuid", ledger),
        orphans(daily, "daily_facts", "file_uuid", ledger),
        orphans(links, "subscriber_links", "monthly_uuid", monthly),
        orphans(links, "subscriber_links", "daily_uuid", daily),
    ]
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def file_retract_plan(retracted: DataFrame, ledger: DataFrame, monthly: DataFrame, daily: DataFrame,
                      links: DataFrame, delete_links: bool = False) -> dict[str, DataFrame]:
    """Tables after removing the ledger uuids in ``retracted(uuid)`` and every
    monthly and daily row of those files. Links to removed rows are nulled,
    or deleted when ``delete_links``. Returns the four new tables and the
    ``affected`` report ``(table, uuid, action)``."""
    r = retracted.select(F.col("uuid").alias("file_uuid")).distinct()
    gone_m = monthly.join(r, "file_uuid", "left_semi")
    gone_d = daily.join(r, "file_uuid", "left_semi")
    m_ids = gone_m.select(F.col("uuid").alias("monthly_uuid"), F.lit(True).alias("_m")).distinct()
    d_ids = gone_d.select(F.col("uuid").alias("daily_uuid"), F.lit(True).alias("_d")).distinct()
    l = links.join(m_ids, "monthly_uuid", "left").join(d_ids, "daily_uuid", "left")
    touched = F.col("_m").isNotNull() | F.col("_d").isNotNull()
    if delete_links:
        new_links = l.where(~touched)
        link_action = F.lit("deleted")
    else:
        new_links = l.select(
            "uuid",
            F.when(F.col("_d").isNull(), F.col("daily_uuid")).alias("daily_uuid"),
            F.when(F.col("_m").isNull(), F.col("monthly_uuid")).alias("monthly_uuid"),
            "imsi", "_m", "_d")
        link_action = F.lit("nulled")
    affected = (
        ledger.join(r.withColumnRenamed("file_uuid", "uuid"), "uuid", "left_semi")
        .select(F.lit("file_ledger").alias("table"), "uuid", F.lit("deleted").alias("action"))
        .unionByName(gone_m.select(F.lit("monthly_facts").alias("table"), "uuid", F.lit("deleted").alias("action")))
        .unionByName(gone_d.select(F.lit("daily_facts").alias("table"), "uuid", F.lit("deleted").alias("action")))
        .unionByName(l.where(touched).select(F.lit("subscriber_links").alias("table"), "uuid", link_action.alias("action")))
        .distinct()
    )
    return {
        "file_ledger": ledger.join(r.withColumnRenamed("file_uuid", "uuid"), "uuid", "left_anti"),
        "monthly_facts": monthly.join(r, "file_uuid", "left_anti"),
        "daily_facts": daily.join(r, "file_uuid", "left_anti"),
        "subscriber_links": new_links.select("uuid", "daily_uuid", "monthly_uuid", "imsi"),
        "affected": affected,
    }


# The same results stated in SQL (DuckDB, tables registered as views under their names) for
# the table-maintenance reports; the tests compare the jobs with it.

REFERENTIAL_CHECK_SQL = """
SELECT 'file_ledger' AS "table", uuid, 'duplicate_key' AS problem, count(*) AS "rows"
FROM file_ledger GROUP BY uuid HAVING count(*) > 1
UNION ALL SELECT 'monthly_facts', uuid, 'duplicate_key', count(*) FROM monthly_facts GROUP BY uuid HAVING count(*) > 1
UNION ALL SELECT 'daily_facts', uuid, 'duplicate_key', count(*) FROM daily_facts GROUP BY uuid HAVING count(*) > 1
UNION ALL SELECT 'subscriber_links', uuid, 'duplicate_key', count(*) FROM subscriber_links GROUP BY uuid HAVING count(*) > 1
UNION ALL SELECT 'monthly_facts', uuid, 'missing_parent:file_uuid', count(*) FROM monthly_facts
    WHERE file_uuid NOT IN (SELECT uuid FROM file_ledger) GROUP BY uuid
UNION ALL SELECT 'daily_facts', uuid, 'missing_parent:file_uuid', count(*) FROM daily_facts
    WHERE file_uuid NOT IN (SELECT uuid FROM file_ledger) GROUP BY uuid
UNION ALL SELECT 'subscriber_links', uuid, 'missing_parent:monthly_uuid', count(*) FROM subscriber_links
    WHERE monthly_uuid IS NOT NULL AND monthly_uuid NOT IN (SELECT uuid FROM monthly_facts) GROUP BY uuid
UNION ALL SELECT 'subscriber_links', uuid, 'missing_parent:daily_uuid', count(*) FROM subscriber_links
    WHERE daily_uuid IS NOT NULL AND daily_uuid NOT IN (SELECT uuid FROM daily_facts) GROUP BY uuid
"""

FILE_RETRACT_SQL = """
WITH r AS (SELECT uuid FROM file_ledger WHERE org_name IS NULL),
gm AS (SELECT uuid FROM monthly_facts WHERE file_uuid IN (SELECT uuid FROM r)),
gd AS (SELECT uuid FROM daily_facts WHERE file_uuid IN (SELECT uuid FROM r))
SELECT 'file_ledger' AS "table", uuid, 'deleted' AS action FROM file_ledger WHERE uuid IN (SELECT uuid FROM r)
UNION SELECT 'monthly_facts', uuid, 'deleted' FROM gm
UNION SELECT 'daily_facts', uuid, 'deleted' FROM gd
UNION SELECT 'subscriber_links', uuid, 'nulled' FROM subscriber_links
    WHERE monthly_uuid IN (SELECT uuid FROM gm) OR daily_uuid IN (SELECT uuid FROM gd)
"""

_UUID_RE = "'[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}'"


def _conform_sql(table: str, extra: list[str]) -> str:
    checks = [f"CASE WHEN {c} IS NOT NULL AND NOT regexp_full_match({c}, {_UUID_RE}) THEN 'bad_uuid:{c}' END"
              for c in IDS[table]]
    checks += [f"CASE WHEN {c} IS NULL THEN 'missing:{c}' END" for c in REQUIRED[table]]
    checks += extra
    return (f"SELECT '{table}' AS \"table\", uuid, list_filter([{', '.join(checks)}], lambda x: x IS NOT NULL) AS v "
            f"FROM {table}")


RECORD_CONFORM_SQL = f"""
WITH v AS (
    {_conform_sql("file_ledger", ["CASE WHEN sha_256_hash IS NOT NULL AND NOT regexp_full_match(sha_256_hash, '[0-9a-f]{64}') THEN 'bad_hash' END"])}
    UNION ALL {_conform_sql("monthly_facts", ["CASE WHEN date IS NOT NULL AND date <> date_trunc('month', date) THEN 'not_month_start' END"])}
    UNION ALL {_conform_sql("daily_facts", [])}
    UNION ALL {_conform_sql("subscriber_links", [])}
)
SELECT "table", uuid, list_sort(list_distinct(flatten(list(v)))) AS violations
FROM v WHERE len(v) > 0 GROUP BY "table", uuid
"""
