"""Finding the governing contract and the contract terms of each usage row.

Contract lookup is an interval join: each (file, operator pair) with its
reference month against the valid deals of that pair whose period contains
the month; the latest start wins.

Term matching follows a first-match rule in list order. Rather than test
every usage row against every term, the distinct lookup keys of the usage
``(contract, home, visitor, service, destination)`` are resolved once: terms
are exploded by serving party only, joined to the keys, filtered on the
served party and destination, and reduced to the lowest list position with
``min_by``. The resolved table has one row per key, so joining it back to the
usage neither multiplies nor drops rows. It is written once, as every use of
the matched usage starts from it, and travels to the usage as long as it is
below Spark's broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamsettle.operators.usage import DESTINATION_SERVICES, MATCHED_SERVICES
from roamsettle.sources.tables import written

KEY = ["contract_uuid", "home_pmn_code", "visitor_pmn_code", "match_service", "match_destination"]
ANY_DESTINATION = "*"
ID_COLUMNS = ["service_uuid", "commitment_uuid", "service_rate_uuid", "tap_uuid"]


def has_codes() -> Column:
    return (F.coalesce(F.col("home_pmn_code"), F.lit("")) != "") & (
        F.coalesce(F.col("visitor_pmn_code"), F.lit("")) != "")


def pair_reference_month(usage: DataFrame) -> DataFrame:
    """Latest valid month per (file, home, visitor) with the row count."""
    return (
        usage.where(has_codes() & F.col("month_valid"))
        .groupBy("sha_256_hash", "home_pmn_code", "visitor_pmn_code")
        .agg(F.max("month").alias("ref_month"), F.count("*").alias("rows"))
    )


def contract_lookup(pairs: DataFrame, valid_deals: DataFrame) -> DataFrame:
    """The governing contract per (file, pair): valid deals of the pair whose
    period (ends included) contains the reference month; latest start wins,
    then the smallest contract uuid. Null when none qualifies."""
    deals = valid_deals.select(
        F.col("contract_uuid"), F.col("hpmn"), F.col("vpmn"),
        F.col("start_period"), F.col("end_period"))
    cond = (
        (pairs["home_pmn_code"] == deals["hpmn"]) & (pairs["visitor_pmn_code"] == deals["vpmn"])
        & (pairs["ref_month"] >= deals["start_period"]) & (pairs["ref_month"] <= deals["end_period"])
    )
    order = F.when(F.col("contract_uuid").isNotNull(),
                   F.struct((-F.unix_micros("start_period")).alias("s"), F.col("contract_uuid").alias("c")))
    return (
        pairs.join(deals, cond, "left")
        .groupBy("sha_256_hash", "home_pmn_code", "visitor_pmn_code", "ref_month", "rows")
        .agg(F.min_by("contract_uuid", order).alias("contract_uuid"))
    )


def contract_lookup_misses(lookup: DataFrame, deals: DataFrame, deal_status: DataFrame) -> DataFrame:
    """Pairs without a contract and why: no deal at all for the pair, no
    valid deal, or no valid deal covering the reference month."""
    status = (
        deals.select("contract_uuid", "hpmn", "vpmn").distinct()
        .join(deal_status.select("contract_uuid", "valid"), "contract_uuid", "left")
        .groupBy(F.col("hpmn").alias("home_pmn_code"), F.col("vpmn").alias("visitor_pmn_code"))
        .agg(F.max(F.coalesce(F.col("valid"), F.lit(False)).cast("int")).alias("any_valid"))
    )
    misses = lookup.where(F.col("contract_uuid").isNull()).join(
        status, ["home_pmn_code", "visitor_pmn_code"], "left")
    reason = (
        F.when(F.col("any_valid").isNull(), F.lit("no_deal"))
        .when(F.col("any_valid") == 0, F.lit("no_valid_deal"))
        .otherwise(F.lit("no_period"))
    )
    return misses.select("sha_256_hash", "home_pmn_code", "visitor_pmn_code", "ref_month",
                         reason.alias("reason"), "rows")


def eligible_usage(usage: DataFrame, lookup: DataFrame) -> DataFrame:
    """Usage rows that can be matched: codes present, month valid, a
    contract for the file and pair, and for destination-based services a
    valid destination. Adds ``contract_uuid``."""
    found = lookup.where(F.col("contract_uuid").isNotNull()).select(
        "sha_256_hash", "home_pmn_code", "visitor_pmn_code", "contract_uuid")
    needs_destination = F.coalesce(F.col("service_type").isin(DESTINATION_SERVICES), F.lit(False))
    dest_ok = ~needs_destination | F.col("destination_valid")
    return (
        usage.where(has_codes() & F.col("month_valid"))
        .join(found, ["sha_256_hash", "home_pmn_code", "visitor_pmn_code"])
        .where(F.coalesce(dest_ok, F.lit(False)))
    )


def _primary_key(u: DataFrame) -> DataFrame:
    st = F.col("service_type")
    return u.withColumn("match_service", st).withColumn(
        "match_destination",
        F.when(st.isin(DESTINATION_SERVICES), F.col("destination")).otherwise(F.lit(ANY_DESTINATION)))


def _fallback_key(u: DataFrame) -> DataFrame:
    return u.withColumn("match_service", F.lit("data")).withColumn(
        "match_destination", F.lit(ANY_DESTINATION))


def resolve_terms(keys: DataFrame, terms: DataFrame) -> DataFrame:
    """First matching negotiated rate, commitment (with its first service rate
    of the service) and TAP rate for each distinct lookup key."""
    by_home = terms.select(
        "contract_uuid", "kind", "term_pos", "sr_pos", "term_uuid", "service_rate_uuid",
        F.col("service").alias("match_service"), "destination", "served_party",
        F.explode(F.array_distinct("serving_party")).alias("home_pmn_code"))
    cand = keys.join(by_home, ["contract_uuid", "home_pmn_code", "match_service"]).where(
        F.array_contains("served_party", F.col("visitor_pmn_code"))
        & ((F.col("match_destination") == ANY_DESTINATION)
           | (F.col("destination") == F.col("match_destination"))
           | (F.col("destination") == "all")))
    pos = F.struct("term_pos", "sr_pos")

    def first(kind: str, value: str) -> Column:
        return F.min_by(F.col(value), F.when(F.col("kind") == kind, pos))

    best = cand.groupBy(*KEY).agg(
        first("iot_rate", "term_uuid").alias("service_uuid"),
        first("commitment", "term_uuid").alias("commitment_uuid"),
        first("commitment", "service_rate_uuid").alias("service_rate_uuid"),
        first("tap_rate", "term_uuid").alias("tap_uuid"),
    )
    return keys.join(best, KEY, "left")


def match_usage(eligible: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the four term identifiers to every eligible usage row.

    ``sms`` and ``voice_mo`` match with destination, ``data`` and ``voice_mt``
    without; ``volte`` matches with destination and fills each identifier
    still missing from the ``data`` terms, which ignore destination. Other
    service types get nulls. Adds ``primary_*`` columns holding the match
    before the fallback. The row count is unchanged.
    """
    u = _primary_key(eligible)
    matched_service = F.col("service_type").isin(MATCHED_SERVICES)
    primary_keys = u.where(matched_service).select(*KEY).distinct()
    fallback_keys = _fallback_key(u.where(F.col("service_type") == "volte")).select(*KEY).distinct()
    resolved = written(resolve_terms(primary_keys.unionByName(fallback_keys).distinct(), terms), "resolved-terms")

    prim = resolved.select(*KEY, *[F.col(c).alias(f"primary_{c}") for c in ID_COLUMNS])
    fb = resolved.select(
        "contract_uuid", "home_pmn_code", "visitor_pmn_code",
        F.col("match_service").alias("_fb_service"), F.col("match_destination").alias("_fb_dest"),
        *[F.col(c).alias(f"fallback_{c}") for c in ID_COLUMNS])
    out = u.join(prim, KEY, "left")
    out = out.withColumn("_fb_service", F.when(F.col("service_type") == "volte", F.lit("data"))) \
             .withColumn("_fb_dest", F.when(F.col("service_type") == "volte", F.lit(ANY_DESTINATION)))
    out = out.join(fb, ["contract_uuid", "home_pmn_code", "visitor_pmn_code", "_fb_service", "_fb_dest"], "left")
    volte = F.col("service_type") == "volte"
    for c in ID_COLUMNS:
        out = out.withColumn(c, F.when(volte, F.coalesce(F.col(f"primary_{c}"), F.col(f"fallback_{c}")))
                             .when(matched_service, F.col(f"primary_{c}")))
    return out.drop("_fb_service", "_fb_dest", *[f"fallback_{c}" for c in ID_COLUMNS])
