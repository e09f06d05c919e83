"""Volume reports over the stored monthly facts.

All sums read distinct monthly rows (an exact repeat counts once) and run as
hash aggregates with map-side partial aggregation, so a contract or network
holding a large share of the rows is pre-summed in every task before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roamsettle.functions.columns import strip_ws


def distinct_facts(monthly: DataFrame) -> DataFrame:
    return monthly.distinct()


def _contracted(monthly: DataFrame) -> DataFrame:
    return distinct_facts(monthly).where(F.col("contract_uuid").isNotNull())


def volume_by(monthly: DataFrame, ref: str) -> DataFrame:
    """Sum of volume and row count per (contract_uuid, ref) with ref set."""
    return (
        _contracted(monthly).where(F.col(ref).isNotNull())
        .groupBy("contract_uuid", ref)
        .agg(F.sum("volume").alias("volume"), F.count("*").alias("rows"))
    )


def volume_uncontracted(monthly: DataFrame) -> DataFrame:
    """Volume per (contract, service type) of rows matching no negotiated rate."""
    return (
        _contracted(monthly).where(F.col("service_uuid").isNull())
        .groupBy("contract_uuid", "service_type")
        .agg(F.sum("volume").alias("volume"), F.count("*").alias("rows"))
    )


def contract_volume_report(monthly: DataFrame) -> DataFrame:
    """The four per-contract sums in one pass: each row contributes to the
    rate, commitment and TAP groups it names, and to the uncontracted group
    of its service type when it has no rate."""
    def item(kind: str, ref):
        return F.struct(F.lit(kind).alias("kind"), ref.alias("ref"))

    refs = F.array(
        F.when(F.col("service_uuid").isNotNull(), item("rate", F.col("service_uuid"))),
        F.when(F.col("commitment_uuid").isNotNull(), item("commitment", F.col("commitment_uuid"))),
        F.when(F.col("tap_uuid").isNotNull(), item("tap_rate", F.col("tap_uuid"))),
        F.when(F.col("service_uuid").isNull(), item("uncontracted", F.col("service_type"))),
    )
    return (
        _contracted(monthly)
        .select("contract_uuid", "volume", F.inline(F.filter(refs, lambda x: x.isNotNull())))
        .groupBy("contract_uuid", "kind", "ref")
        .agg(F.sum("volume").alias("volume"), F.count("*").alias("rows"))
    )


def pair_service_monthly_totals(monthly: DataFrame) -> DataFrame:
    """Volume, charge, rows and distinct contracts per pair, month and service."""
    return (
        distinct_facts(monthly)
        .groupBy("hpmn", "vpmn", "date", "service_type")
        .agg(
            F.sum("volume").alias("volume"),
            F.sum("charge_excluding_tax").alias("charge_excluding_tax"),
            F.count("*").alias("rows"),
            F.countDistinct("contract_uuid").alias("contracts"),
        )
    )


def contract_records(monthly: DataFrame, contracts: DataFrame) -> DataFrame:
    """Stored monthly rows of the contracts in ``contracts(contract_uuid)``."""
    return monthly.join(contracts.select("contract_uuid").distinct(), "contract_uuid", "left_semi").select(
        *monthly.columns)


def _subscriber_pairs(monthly: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct (hpmn, vpmn, date, imsi) from links to stored monthly rows.
    Distinct pairs are formed with partial aggregation first, so a subscriber
    or network with a large share of the links is reduced in every task."""
    groups = monthly.select(F.col("uuid").alias("monthly_uuid"), "hpmn", "vpmn", "date").distinct()
    return (
        links.where(F.col("monthly_uuid").isNotNull())
        .select("monthly_uuid", strip_ws("imsi").alias("imsi"))
        .join(groups, "monthly_uuid")
        .select("hpmn", "vpmn", "date", "imsi")
    )


def distinct_subscribers(monthly: DataFrame, links: DataFrame) -> DataFrame:
    return (
        _subscriber_pairs(monthly, links).distinct()
        .groupBy("hpmn", "vpmn", "date").agg(F.count("*").alias("subscribers"))
    )


def distinct_subscribers_approx(monthly: DataFrame, links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate per group: fixed memory per group, about ``rsd``
    relative standard error (1% keeps estimates well inside 5%)."""
    return (
        _subscriber_pairs(monthly, links)
        .groupBy("hpmn", "vpmn", "date")
        .agg(F.approx_count_distinct("imsi", rsd).alias("subscribers"))
    )


# The same results stated in SQL (DuckDB, tables registered as views under their names):
# what the volume reports return; the tests compare the jobs with it.

_DISTINCT_CONTRACTED = "(SELECT DISTINCT * FROM monthly_facts) WHERE contract_uuid IS NOT NULL"


def _by_ref_sql(ref: str) -> str:
    return (f'SELECT contract_uuid, {ref}, sum(volume) AS volume, count(*) AS "rows" '
            f"FROM {_DISTINCT_CONTRACTED} AND {ref} IS NOT NULL GROUP BY contract_uuid, {ref}")


VOLUME_BY_RATE_SQL = _by_ref_sql("service_uuid")
VOLUME_BY_COMMITMENT_SQL = _by_ref_sql("commitment_uuid")
VOLUME_BY_TAP_RATE_SQL = _by_ref_sql("tap_uuid")

VOLUME_UNCONTRACTED_SQL = f"""
SELECT contract_uuid, service_type, sum(volume) AS volume, count(*) AS "rows"
FROM {_DISTINCT_CONTRACTED} AND service_uuid IS NULL GROUP BY contract_uuid, service_type
"""

CONTRACT_VOLUME_REPORT_SQL = f"""
SELECT contract_uuid, 'rate' AS kind, service_uuid AS ref, sum(volume) AS volume, count(*) AS "rows"
FROM {_DISTINCT_CONTRACTED} AND service_uuid IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT contract_uuid, 'commitment', commitment_uuid, sum(volume), count(*)
FROM {_DISTINCT_CONTRACTED} AND commitment_uuid IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT contract_uuid, 'tap_rate', tap_uuid, sum(volume), count(*)
FROM {_DISTINCT_CONTRACTED} AND tap_uuid IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT contract_uuid, 'uncontracted', service_type, sum(volume), count(*)
FROM {_DISTINCT_CONTRACTED} AND service_uuid IS NULL GROUP BY 1, 2, 3
"""

PAIR_SERVICE_MONTHLY_TOTALS_SQL = """
SELECT hpmn, vpmn, date, service_type, sum(volume) AS volume,
       sum(charge_excluding_tax) AS charge_excluding_tax, count(*) AS "rows",
       count(DISTINCT contract_uuid) AS contracts
FROM (SELECT DISTINCT * FROM monthly_facts) GROUP BY hpmn, vpmn, date, service_type
"""

CONTRACT_RECORDS_SQL = """
SELECT uuid, file_uuid, service_uuid, commitment_uuid, tap_uuid, service_rate_uuid, date, volume,
       charge_excluding_tax, service_type, hpmn, vpmn, contract_uuid
FROM monthly_facts WHERE contract_uuid IN (SELECT contract_uuid FROM deals)
"""

DISTINCT_SUBSCRIBERS_SQL = """
SELECT m.hpmn, m.vpmn, m.date, count(DISTINCT trim(l.imsi)) AS subscribers
FROM subscriber_links l
JOIN (SELECT DISTINCT uuid, hpmn, vpmn, date FROM monthly_facts) m ON l.monthly_uuid = m.uuid
GROUP BY m.hpmn, m.vpmn, m.date
"""
