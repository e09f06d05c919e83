"""What usage costs: contracts priced at their tiers, what networks owe each
other, commitments followed through their period, and the next contract's price.

Volumes are summed per contract term before they meet the terms, so a contract
with a large share of the rows is summed up in the tasks that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roamsettle.operators.attainment import (STORED_UNIT, UNIT_FAMILY, UNIT_SIZE, commitment_amounts,
                                             financial_commitment_attainment, lookup_table)
from roamsettle.operators.deals import matching_inbound
from roamsettle.operators.volumes import distinct_facts


def _converted(amount: Column, unit: Column, to: Column) -> Column:
    """An amount in another unit of its family; null between families."""
    family, size = lookup_table(UNIT_FAMILY), lookup_table(UNIT_SIZE)
    return F.when(F.element_at(family, unit) == F.element_at(family, to),
                  amount * F.element_at(size, unit) / F.element_at(size, to))


def tier_price(volume: Column, service: Column, tiers: Column, back_to_first: Column) -> Column:
    """Price of a volume in the service's stored unit.

    Tiers take, in their order, what lies below their threshold and is not taken
    yet; one without a threshold and the last one take the rest. With
    ``back_to_first`` the last tier that took any takes all. Null if a unit
    cannot be converted or a rate is per zero units; 0 without a positive volume.
    """
    stored = F.element_at(lookup_table(STORED_UNIT), service)
    plain = F.transform(tiers, lambda t, i: F.struct(
        F.when(t["threshold"].isNull() | (i == F.size(tiers) - 1), F.lit(float("inf")))
        .otherwise(_converted(t["threshold"].cast("double"), t["threshold_type"], stored)).alias("upto"),
        (_converted(F.lit(1.0), stored, t["rate_type"]) * t["rate"] / F.nullif(t["rate_unit"], F.lit(0.0))).alias("each")))

    def take(so_far: Column, t: Column) -> Column:
        """``so_far``: volume taken, its price, and the price if the last tier took all."""
        mine = F.when(t["upto"].isNotNull(), F.greatest(F.least(volume, t["upto"]) - so_far["taken"], F.lit(0.0)))
        return F.struct(
            (so_far["taken"] + mine).alias("taken"),
            (so_far["spread"] + F.when(mine == 0, F.lit(0.0)).otherwise(mine * t["each"])).alias("spread"),
            F.when(mine == 0, so_far["whole"]).otherwise(volume * t["each"]).alias("whole"))

    none = F.struct(F.lit(0.0).alias("taken"), F.lit(0.0).alias("spread"), F.lit(0.0).alias("whole"))
    price = F.aggregate(plain, none, take, lambda end: F.when(end["taken"].isNotNull(), F.when(
        back_to_first, end["whole"]).otherwise(end["spread"])))
    return F.when(volume <= 0, F.lit(0.0)).otherwise(price)


def rates_due(valid: DataFrame, volumes: DataFrame) -> DataFrame:
    """``due`` per contract with an inbound direction, from the total volume of
    each of its rates: ``volumes(contract_uuid, service_uuid, volume)``."""
    rates = matching_inbound(valid).select("contract_uuid", F.inline(F.transform("match_inbound.iot_rates", lambda r: F.struct(
        r["uuid"].alias("service_uuid"), r["service"].alias("service"), r["tiers"].alias("tiers"),
        r["back_to_first"].alias("back_to_first")))))
    priced = rates.join(volumes, ["contract_uuid", "service_uuid"]).select("contract_uuid", tier_price(
        F.col("volume"), F.col("service"), F.col("tiers"), F.coalesce("back_to_first", F.lit(False))).alias("price"))
    return priced.groupBy("contract_uuid").agg(
        F.when(F.count("price") == F.count("*"), F.sum("price")).alias("due"), F.lit(True).alias("priced"))


def _due() -> Column:
    return F.when(F.col("priced"), F.col("due")).otherwise(F.lit(0.0))


def contract_settlement(valid: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per contract: reported charges of rated usage, its price at the
    negotiated tiers, charges of other usage, and what unmet financial
    commitments fall short."""
    contracts = matching_inbound(valid).where(F.col("match_inbound").isNotNull())
    sums = (distinct_facts(monthly).where(F.col("contract_uuid").isNotNull()).groupBy("contract_uuid", "service_uuid")
            .agg(F.sum("volume").alias("volume"), F.sum("charge_excluding_tax").alias("charge")))
    known = contracts.select("contract_uuid", F.transform("match_inbound.iot_rates", lambda r: r["uuid"]).alias("rates"))
    rated = F.coalesce(F.array_contains("rates", F.col("service_uuid")), F.lit(False))
    charges = sums.join(known, "contract_uuid").groupBy("contract_uuid").agg(
        F.sum(F.when(rated, F.col("charge"))).alias("charged"), F.sum(F.when(~rated, F.col("charge"))).alias("uncontracted_charge"))
    missing = financial_commitment_attainment(valid, monthly).where(~F.col("commitment_met")).groupBy("contract_uuid").agg(
        F.sum(F.col("amount") - F.col("amount_achieved")).alias("shortfall"))
    joined = (contracts.select("contract_uuid", F.col("match_inbound.currency_code").alias("currency_code"))
              .join(charges, "contract_uuid", "left").join(rates_due(valid, sums), "contract_uuid", "left")
              .join(missing, "contract_uuid", "left"))
    zero = F.lit(0.0)
    return joined.select("contract_uuid", "currency_code", F.coalesce("charged", zero).alias("charged"), _due().alias("due"),
                         F.coalesce("uncontracted_charge", zero).alias("uncontracted_charge"),
                         F.coalesce("shortfall", zero).alias("shortfall"))


def net_settlement(monthly: DataFrame, parsed: DataFrame) -> DataFrame:
    """What the two networks of a pair owe each other per month and currency.
    The home network owes the charges; ``network_a`` has the smaller code."""
    currency = parsed.where("parsed").select("contract_uuid", F.coalesce(
        "inbound.currency_code", "partner_to_client.currency_code").alias("currency"))
    rows = distinct_facts(monthly).where("hpmn <> '' AND vpmn <> '' AND hpmn <> vpmn")
    # Summed before the join: one row per pair, month and contract meets the contracts.
    sums = rows.groupBy("hpmn", "vpmn", "date", "contract_uuid").agg(F.sum("charge_excluding_tax").alias("charge"))
    first = F.least("hpmn", "vpmn")

    def owed(network: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("hpmn") == network, F.col("charge"))), F.lit(0.0))

    return (
        sums.join(currency, "contract_uuid", "left")
        .withColumns({"network_a": first, "network_b": F.greatest("hpmn", "vpmn")})
        .groupBy("network_a", "network_b", F.col("date").alias("month"), F.coalesce("currency", F.lit("")).alias("currency_code"))
        .agg(owed(F.col("network_a")).alias("a_owes"), owed(F.col("network_b")).alias("b_owes"))
        .withColumn("net", F.round(F.col("a_owes") - F.col("b_owes"), 6))
    )


def commitment_progress(valid: DataFrame, monthly: DataFrame) -> DataFrame:
    """Every inbound commitment with what it has achieved by the end of each
    month of its contract's period. Usage from before the period counts from its
    first month on."""
    month = F.to_timestamp(F.trunc("date", "month"))
    amounts = commitment_amounts(valid, monthly.withColumn("date", month), by=["date"])
    first, last = (F.to_timestamp(F.trunc(c, "month")) for c in ("start_period", "end_period"))
    calendar = valid.where(first <= last).select("contract_uuid", first.alias("first"), F.explode(
        F.sequence(first, last, F.expr("interval 1 month"))).alias("month"))
    terms = amounts.select("contract_uuid", "commitment_uuid", "commitment_type", "target", "factor").distinct()
    made = (amounts.where(F.col("date").isNotNull())
            .join(calendar.select("contract_uuid", "first").distinct(), "contract_uuid")
            .groupBy("contract_uuid", "commitment_uuid", F.greatest("date", "first").alias("month"))
            .agg(F.sum("achieved").alias("added")))
    so_far = Window.partitionBy("contract_uuid", "commitment_uuid").orderBy("month")
    achieved = F.coalesce(F.sum("added").over(so_far), F.lit(0)).cast("double") * F.col("factor")
    return (terms.join(calendar, "contract_uuid").join(made, ["contract_uuid", "commitment_uuid", "month"], "left")
            .select("contract_uuid", "commitment_uuid", "month", "commitment_type", "target", achieved.alias("achieved"))
            .withColumn("met", F.col("achieved") >= F.col("target")))


def next_contracts(valid: DataFrame) -> DataFrame:
    """Each valid contract with the pair's next one to start, if there is any."""
    start = F.unix_micros("start_period")
    later = Window.partitionBy("hpmn", "vpmn").orderBy(start).rangeBetween(1, Window.unboundedFollowing)
    return valid.select("contract_uuid", F.min(F.struct(start, "contract_uuid")).over(later)["contract_uuid"].alias(
        "next_contract_uuid")).where(F.col("next_contract_uuid").isNotNull())


def priced_usage(matched: DataFrame, valid: DataFrame) -> DataFrame:
    """Per contract of the matched usage: its price at the contract's tiers,
    the charges that no rate covers, and the contract's currency."""
    sums = matched.groupBy("contract_uuid", "service_uuid").agg(
        F.sum("volume_charged").alias("volume"), F.sum("charge_excluding_tax").alias("charge"))
    unrated = sums.groupBy("contract_uuid").agg(F.coalesce(
        F.sum(F.when(F.col("service_uuid").isNull(), F.col("charge"))), F.lit(0.0)).alias("unrated_charge"))
    currency = matching_inbound(valid).select("contract_uuid", F.col("match_inbound.currency_code").alias("currency_code"))
    return (unrated.join(rates_due(valid, sums), "contract_uuid", "left").join(currency, "contract_uuid", "left")
            .select("contract_uuid", "currency_code", _due().alias("due"), "unrated_charge"))
