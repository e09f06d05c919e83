"""Contract attainment: effective rates, tiers reached, commitment attainment
and TAP charges, computed from stored monthly volumes.

Contract documents declare these figures as fields but never state how to
compute them, so the formulas are this library's:

- a tier's threshold is its inclusive upper bound; a null threshold is
  unbounded; tiers count from 0 and tier ``i`` covers volumes above tier
  ``i-1``'s threshold (0 for the first);
- ``back_to_first`` puts all achieved volume in the tier reached;
- volumes are summed as stored, without unit conversion, except where a
  commitment names its unit;
- TAP charges round each stored volume up to the charge unit.

Volumes are aggregated per (contract, term) with partial aggregation before
they meet the term tables, which hold one row per contract term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamsettle.operators.deals import DIRECTIONS, matching_inbound
from roamsettle.operators.volumes import distinct_facts

# Factor restating a rate per minute, per SMS or per MB, by its unit.
RATE_UNIT_FACTORS = {
    "seconds": 60.0, "minutes": 1.0, "sms": 1.0,
    "KB": 1024.0, "MB": 1.0, "GB": 1.0 / 1024, "TB": 1.0 / 1048576,
}

# Unit in which each service's volume is stored.
STORED_UNIT = {"voice_mo": "minutes", "voice_mt": "minutes", "sms": "sms", "data": "KB", "volte": "KB"}

# Size of each unit in its family's base unit (seconds, SMS, KB).
UNIT_SIZE = {"seconds": 1.0, "minutes": 60.0, "sms": 1.0, "KB": 1.0, "MB": 1024.0,
             "GB": 1024.0 ** 2, "TB": 1024.0 ** 3}
UNIT_FAMILY = {"seconds": "voice", "minutes": "voice", "sms": "sms", "KB": "data", "MB": "data",
               "GB": "data", "TB": "data"}


def lookup_table(d: dict) -> Column:
    """A constant table as a map column."""
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def effective_rate(valid: DataFrame) -> DataFrame:
    """Every tier of every negotiated rate of every direction restated per
    minute, SMS or MB: rate / rate_unit times the unit factor."""
    def per_dir(k: str) -> Column:
        def rate(r: Column, i: Column) -> Column:
            return F.transform(r["tiers"], lambda t, j: F.struct(
                F.lit(k).alias("direction"), i.cast("int").alias("term_pos"), j.cast("int").alias("tier_pos"),
                r["uuid"].alias("term_uuid"), t["rate_type"].alias("rate_type"),
                t["rate"].alias("rate"), t["rate_unit"].alias("rate_unit")))
        return F.coalesce(F.flatten(F.transform(F.col(k)["iot_rates"], rate)), F.array())

    rows = valid.select("contract_uuid", F.inline(F.concat(*[per_dir(k) for k in DIRECTIONS])))
    factor = F.element_at(lookup_table(RATE_UNIT_FACTORS), F.col("rate_type"))
    eff = F.when((F.col("rate_unit") != 0) & factor.isNotNull(), F.col("rate") / F.col("rate_unit") * factor)
    return rows.select("contract_uuid", "direction", "term_pos", "tier_pos", "term_uuid", "rate_type",
                       eff.alias("effective_rate"))


def _term_volumes(monthly: DataFrame, ref: str) -> DataFrame:
    return (
        distinct_facts(monthly).where(F.col("contract_uuid").isNotNull() & F.col(ref).isNotNull())
        .groupBy("contract_uuid", F.col(ref).alias("term_uuid"))
        .agg(F.sum("volume").alias("raw_volume"))
    )


def _inbound(valid: DataFrame, kind: str) -> DataFrame:
    d = F.col("match_inbound")
    return matching_inbound(valid).select(
        "contract_uuid", F.posexplode(F.coalesce(d[kind], F.array())).alias("term_pos", "t"))


def tier_figures(volume: Column, tiers: Column, back_to_first: Column) -> tuple[Column, Column]:
    """(tier_achieved, tier_achieved_volume) for an achieved volume."""
    n = F.size(tiers)
    reached = F.filter(F.transform(tiers, lambda t, i: F.when(
        t["threshold"].isNull() | (t["threshold"] >= volume), i)), lambda x: x.isNotNull())
    tier = F.when(volume <= 0, F.lit(-1)).otherwise(F.coalesce(F.get(reached, 0), n - 1)).cast("int")

    def inside(t: Column, i: Column) -> Column:
        lower = F.when(i == 0, F.lit(0.0)).otherwise(F.get(tiers, i - 1)["threshold"].cast("double"))
        upper = F.coalesce(F.least(volume, t["threshold"].cast("double")), volume)
        part = F.when((i > 0) & F.get(tiers, i - 1)["threshold"].isNull(), F.lit(0.0)).otherwise(upper - lower)
        return F.greatest(part, F.lit(0.0))

    spread = F.transform(tiers, inside)
    all_in_reached = F.transform(tiers, lambda t, i: F.when(i == tier, F.greatest(volume, F.lit(0.0))).otherwise(0.0))
    volumes = F.when(F.coalesce(back_to_first, F.lit(False)), all_in_reached).otherwise(spread)
    return tier, volumes.cast("array<double>")


def tier_attainment(valid: DataFrame, monthly: DataFrame) -> DataFrame:
    """Volume achieved, tier reached and volume per tier of every inbound
    negotiated rate."""
    terms = _inbound(valid, "iot_rates").select("contract_uuid", F.col("t.uuid").alias("term_uuid"),
                                                F.col("t.tiers").alias("tiers"),
                                                F.col("t.back_to_first").alias("back_to_first"))
    j = terms.join(_term_volumes(monthly, "service_uuid"), ["contract_uuid", "term_uuid"], "left")
    vol = F.coalesce(F.col("raw_volume"), F.lit(0.0))
    tier, volumes = tier_figures(vol, F.col("tiers"), F.col("back_to_first"))
    return j.select("contract_uuid", "term_uuid", vol.alias("volume_achieved"),
                    tier.alias("tier_achieved"), volumes.alias("tier_achieved_volume"))


def _financial_sums(valid: DataFrame, monthly: DataFrame, by: list[str]) -> DataFrame:
    """``achieved`` (volume times service rate, summed as decimals) per
    inbound financial commitment and the columns ``by`` of the facts."""
    commits = _inbound(valid, "commitments").where(F.col("t.commitment_type") == "financial")
    rates = commits.select("contract_uuid", "term_pos", F.col("t.uuid").alias("commitment_uuid"),
                           F.posexplode("t.service_rates").alias("sr_pos", "sr")).select(
        "contract_uuid", "commitment_uuid", F.col("sr.uuid").alias("service_rate_uuid"),
        F.col("sr.rate").alias("rate"), F.struct("term_pos", "sr_pos").alias("pos"))
    rates = rates.groupBy("contract_uuid", "commitment_uuid", "service_rate_uuid").agg(
        F.min_by("rate", "pos").alias("rate"))
    facts = (
        distinct_facts(monthly).where(F.col("contract_uuid").isNotNull() & F.col("commitment_uuid").isNotNull()
                                      & F.col("service_rate_uuid").isNotNull())
        .groupBy("contract_uuid", "commitment_uuid", "service_rate_uuid", *by)
        # The sum is narrowed back to 28 digits so that the product with the
        # rate keeps 9 decimals (Spark cuts a product wider than 38 digits to
        # 6 decimals).
        .agg(F.sum(F.col("volume").cast("decimal(24,8)")).cast("decimal(28,8)").alias("dvol"))
    )
    return (
        facts.join(rates, ["contract_uuid", "commitment_uuid", "service_rate_uuid"])
        .groupBy("contract_uuid", "commitment_uuid", *by)
        .agg(F.sum(F.col("dvol") * F.col("rate").cast("decimal(20,12)")).alias("achieved"))
    )


def financial_commitment_attainment(valid: DataFrame, monthly: DataFrame) -> DataFrame:
    """Amount achieved of every inbound financial commitment, and whether it
    meets the amount."""
    base = _inbound(valid, "commitments").where(F.col("t.commitment_type") == "financial").select(
        "contract_uuid", F.col("t.uuid").alias("commitment_uuid"), F.col("t.amount").alias("amount"))
    j = base.join(_financial_sums(valid, monthly, []), ["contract_uuid", "commitment_uuid"], "left")
    achieved = F.coalesce(F.col("achieved").cast("double"), F.lit(0.0))
    return j.select("contract_uuid", "commitment_uuid", "amount", achieved.alias("amount_achieved"),
                    (achieved >= F.col("amount")).alias("commitment_met"))


def _volume_factor(service: Column, volume_type: Column) -> Column:
    """Factor from a service's stored unit to a committed one; null if they
    measure different things."""
    stored, fam, size = F.element_at(lookup_table(STORED_UNIT), service), lookup_table(UNIT_FAMILY), lookup_table(UNIT_SIZE)
    same = F.element_at(fam, stored) == F.element_at(fam, volume_type)
    return F.when(F.coalesce(same, F.lit(False)), F.element_at(size, stored) / F.element_at(size, volume_type))


def commitment_amounts(valid: DataFrame, monthly: DataFrame, by: list[str]) -> DataFrame:
    """Every inbound commitment with its type and ``target``, and what it
    ``achieved`` per value of the columns ``by`` of the facts (null without
    usage). ``factor`` brings that to the target's unit."""
    commits = _inbound(valid, "commitments").select(
        "contract_uuid", F.col("t.uuid").alias("commitment_uuid"), F.col("t.commitment_type").alias("commitment_type"),
        F.coalesce("t.amount", F.col("t.volume").cast("double")).alias("target"),
        F.when(F.col("t.commitment_type") == "financial", F.lit(1.0)).otherwise(_volume_factor(
            F.get("t.service_rates", F.lit(0))["service"], F.col("t.volume_type"))).alias("factor"))
    volumes = (distinct_facts(monthly).where(F.col("contract_uuid").isNotNull() & F.col("commitment_uuid").isNotNull())
               .groupBy("contract_uuid", "commitment_uuid", *by).agg(F.sum("volume").alias("achieved")))
    amounts = _financial_sums(valid, monthly, by).withColumn("achieved", F.col("achieved").cast("double"))
    sums = amounts.withColumn("commitment_type", F.lit("financial")).unionByName(
        volumes.withColumn("commitment_type", F.lit("volume")))
    return commits.join(sums, ["contract_uuid", "commitment_uuid", "commitment_type"], "left")


def volume_commitment_attainment(valid: DataFrame, monthly: DataFrame) -> DataFrame:
    """Volume achieved in the committed unit of every inbound volume
    commitment, and whether it meets the committed volume."""
    commits = _inbound(valid, "commitments").where(F.col("t.commitment_type") == "volume").select(
        "contract_uuid", F.col("t.uuid").alias("term_uuid"), F.col("t.volume").alias("volume"),
        F.col("t.volume_type").alias("volume_type"),
        F.get(F.col("t.service_rates"), 0)["service"].alias("service"))
    j = commits.join(_term_volumes(monthly, "commitment_uuid"), ["contract_uuid", "term_uuid"], "left")
    achieved = F.coalesce(F.col("raw_volume"), F.lit(0.0)) * _volume_factor(F.col("service"), F.col("volume_type"))
    return j.select("contract_uuid", F.col("term_uuid").alias("commitment_uuid"), "volume", "volume_type",
                    achieved.alias("volume_achieved"),
                    F.when(achieved.isNotNull(), achieved >= F.col("volume")).alias("commitment_met"))


def tap_charges(valid: DataFrame, monthly: DataFrame) -> DataFrame:
    """Paid (reported charges) and chargeable (volume rounded up to the
    charge unit, times rate per rate unit) of every inbound TAP rate."""
    taps = _inbound(valid, "tap_rates").select(
        "contract_uuid", "term_pos", F.col("t.uuid").alias("term_uuid"), F.col("t.rate").alias("rate"),
        F.col("t.rate_unit").alias("rate_unit"), F.col("t.charge_unit").alias("charge_unit"))
    prices = taps.groupBy("contract_uuid", "term_uuid").agg(
        F.min_by(F.struct("rate", "rate_unit", "charge_unit"), "term_pos").alias("p")).select(
        "contract_uuid", "term_uuid", "p.*")
    facts = distinct_facts(monthly).where(F.col("contract_uuid").isNotNull() & F.col("tap_uuid").isNotNull()).select(
        "contract_uuid", F.col("tap_uuid").alias("term_uuid"), "volume", "charge_excluding_tax")
    priced = facts.join(prices, ["contract_uuid", "term_uuid"])
    usable = (F.col("charge_unit") != 0) & (F.col("rate_unit") != 0)
    per_row = F.when(usable, F.ceil(F.col("volume") / F.col("charge_unit")) * F.col("charge_unit")
                     * F.col("rate") / F.col("rate_unit")).otherwise(F.lit(0.0))
    sums = priced.groupBy("contract_uuid", "term_uuid").agg(
        F.sum(F.coalesce(F.col("charge_excluding_tax"), F.lit(0.0))).alias("paid"),
        F.sum(per_row).alias("chargeable"), F.count("*").alias("rows"))
    j = taps.select("contract_uuid", "term_uuid").join(sums, ["contract_uuid", "term_uuid"], "left")
    return j.select("contract_uuid", "term_uuid", F.coalesce("paid", F.lit(0.0)).alias("paid"),
                    F.coalesce("chargeable", F.lit(0.0)).cast("double").alias("chargeable"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def enhanced_deal(valid: DataFrame, monthly: DataFrame) -> DataFrame:
    """Each valid deal's whole document with the attainment figures nested into
    its rates, commitments and TAP rates, in their original order, and with its
    defaults filled in. Only the direction that usage is matched with has
    figures; the terms of the others count as unused."""
    def by_contract(df: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
        # Terms sharing an identifier within a contract have equal figures.
        one = df.groupBy("contract_uuid", key).agg(*[F.any_value(f).alias(f) for f in fields])
        return one.groupBy("contract_uuid").agg(F.map_from_entries(F.collect_list(
            F.struct(F.col(key), F.struct(*fields)))).alias(name))

    d = (
        valid.join(by_contract(tier_attainment(valid, monthly), "term_uuid",
                               ["volume_achieved", "tier_achieved", "tier_achieved_volume"], "m_rate"), "contract_uuid", "left")
        .join(by_contract(financial_commitment_attainment(valid, monthly), "commitment_uuid", ["amount_achieved"], "m_fin"),
              "contract_uuid", "left")
        .join(by_contract(volume_commitment_attainment(valid, monthly), "commitment_uuid", ["volume_achieved"], "m_vol"),
              "contract_uuid", "left")
        .join(by_contract(tap_charges(valid, monthly), "term_uuid", ["paid", "chargeable"], "m_tap"), "contract_uuid", "left")
    )
    stored_form = F.col("client_to_partner").isNotNull() | F.col("partner_to_client").isNotNull()

    def enhanced(name: str) -> Column:
        used = {"inbound": ~stored_form, "partner_to_client": stored_form}.get(name, F.lit(False))

        def figure(table: str, term: Column, field: str, unused: Column) -> Column:
            return F.coalesce(F.when(used, F.element_at(F.col(table), term["uuid"])[field]), unused)

        def rate(r: Column) -> Column:
            reached = figure("m_rate", r, "tier_achieved", F.lit(-1))
            volumes = figure("m_rate", r, "tier_achieved_volume", F.transform(r["tiers"], lambda _: F.lit(0.0)))
            tiers = F.transform(r["tiers"], lambda t, i: t.withField("tier_achieved", i == reached)
                                .withField("tier_achieved_volume", F.get(volumes, i)))
            return (r.dropFields("uuid_given").withField("tiers", tiers).withField("tier_achieved", reached)
                    .withField("volume_achieved", figure("m_rate", r, "volume_achieved", F.lit(0.0))))

        def commitment(c: Column) -> Column:
            amount = F.when(c["commitment_type"] == "financial", figure("m_fin", c, "amount_achieved", F.lit(0.0)))
            unused = F.when(~used | F.element_at(F.col("m_vol"), c["uuid"]).isNull(), F.lit(0.0))
            volume = F.when(c["commitment_type"] == "volume", figure("m_vol", c, "volume_achieved", unused))
            return (c.dropFields("uuid_given").withField("amount_achieved", amount).withField("volume_achieved", volume)
                    .withField("service_rates", F.transform(c["service_rates"], lambda s: s.dropFields("uuid_given")))
                    .withField("committment_met", F.coalesce(amount >= c["amount"], volume >= c["volume"])))

        def tap(t: Column) -> Column:
            return (t.dropFields("uuid_given").withField("paid", figure("m_tap", t, "paid", F.lit(0.0)))
                    .withField("chargeable", figure("m_tap", t, "chargeable", F.lit(0.0))))

        own = F.col(name)
        return F.when(own.isNotNull(), own.dropFields("tap_rate_tax_given")
                      .withField("iot_rates", F.transform(own["iot_rates"], rate))
                      .withField("commitments", F.transform(own["commitments"], commitment))
                      .withField("tap_rates", F.transform(own["tap_rates"], tap))).alias(name)

    period = F.struct(F.col("start_text").alias("start_period"), F.col("end_text").alias("end_period")).alias("contract_period")
    doc = F.struct("deal_type", period, "contract_template_uuid", "client_uuid", "partner_uuid", "laterality", "direction",
                   "addendums", *[enhanced(name) for name in DIRECTIONS])
    return d.select("contract_uuid", F.to_json(doc).alias("enhanced_deal"))
