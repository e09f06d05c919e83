"""Data-quality rules over parsed contract documents.

Each rule yields, per deal, the array of document paths it flags (for
example ``inbound.iot_rates[2].tiers[0]``). Rules are evaluated inside the
deal's row with higher-order functions, so validating every contract is one
narrow pass; a rule's report is that array exploded, and the validation
report combines all of them without any shuffle.

Rule names: V1 party codes, V2 tier thresholds, V3 tier order, V4 volume
commitments, V5 rate uniqueness, V6 TAP currency, V7 commitment coverage,
V8 TAP coverage, V9 contract period, V10 addendum owner, V11 laterality,
V12 balanced symmetry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamsettle.functions.columns import PMN_PATTERN
from roamsettle.functions.memo import per_session
from roamsettle.operators.deals import DIRECTIONS, _destinations, _services

RULES = [f"V{i}" for i in range(1, 13)]

# Units grouped by family; a committed volume and its service rate must share one.
UNIT_FAMILIES = {
    "seconds": "voice", "minutes": "voice",
    "sms": "sms",
    "KB": "data", "MB": "data", "GB": "data", "TB": "data",
}

# Zone designator at the end of an ISO date-time: Z or an offset.
ZONED = r"[T ]\d{2}:\d{2}.*(Z|z|[+-]\d{2}(:?\d{2})?)$"

def _empty() -> Column:
    return F.array().cast("array<string>")


def _idx(i: Column) -> Column:
    return F.concat(F.lit("["), i.cast("string"), F.lit("]"))


def _nonnull(arr: Column) -> Column:
    return F.coalesce(F.filter(arr, lambda x: x.isNotNull()), _empty())


def _family(unit: Column) -> Column:
    m = F.create_map(*[x for kv in UNIT_FAMILIES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.element_at(m, unit)


def _per_direction(build) -> Column:
    return F.concat(*[F.coalesce(build(k, F.col(k)), _empty()) for k in DIRECTIONS])


@per_session
def v1_party_codes() -> Column:
    def party(codes: Column, base: Column) -> Column:
        bad = F.transform(codes, lambda c, j: F.when(
            ~F.coalesce(c.rlike(PMN_PATTERN), F.lit(False)), F.concat(base, _idx(j))))
        return F.when(F.size(codes) == 0, F.array(base)).otherwise(_nonnull(bad))

    def term(k: str, kind: str):
        def paths(t: Column, i: Column) -> Column:
            base = F.concat(F.lit(f"{k}.{kind}"), _idx(i))
            return F.concat(party(t["serving_party"], F.concat(base, F.lit(".serving_party"))),
                            party(t["served_party"], F.concat(base, F.lit(".served_party"))))
        return paths

    def build(k: str, d: Column) -> Column:
        return F.concat(*[F.flatten(F.transform(d[kind], term(k, kind)))
                          for kind in ("iot_rates", "commitments", "tap_rates")])
    return _per_direction(build)


def _tier_paths(k: str, d: Column, flag) -> Column:
    """Paths of tiers for which ``flag(tiers, tier, j)`` holds."""
    return F.flatten(F.transform(d["iot_rates"], lambda r, i: _nonnull(F.transform(
        r["tiers"], lambda t, j: F.when(flag(r["tiers"], t, j), F.concat(
            F.lit(f"{k}.iot_rates"), _idx(i), F.lit(".tiers"), _idx(j)))))))


@per_session
def v2_tier_threshold() -> Column:
    def bad(tiers, t, j):
        return ((t["threshold"].isNull() != t["threshold_type"].isNull())
                | F.coalesce(t["threshold"] < 0, F.lit(False)))
    return _per_direction(lambda k, d: _tier_paths(k, d, bad))


@per_session
def v3_tier_order() -> Column:
    def bad(tiers, t, j):
        prev = F.get(tiers, j - 1)["threshold"]
        cur = t["threshold"]
        return F.coalesce((j >= 1) & (prev != 0) & (cur != 0) & (cur <= prev), F.lit(False))

    def build(k: str, d: Column) -> Column:
        no_tiers = _nonnull(F.transform(d["iot_rates"], lambda r, i: F.when(
            F.size(r["tiers"]) == 0, F.concat(F.lit(f"{k}.iot_rates"), _idx(i), F.lit(".tiers")))))
        return F.concat(no_tiers, _tier_paths(k, d, bad))
    return _per_direction(build)


@per_session
def v4_volume_commitment() -> Column:
    def build(k: str, d: Column) -> Column:
        def bad(c: Column) -> Column:
            sr = F.get(c["service_rates"], 0)
            fam_ok = F.coalesce(_family(sr["rate_type"]) == _family(c["volume_type"]), F.lit(False))
            return (c["commitment_type"] == "volume") & ((F.size(c["service_rates"]) != 1) | ~fam_ok)
        return _nonnull(F.transform(d["commitments"], lambda c, i: F.when(
            bad(c), F.concat(F.lit(f"{k}.commitments"), _idx(i)))))
    return _per_direction(build)


@per_session
def v5_rate_uniqueness() -> Column:
    def build(k: str, d: Column) -> Column:
        return _nonnull(F.transform(_services(d, "iot_rates"), lambda s: F.when(
            F.size(_destinations(d, "iot_rates", s)) != F.size(F.array_distinct(_destinations(d, "iot_rates", s))),
            F.concat(F.lit(f"{k}.iot_rates[service="), s, F.lit("]")))))
    return _per_direction(build)


@per_session
def v6_tap_currency() -> Column:
    def build(k: str, d: Column) -> Column:
        return F.when(d.isNotNull() & (F.size(d["tap_rates"]) > 0) & d["tap_rate_currency_code"].isNull(),
                      F.array(F.lit(k))).otherwise(_empty())
    return _per_direction(build)


def _coverage(kind: str) -> Column:
    def build(k: str, d: Column) -> Column:
        def bad(s: Column) -> Column:
            dests = _destinations(d, kind, s)
            rates = _destinations(d, "iot_rates", s)
            repeat = F.size(dests) != F.size(F.array_distinct(dests))
            mixed = F.array_contains(dests, "all") & (F.size(dests) > 1)
            no_rate = F.size(rates) == 0
            uncovered = F.exists(dests, lambda x: (x != "all") & ~F.array_contains(rates, x))
            return repeat | mixed | no_rate | uncovered
        return _nonnull(F.transform(_services(d, kind), lambda s: F.when(
            bad(s), F.concat(F.lit(f"{k}.{kind}[service="), s, F.lit("]")))))
    return _per_direction(build)


@per_session
def v7_commitment_coverage() -> Column:
    return _coverage("commitments")


@per_session
def v8_tap_coverage() -> Column:
    return _coverage("tap_rates")


@per_session
def v9_contract_period() -> Column:
    no_zone = ~F.coalesce(F.col("start_text").rlike(ZONED), F.lit(False)) | ~F.coalesce(
        F.col("end_text").rlike(ZONED), F.lit(False))
    reversed_ = F.coalesce(F.col("start_period") > F.col("end_period"), F.lit(False))
    return F.when(no_zone | reversed_, F.array(F.lit("contract_period"))).otherwise(_empty())


@per_session
def v10_addendum_owner() -> Column:
    return _nonnull(F.transform(F.col("addendums"), lambda a, i: F.when(
        ((a["addendum_type"] == "custom") & a["org_uuid"].isNull())
        | ((a["addendum_type"] == "system") & a["org_uuid"].isNotNull()),
        F.concat(F.lit("addendums"), _idx(i)))))


def _present(k: str) -> Column:
    return F.col(k).isNotNull()


@per_session
def v11_laterality() -> Column:
    any_dir = _present("inbound") | _present("outbound") | _present("client_to_partner") | _present("partner_to_client")
    pair = ((_present("inbound") & _present("outbound"))
            | (_present("client_to_partner") & _present("partner_to_client")))
    lat = F.col("laterality")
    bad = ~any_dir | ((lat == "unilateral") & pair) | ((lat == "bilateral") & ~pair)
    return F.when(bad, F.array(F.lit("laterality"))).otherwise(_empty())


@per_session
def v12_balanced_symmetry() -> Column:
    def balanced(d: Column) -> Column:
        return F.filter(d["iot_rates"], lambda r: r["model_type"] == "balanced")

    def keys(d: Column) -> Column:
        return F.array_distinct(F.transform(balanced(d), lambda r: F.struct(
            r["service"].alias("service"), r["destination"].alias("destination"))))

    def value(d: Column, key: Column) -> Column:
        last = F.element_at(F.filter(balanced(d), lambda r: (r["service"] == key["service"])
                                     & (r["destination"] == key["destination"])), -1)
        return F.struct(last["balanced_rate"].alias("rate"), last["balanced_rate_unit"].alias("unit"),
                        last["balanced_rate_type"].alias("type"))

    def balanced_path(k: str):
        return lambda r, i: F.when(r["model_type"] == "balanced", F.concat(F.lit(f"{k}.iot_rates"), _idx(i)))

    unilateral = F.flatten(F.array(*[
        F.coalesce(_nonnull(F.transform(F.col(k)["iot_rates"], balanced_path(k))), _empty())
        for k in DIRECTIONS]))

    def mirrored(a: Column, b: Column) -> Column:
        both = F.array_distinct(F.concat(F.coalesce(keys(a), F.array()), F.coalesce(keys(b), F.array())))
        return _nonnull(F.transform(both, lambda key: F.when(
            ~F.exists(keys(a), lambda x: x == key) | ~F.exists(keys(b), lambda x: x == key)
            | ~value(a, key).eqNullSafe(value(b, key)),
            F.concat(F.lit("balanced["), key["service"], F.lit(","), key["destination"], F.lit("]")))))

    io = _present("inbound") & _present("outbound")
    stored = _present("client_to_partner") & _present("partner_to_client")
    bilateral = (F.when(io, mirrored(F.col("inbound"), F.col("outbound")))
                 .when(stored, mirrored(F.col("client_to_partner"), F.col("partner_to_client")))
                 .otherwise(_empty()))
    return F.when(F.col("laterality") == "unilateral", unilateral).otherwise(bilateral)


RULE_BUILDERS = {
    "V1": v1_party_codes, "V2": v2_tier_threshold, "V3": v3_tier_order,
    "V4": v4_volume_commitment, "V5": v5_rate_uniqueness, "V6": v6_tap_currency,
    "V7": v7_commitment_coverage, "V8": v8_tap_coverage, "V9": v9_contract_period,
    "V10": v10_addendum_owner, "V11": v11_laterality, "V12": v12_balanced_symmetry,
}


def rule_violations(parsed: DataFrame, rule: str) -> DataFrame:
    """(contract_uuid, path, rule) rows of one rule over parsed deals."""
    p = parsed.where("parsed")
    return (
        p.select("contract_uuid", F.explode(F.array_distinct(RULE_BUILDERS[rule]())).alias("path"))
        .select("contract_uuid", "path", F.lit(rule).alias("rule"))
    )


def with_rules(parsed: DataFrame) -> DataFrame:
    """Add ``rules``: sorted distinct names of the rules a deal breaks
    ('parse' alone when it does not parse), and ``valid``."""
    return parsed.withColumn("rules", _rules_column()).withColumn("valid", F.size(F.col("rules")) == 0)


@per_session
def _rules_column() -> Column:
    flagged = F.filter(
        F.array(*[F.when(F.size(RULE_BUILDERS[r]()) > 0, F.lit(r)) for r in RULES]),
        lambda x: x.isNotNull())
    return F.when(F.col("parsed"), F.array_sort(flagged)).otherwise(F.array(F.lit("parse")))


def deal_validation_report(parsed: DataFrame) -> DataFrame:
    return with_rules(parsed).select("contract_uuid", "valid", "rules")


def all_violations(parsed: DataFrame) -> DataFrame:
    """Every (contract_uuid, rule, path) violation, for the violations table."""
    p = parsed.where("parsed")
    def tag(r: str):
        return lambda x: F.struct(F.lit(r).alias("rule"), x.alias("path"))

    per_rule = [F.transform(F.array_distinct(RULE_BUILDERS[r]()), tag(r)) for r in RULES]
    return p.select("contract_uuid", F.inline(F.concat(*per_rule)))
