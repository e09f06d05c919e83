"""All twelve deal rules checked against plain-Python versions over the raw
JSON of every document that parses."""

from __future__ import annotations

import json
import os
import re

import pytest

from roamsettle.plans import jobs
from roamsettle.sources.tables import read_table

DIRS = ["inbound", "outbound", "client_to_partner", "partner_to_client"]
PMN = re.compile(r"^[A-Za-z]{3}[A-Za-z0-9]{2}$")


def present(doc):
    return [(k, doc[k]) for k in DIRS if doc.get(k) is not None]


def v1(doc):
    out = set()
    for k, d in present(doc):
        for kind in ("iot_rates", "commitments", "tap_rates"):
            for i, t in enumerate(d[kind]):
                for side in ("serving_party", "served_party"):
                    base = f"{k}.{kind}[{i}].{side}"
                    if not t[side]:
                        out.add(base)
                    for j, code in enumerate(t[side]):
                        if not (isinstance(code, str) and PMN.match(code)):
                            out.add(f"{base}[{j}]")
    return out


def num(x):
    return None if x is None else float(x)


def v2(doc):
    out = set()
    for k, d in present(doc):
        for i, r in enumerate(d["iot_rates"]):
            for j, t in enumerate(r["tiers"]):
                th, unit = num(t.get("threshold")), t.get("threshold_type")
                if (th is None) != (unit is None) or (th is not None and th < 0):
                    out.add(f"{k}.iot_rates[{i}].tiers[{j}]")
    return out


def v3(doc):
    out = set()
    for k, d in present(doc):
        for i, r in enumerate(d["iot_rates"]):
            if not r["tiers"]:
                out.add(f"{k}.iot_rates[{i}].tiers")
            for j in range(1, len(r["tiers"])):
                a, b = num(r["tiers"][j - 1].get("threshold")), num(r["tiers"][j].get("threshold"))
                if a and b and b <= a:
                    out.add(f"{k}.iot_rates[{i}].tiers[{j}]")
    return out


def v6(doc):
    return {k for k, d in present(doc) if d["tap_rates"] and d.get("tap_rate_currency_code") is None}


def v10(doc):
    return {f"addendums[{i}]" for i, a in enumerate(doc["addendums"])
            if (a["addendum_type"] == "custom" and a.get("org_uuid") is None)
            or (a["addendum_type"] == "system" and a.get("org_uuid") is not None)}


def v11(doc):
    has = {k: doc.get(k) is not None for k in DIRS}
    pair = (has["inbound"] and has["outbound"]) or (has["client_to_partner"] and has["partner_to_client"])
    bad = (not any(has.values()) or (doc["laterality"] == "unilateral" and pair)
           or (doc["laterality"] == "bilateral" and not pair))
    return {"laterality"} if bad else set()


FAMILY = {"seconds": "voice", "minutes": "voice", "sms": "sms", "KB": "data", "MB": "data", "GB": "data", "TB": "data"}
ZONE = re.compile(r"[T ]\d{2}:\d{2}.*(Z|z|[+-]\d{2}(:?\d{2})?)$")


def iot_dests(d):
    out: dict[str, list] = {}
    for r in d["iot_rates"]:
        if r["service"] in out:
            out[r["service"]] += ["home", "local", "international"] if r["destination"] == "all" else [r["destination"]]
        else:
            out[r["service"]] = [r["destination"]]
    return out


def commit_dests(d):
    out: dict[str, list] = {}
    for c in d["commitments"]:
        for sr in c["service_rates"]:
            out.setdefault(sr["service"], []).append(c["destination"])
    return out


def tap_dests(d):
    out: dict[str, list] = {}
    for t in d["tap_rates"]:
        out.setdefault(t["service"], []).append(t["destination"])
    return out


def v4(doc):
    out = set()
    for k, d in present(doc):
        for i, c in enumerate(d["commitments"]):
            if c["commitment_type"] != "volume":
                continue
            srs = c["service_rates"]
            fam = FAMILY.get(srs[0]["rate_type"]) if len(srs) == 1 else None
            if len(srs) != 1 or fam is None or fam != FAMILY.get(c["volume_type"]):
                out.add(f"{k}.commitments[{i}]")
    return out


def v5(doc):
    return {f"{k}.iot_rates[service={s}]" for k, d in present(doc)
            for s, ds in iot_dests(d).items() if len(ds) != len(set(ds))}


def coverage(doc, kind, dests):
    out = set()
    for k, d in present(doc):
        iot = iot_dests(d)
        for s, ds in dests(d).items():
            bad = (len(ds) != len(set(ds)) or ("all" in ds and len(ds) > 1) or s not in iot
                   or any(x != "all" and x not in iot[s] for x in ds))
            if bad:
                out.add(f"{k}.{kind}[service={s}]")
    return out


def v7(doc):
    return coverage(doc, "commitments", commit_dests)


def v8(doc):
    return coverage(doc, "tap_rates", tap_dests)


def v9(doc):
    from datetime import datetime
    p = doc["contract_period"]
    no_zone = not (ZONE.search(p["start_period"]) and ZONE.search(p["end_period"]))

    def inst(x):
        t = datetime.fromisoformat(x.replace("Z", "+00:00"))
        return t if t.tzinfo else t.replace(tzinfo=__import__("datetime").timezone.utc)
    return {"contract_period"} if no_zone or inst(p["start_period"]) > inst(p["end_period"]) else set()


def v12(doc):
    def side(d):
        m = {}
        for r in d["iot_rates"]:
            if r["model_type"] == "balanced":
                m[(r["service"], r["destination"])] = (num(r["balanced_rate"]), num(r["balanced_rate_unit"]),
                                                       r["balanced_rate_type"])
        return m
    if doc["laterality"] == "unilateral":
        return {f"{k}.iot_rates[{i}]" for k, d in present(doc) for i, r in enumerate(d["iot_rates"])
                if r["model_type"] == "balanced"}
    has = {k: doc.get(k) is not None for k in DIRS}
    if has["inbound"] and has["outbound"]:
        a, b = side(doc["inbound"]), side(doc["outbound"])
    elif has["client_to_partner"] and has["partner_to_client"]:
        a, b = side(doc["client_to_partner"]), side(doc["partner_to_client"])
    else:
        return set()
    return {f"balanced[{s},{d}]" for (s, d) in set(a) | set(b) if a.get((s, d)) != b.get((s, d))}


RULES = {"V1": (v1, jobs.check_party_codes), "V2": (v2, jobs.check_tier_threshold),
         "V3": (v3, jobs.check_tier_order), "V6": (v6, jobs.check_tap_currency),
         "V10": (v10, jobs.check_addendum_owner), "V11": (v11, jobs.check_laterality),
         "V4": (v4, jobs.check_volume_commitment), "V5": (v5, jobs.check_rate_uniqueness),
         "V7": (v7, jobs.check_commitment_coverage), "V8": (v8, jobs.check_tap_coverage),
         "V9": (v9, jobs.check_contract_period), "V12": (v12, jobs.check_balanced_symmetry)}


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_rules_match_plain_python(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    parsed = {r.contract_uuid for r in jobs.deal_parse(spark, folder).collect() if r.parsed}
    docs = {r.contract_uuid: json.loads(r.deal_json)
            for r in read_table(spark, folder, "deals").collect() if r.contract_uuid in parsed}
    for rule, (plain, job) in RULES.items():
        expected = {(c, p) for c, doc in docs.items() for p in plain(doc)}
        got = {(r.contract_uuid, r.path) for r in job(spark, folder).collect()}
        assert got == expected, (rule, sorted(got ^ expected)[:3])
