"""Deal parsing and validation rules on small made-up contract documents."""

from __future__ import annotations

import copy
import json

import pytest

from roamsettle.operators import deals as deal_ops
from roamsettle.operators import validation

U = "00000000-0000-4000-8000-{:012d}"


def tier(threshold=None, unit=None, rate=0.1):
    return {"rate": rate, "rate_unit": 1.0, "rate_type": "minutes", "charge_unit": 1.0,
            "charge_type": "minutes", "threshold": threshold, "threshold_type": unit}


def rate(service, dest, tiers=None, model="structured", uid=None, **extra):
    r = {"model_type": model, "service": service, "destination": dest, "serving_party": ["GBRAA"],
         "served_party": ["FRABB"], "back_to_first": False, "tiers": tiers or [tier()]}
    if uid:
        r["uuid"] = uid
    r.update(extra)
    return r


def direction(iot=None, commitments=None, taps=None, tap_currency="EUR"):
    return {"currency_code": "EUR", "tax": False, "tap_rate_currency_code": tap_currency,
            "iot_rates": iot or [], "commitments": commitments or [], "tap_rates": taps or []}


def document(**over):
    doc = {"contract_period": {"start_period": "2025-01-01T00:00:00Z", "end_period": "2025-12-31T23:59:59Z"},
           "contract_template_uuid": "uploaded_contract", "client_uuid": U.format(1),
           "partner_uuid": U.format(2), "laterality": "unilateral", "addendums": [],
           "inbound": direction([rate("voice_mo", "home")])}
    doc.update(over)
    return doc


def run(spark, docs: dict[str, object]):
    rows = [(cid, "GBRAA", "FRABB", None, d if isinstance(d, str) else json.dumps(d)) for cid, d in docs.items()]
    df = spark.createDataFrame(rows, "contract_uuid string, hpmn string, vpmn string, updated_at timestamp, "
                                     "deal_json string")
    parsed = deal_ops.parse_deals(df).checkpoint()
    report = {r.contract_uuid: list(r.rules) for r in validation.deal_validation_report(parsed).collect()}
    return parsed, report


def test_parse_rejections(spark):
    good = document()
    bad_tag = document(inbound=direction([rate("voice_mo", "home", model="flat")]))
    no_key = document(inbound={k: v for k, v in direction([rate("sms", "all")]).items()
                               if k != "tap_rate_currency_code"})
    text_number = document(inbound=direction([rate("sms", "all", tiers=[dict(tier(), rate="0.25")])]))
    bad_number = document(inbound=direction([rate("sms", "all", tiers=[dict(tier(), rate="cheap")])]))
    _, rep = run(spark, {"good": good, "tag": bad_tag, "key": no_key, "text": text_number, "bad": bad_number,
                         "cut": json.dumps(good)[:-20], "array": "[1, 2]"})
    assert rep["good"] == [] and rep["text"] == []
    for c in ("tag", "key", "bad", "cut", "array"):
        assert rep[c] == ["parse"], c


@pytest.mark.parametrize("thresholds,ok", [([10, 20, None], True), ([20, 0, 10], True), ([10, 10], False)])
def test_tier_order(spark, thresholds, ok):
    tiers = [tier(t, "minutes" if t is not None else None) for t in thresholds]
    _, rep = run(spark, {"d": document(inbound=direction([rate("voice_mo", "home", tiers=tiers)]))})
    assert ("V3" not in rep["d"]) == ok


@pytest.mark.parametrize("dests,ok", [(["all", "home"], True), (["all", "all"], True),
                                      (["home", "all"], False), (["home", "home"], False)])
def test_rate_uniqueness(spark, dests, ok):
    _, rep = run(spark, {"d": document(inbound=direction([rate("sms", d) for d in dests]))})
    assert ("V5" not in rep["d"]) == ok


def test_threshold_and_laterality_and_period(spark):
    docs = {
        "neg": document(inbound=direction([rate("sms", "all", tiers=[tier(-1, "sms")])])),
        "nounit": document(inbound=direction([rate("sms", "all", tiers=[tier(5, None)])])),
        "zero": document(inbound=direction([rate("sms", "all", tiers=[tier(0, "sms")])])),
        "bilateral_one_side": document(laterality="bilateral"),
        "no_zone": document(contract_period={"start_period": "2025-01-01T00:00:00", "end_period": "2025-12-31T00:00:00Z"}),
        "reversed": document(contract_period={"start_period": "2026-01-01T00:00:00Z", "end_period": "2025-12-31T00:00:00Z"}),
        "equal": document(contract_period={"start_period": "2025-01-01T00:00:00Z", "end_period": "2025-01-01T00:00:00Z"}),
    }
    _, rep = run(spark, docs)
    assert "V2" in rep["neg"] and "V2" in rep["nounit"] and "V2" not in rep["zero"]
    assert rep["bilateral_one_side"] == ["V11"]
    assert "V9" in rep["no_zone"] and "V9" in rep["reversed"] and rep["equal"] == []


def test_balanced_symmetry(spark):
    bal = dict(balanced_rate=0.05, balanced_rate_unit=1.0, balanced_rate_type="minutes")
    mirrored = document(laterality="bilateral",
                        inbound=direction([rate("voice_mo", "home", model="balanced", **bal)]),
                        outbound=direction([rate("voice_mo", "home", model="balanced", **bal)]))
    other = copy.deepcopy(mirrored)
    other["outbound"]["iot_rates"][0]["balanced_rate_type"] = "seconds"
    one_sided = document(inbound=direction([rate("voice_mo", "home", model="balanced", **bal)]))
    _, rep = run(spark, {"ok": mirrored, "unit": other, "uni": one_sided})
    assert rep["ok"] == [] and rep["unit"] == ["V12"] and rep["uni"] == ["V12"]


def test_commitment_coverage(spark):
    commit = {"commitment_type": "volume", "destination": "home", "serving_party": ["GBRAA"],
              "served_party": ["FRABB"], "volume": 100, "volume_type": "minutes",
              "service_rates": [{"service": "voice_mo", "rate": 0.1, "rate_unit": 1.0, "rate_type": "minutes"}]}
    lone_all = document(inbound=direction([rate("voice_mo", "all")], [commit]))
    specific = document(inbound=direction([rate("voice_mo", "home")], [commit]))
    _, rep = run(spark, {"lone_all": lone_all, "specific": specific})
    assert "V7" in rep["lone_all"] and rep["specific"] == []


def test_default_identifiers_are_stable(spark):
    doc = document(inbound=direction([rate("sms", "all"), rate("sms", "home", uid=U.format(9).upper())]))
    parsed, _ = run(spark, {"d": doc})
    first = {(r.path, r.field): (r.value, r.defaulted) for r in deal_ops.deal_defaults(parsed).collect()}
    parsed2, _ = run(spark, {"d": doc})
    second = {(r.path, r.field): (r.value, r.defaulted) for r in deal_ops.deal_defaults(parsed2).collect()}
    assert first == second
    assert first[("inbound.iot_rates[1]", "uuid")] == (U.format(9), False)
    assert first[("inbound.iot_rates[0]", "uuid")][1] is True
    assert first[("", "deal_type")] == ("AA12", True)
    assert first[("inbound", "tap_rate_tax")] == ("false", True)


def test_perspective_round_trip(spark):
    stored = document(laterality="bilateral", inbound=None,
                      client_to_partner=direction([rate("sms", "all", uid=U.format(3))]),
                      partner_to_client=direction([rate("sms", "home", uid=U.format(4))]))
    stored.pop("inbound")
    parsed, _ = run(spark, {"s": stored, "v": document()})
    views = {(r.contract_uuid, r.viewer): r for r in deal_ops.deal_to_perspective(parsed).collect()}
    assert views[("s", "client")].inbound_rates == [U.format(4)]
    assert views[("s", "partner")].inbound_rates == [U.format(3)]
    back = {(r.contract_uuid, r.viewer): r.round_trip for r in deal_ops.deal_from_perspective(parsed).collect()}
    assert back[("s", "client")] and back[("s", "partner")]
    assert not back[("v", "client")]
