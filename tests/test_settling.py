"""Prices, balances and intake reports against plain-Python versions."""

from __future__ import annotations

import itertools
import json
import os
import random
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from roamsettle.operators import attainment, pricing, store
from roamsettle.plans.settlement import Settlement
from roamsettle.plans.stored import restate_late_contracts, settlement_tables

STORED = {"voice_mo": "minutes", "voice_mt": "minutes", "sms": "sms", "data": "KB", "volte": "KB"}
SIZE = {"seconds": ("voice", 1), "minutes": ("voice", 60), "sms": ("sms", 1), "KB": ("data", 1), "MB": ("data", 1024),
        "GB": ("data", 1024 ** 2)}


@pytest.fixture(scope="module")
def plan(spark, data_dir):
    return Settlement(spark, os.path.join(data_dir, "odd"))


def convert(amount, unit, to):
    if SIZE.get(unit, "?")[0] != SIZE.get(to, "!")[0]:
        raise ValueError(f"{unit} is not {to}")
    return amount * SIZE[unit][1] / SIZE[to][1]


def price(volume, service, tiers, back_to_first):
    """Tier by tier, with volumes in the stored unit; None if it can't be said."""
    try:
        taken, parts = 0.0, []
        for i, t in enumerate(tiers):
            upto = volume
            if t["threshold"] is not None and i < len(tiers) - 1:
                upto = min(volume, convert(t["threshold"], t["threshold_type"], STORED[service]))
            parts.append(max(upto - taken, 0.0))
            taken = max(taken, upto)
        if back_to_first:
            last = max((i for i, p in enumerate(parts) if p > 0), default=None)
            parts = [volume if i == last else 0.0 for i in range(len(parts))]
        return sum(convert(p, STORED[service], t["rate_type"]) * t["rate"] / t["rate_unit"] for p, t in zip(parts, tiers) if p)
    except (ValueError, ZeroDivisionError):
        return None


def inbound_of(deal):
    stored = deal.client_to_partner is not None or deal.partner_to_client is not None
    return deal.partner_to_client if stored else deal.inbound


def test_tier_prices(spark):
    chance, rows = random.Random(4), []
    for n in range(400):
        service = chance.choice(list(STORED))
        units = [u for u in SIZE if SIZE[u][0] == SIZE[STORED[service]][0]] * 8 + ["sms"]
        tiers = [{"rate": float(chance.randrange(9)), "rate_unit": float(chance.choice([1, 1, 10, 60] * 5 + [0])),
                  "rate_type": chance.choice(units), "threshold": chance.choice([None, 5, 50, 500, 90_000]),
                  "threshold_type": chance.choice(units)} for _ in range(chance.randrange(1, 5))]
        rows.append((n, chance.choice([3.0, 70.0, 5000.0]), service, tiers, chance.random() < 0.4))
    tier = "struct<rate:double,rate_unit:double,rate_type:string,threshold:long,threshold_type:string>"
    table = spark.createDataFrame(rows, f"n int, volume double, service string, tiers array<{tier}>, back boolean")
    got = {r.n: r.p for r in table.select("n", pricing.tier_price(
        F.col("volume"), F.col("service"), F.col("tiers"), F.col("back")).alias("p")).collect()}
    for n, volume, service, tiers, back in rows:
        expected = price(volume, service, tiers, back)
        assert got[n] == (None if expected is None else pytest.approx(expected)), (volume, service, tiers, back)


def test_contract_settlement(plan):
    facts = plan.monthly.distinct().collect()
    short = defaultdict(float)
    for r in attainment.financial_commitment_attainment(plan.valid_deals, plan.monthly).where("NOT commitment_met").collect():
        short[r.contract_uuid] += r.amount - r.amount_achieved
    expected = {}
    for deal in plan.valid_deals.collect():
        inbound = inbound_of(deal)
        if inbound is None:
            continue
        own, rates = [f for f in facts if f.contract_uuid == deal.contract_uuid], {r.uuid for r in inbound.iot_rates}
        due = 0.0
        for rate in inbound.iot_rates:
            volume = sum(f.volume for f in own if f.service_uuid == rate.uuid)
            due += price(volume, rate.service, rate.tiers, rate.back_to_first) if volume > 0 else 0
        charge = lambda rated: sum(f.charge_excluding_tax or 0 for f in own if (f.service_uuid in rates) == rated)
        expected[deal.contract_uuid] = (inbound.currency_code, charge(True), due, charge(False), short[deal.contract_uuid])
    got = {r[0]: tuple(r[1:]) for r in pricing.contract_settlement(plan.valid_deals, plan.monthly).collect()}
    assert got.keys() == expected.keys() and any(e[2] > 0 for e in expected.values())
    for contract, row in expected.items():
        assert got[contract] == (row[0], *map(pytest.approx, row[1:]))


def test_net_settlement(plan):
    currency = {}
    for d in plan.parsed.where("parsed").collect():
        side = d.inbound or d.partner_to_client
        currency[d.contract_uuid] = side.currency_code if side else ""
    expected = defaultdict(lambda: [0.0, 0.0])
    for f in plan.monthly.distinct().collect():
        if f.hpmn and f.vpmn and f.hpmn != f.vpmn:
            pair = sorted([f.hpmn, f.vpmn])
            expected[*pair, f.date, currency.get(f.contract_uuid, "")][pair.index(f.hpmn)] += f.charge_excluding_tax or 0
    got = {tuple(r[:4]): r for r in pricing.net_settlement(plan.monthly, plan.parsed).collect()}
    assert got.keys() == expected.keys()
    for key, (a, b) in expected.items():
        assert (got[key].a_owes, got[key].b_owes, got[key].net) == (pytest.approx(a), pytest.approx(b), pytest.approx(a - b, abs=1e-5))


def test_commitments_end_at_their_attainment(plan):
    last = {}
    for r in pricing.commitment_progress(plan.valid_deals, plan.monthly).orderBy("month").collect():
        before = last.get((r.contract_uuid, r.commitment_uuid))
        assert before is None or before.achieved is None or (r.month - before.month).days in range(28, 32)
        last[r.contract_uuid, r.commitment_uuid] = r
    ends = {d.contract_uuid: d.end_period for d in plan.valid_deals.collect()}
    facts = plan.monthly.collect()
    late = {f.contract_uuid for f in facts if f.contract_uuid in ends and f.date > ends[f.contract_uuid]}
    whole = [(r.contract_uuid, r.commitment_uuid, r.amount_achieved) for r in attainment.financial_commitment_attainment(
        plan.valid_deals, plan.monthly).collect()]
    whole += [(r.contract_uuid, r.commitment_uuid, r.volume_achieved) for r in attainment.volume_commitment_attainment(
        plan.valid_deals, plan.monthly).collect()]
    assert {(c, u) for c, u, _ in whole} == set(last)
    for contract, term, achieved in whole:
        if contract not in late:
            assert last[contract, term].achieved == pytest.approx(achieved)


def test_late_contracts_are_restated(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    known, tables = Settlement(spark, folder, only_known=True), settlement_tables(spark, str(tmp_path), folder)
    got = restate_late_contracts(tables, known).collect()
    ledger = {}
    for r in known.ledger.collect():
        ledger[r.sha_256_hash] = min(ledger.get(r.sha_256_hash, (r.uploaded_at, r.uuid)), (r.uploaded_at, r.uuid))
    changed = {d.contract_uuid: d.updated_at for d in known.valid_deals.collect()}
    newer = {(p.sha_256_hash, p.home_pmn_code, p.visitor_pmn_code) for p in known.lookup.collect()
             if p.contract_uuid and changed[p.contract_uuid] > ledger[p.sha_256_hash][0]}
    every = store.upsert_last(known.upsert_source(), known.monthly).collect()
    assert sorted(map(repr, got)) == sorted(repr(r) for r in every if (r.sha_256_hash, r.hpmn, r.vpmn) in newer)
    stored = {r.uuid: r.volume for r in tables.read("monthly_facts").collect()}
    assert got and all(stored[r.uuid] == r.volume for r in got)


def test_enhanced_documents_keep_everything(plan):
    added = {"volume_achieved", "tier_achieved", "tier_achieved_volume", "committment_met", "amount_achieved", "paid", "chargeable"}
    number = lambda x: float(x) if isinstance(x, (int, float)) and not isinstance(x, bool) else x

    def same(old, new, path=""):
        """Everything in the original is in the new document; what is new is a default."""
        if isinstance(old, dict):
            for name in set(new) - added - {k for k, v in old.items() if v is not None}:
                assert name in {"uuid", "deal_type", "tap_rate_tax"}, f"{path}.{name}"
            for name, value in old.items():
                if value is not None and name in known:
                    same(value, new[name], f"{path}.{name}")
        elif isinstance(old, list):
            assert len(old) == len(new), path
            for i, pair in enumerate(zip(old, new)):
                same(*pair, f"{path}[{i}]")
        elif path.endswith("uuid"):
            assert old.lower() == new.lower(), path
        elif isinstance(new, (int, float)) and not isinstance(new, bool):
            assert float(old) == number(new), path
        else:
            assert str(old).lower() == str(new).lower(), path

    documents = {r.contract_uuid: r.deal_json for r in plan.table("deals").collect()}
    rows = attainment.enhanced_deal(plan.valid_deals, plan.monthly).collect()
    known = {k for r in rows for k in names(json.loads(r.enhanced_deal))} - added
    assert {"contract_period", "addendums", "outbound", "tiers"} <= known and "uuid_given" not in known
    reached = 0
    for r in rows:
        new = json.loads(r.enhanced_deal)
        same(json.loads(documents[r.contract_uuid]), new)
        terms = itertools.chain(*((new.get(d) or {}).get("iot_rates", []) for d in ("inbound", "partner_to_client")))
        reached += sum(t["tier_achieved"] >= 0 and t["tiers"][t["tier_achieved"]]["tier_achieved"] for t in terms)
    assert len(rows) == plan.valid_deals.count() and reached


def names(x):
    if isinstance(x, dict):
        return set(x) | set().union(*map(names, x.values()), set())
    return set().union(*map(names, x), set()) if isinstance(x, list) else set()
