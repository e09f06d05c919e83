"""Commitment attainment checked against plain-Python versions over each
valid deal's inbound commitments and the stored monthly rows."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from roamsettle.plans import jobs
from roamsettle.plans.settlement import Settlement

STORED = {"voice_mo": "minutes", "voice_mt": "minutes", "sms": "sms", "data": "KB", "volte": "KB"}
SIZE = {"seconds": 1.0, "minutes": 60.0, "sms": 1.0, "KB": 1.0, "MB": 1024.0, "GB": 1024.0 ** 2, "TB": 1024.0 ** 3}
FAMILY = {"seconds": "voice", "minutes": "voice", "sms": "sms", "KB": "data", "MB": "data", "GB": "data", "TB": "data"}


def inbound_commitments(s):
    for d in s.valid_deals.collect():
        stored = d.client_to_partner is not None or d.partner_to_client is not None
        inbound = d.partner_to_client if stored else d.inbound
        for c in (inbound.commitments if inbound is not None else []):
            yield d.contract_uuid, c


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_commitment_attainment_matches_plain_python(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    s = Settlement(spark, folder)
    facts = [r for r in s.monthly.distinct().collect() if r.contract_uuid is not None and r.commitment_uuid is not None]
    fin, vol = [], []
    for cid, c in inbound_commitments(s):
        rows = [f for f in facts if f.contract_uuid == cid and f.commitment_uuid == c.uuid]
        if c.commitment_type == "financial":
            rates = {}
            for sr in c.service_rates:
                rates.setdefault(sr.uuid, sr.rate)
            amount = sum((Decimal(repr(f.volume)) * Decimal(repr(rates[f.service_rate_uuid]))
                          for f in rows if f.service_rate_uuid in rates), Decimal(0))
            fin.append((cid, c.uuid, float(amount), float(amount) >= c.amount))
        else:
            raw = sum(f.volume for f in rows)
            unit = STORED.get(c.service_rates[0].service) if c.service_rates else None
            same = unit is not None and FAMILY.get(unit) is not None and FAMILY.get(unit) == FAMILY.get(c.volume_type)
            achieved = raw * SIZE[unit] / SIZE[c.volume_type] if same else None
            vol.append((cid, c.uuid, None if achieved is None else round(achieved, 6),
                        None if achieved is None else achieved >= c.volume))
    got_fin = [(r.contract_uuid, r.commitment_uuid, r.amount_achieved, r.commitment_met)
               for r in jobs.financial_commitment_attainment(spark, folder).collect()]
    got_vol = [(r.contract_uuid, r.commitment_uuid, None if r.volume_achieved is None else round(r.volume_achieved, 6),
                r.commitment_met) for r in jobs.volume_commitment_attainment(spark, folder).collect()]
    got_fin, fin = sorted(got_fin, key=lambda x: x[:2]), sorted(fin, key=lambda x: x[:2])
    assert [x[:2] + x[3:] for x in got_fin] == [x[:2] + x[3:] for x in fin]
    worst = max((abs(g[2] - e[2]) / max(abs(e[2]), 1.0) for g, e in zip(got_fin, fin)), default=0.0)
    assert worst < 1e-9, worst
    assert sorted(got_vol, key=str) == sorted(vol, key=str)
