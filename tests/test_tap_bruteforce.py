"""TAP charges checked against a plain-Python version over each valid
deal's inbound TAP rates and the stored monthly rows."""

from __future__ import annotations

import math
import os

import pytest

from roamsettle.plans import jobs
from roamsettle.plans.settlement import Settlement


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_tap_charges_match_plain_python(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    s = Settlement(spark, folder)
    facts = [r for r in s.monthly.distinct().collect() if r.contract_uuid is not None and r.tap_uuid is not None]
    expected = []
    for d in s.valid_deals.collect():
        stored = d.client_to_partner is not None or d.partner_to_client is not None
        inbound = d.partner_to_client if stored else d.inbound
        if inbound is None:
            continue
        for t in inbound.tap_rates:
            price = next(x for x in inbound.tap_rates if x.uuid == t.uuid)
            rows = [f for f in facts if f.contract_uuid == d.contract_uuid and f.tap_uuid == t.uuid]
            paid = sum(f.charge_excluding_tax or 0.0 for f in rows)
            usable = price.charge_unit != 0 and price.rate_unit != 0
            chargeable = sum(math.ceil(f.volume / price.charge_unit) * price.charge_unit * price.rate / price.rate_unit
                             for f in rows) if usable else 0.0
            expected.append((d.contract_uuid, t.uuid, round(paid, 6), round(chargeable, 6), len(rows)))
    got = [(r.contract_uuid, r.term_uuid, round(r.paid, 6), round(r.chargeable, 6), r.rows)
           for r in jobs.tap_charges(spark, folder).collect()]
    assert sorted(got) == sorted(expected)
