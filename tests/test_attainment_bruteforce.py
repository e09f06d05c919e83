"""Tier attainment checked against a plain-Python version of the tier rules
over each valid deal's inbound rates and the stored monthly volumes."""

from __future__ import annotations

import os

import pytest

from roamsettle.plans import jobs
from roamsettle.plans.settlement import Settlement


def figures(volume, tiers, back_to_first):
    if volume <= 0:
        tier = -1
    else:
        tier = next((i for i, t in enumerate(tiers) if t.threshold is None or t.threshold >= volume), len(tiers) - 1)
    if back_to_first:
        return tier, [max(volume, 0.0) if i == tier else 0.0 for i in range(len(tiers))]
    parts = []
    for i, t in enumerate(tiers):
        if i > 0 and tiers[i - 1].threshold is None:
            parts.append(0.0)
            continue
        lower = 0.0 if i == 0 else float(tiers[i - 1].threshold)
        upper = volume if t.threshold is None else min(volume, float(t.threshold))
        parts.append(max(upper - lower, 0.0))
    return tier, parts


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_tier_attainment_matches_plain_python(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    s = Settlement(spark, folder)
    volume: dict[tuple, float] = {}
    for r in s.monthly.distinct().collect():
        if r.contract_uuid is not None and r.service_uuid is not None:
            k = (r.contract_uuid, r.service_uuid)
            volume[k] = volume.get(k, 0.0) + r.volume
    expected = []
    for d in s.valid_deals.collect():
        stored = d.client_to_partner is not None or d.partner_to_client is not None
        inbound = d.partner_to_client if stored else d.inbound
        if inbound is None:
            continue
        for rate in inbound.iot_rates:
            v = volume.get((d.contract_uuid, rate.uuid), 0.0)
            tier, parts = figures(v, rate.tiers, rate.back_to_first)
            expected.append((d.contract_uuid, rate.uuid, round(v, 6), tier, tuple(round(p, 6) for p in parts)))
    got = [(r.contract_uuid, r.term_uuid, round(r.volume_achieved, 6), r.tier_achieved,
            tuple(round(p, 6) for p in r.tier_achieved_volume)) for r in jobs.tier_attainment(spark, folder).collect()]
    assert sorted(got) == sorted(expected)
