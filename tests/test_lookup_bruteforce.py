"""Contract lookup checked against a plain loop over the deals of each pair."""

from __future__ import annotations

import os

import pytest

from roamsettle.plans import jobs
from roamsettle.sources.tables import read_table


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_lookup_is_latest_covering_valid_deal(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    valid = {r.contract_uuid for r in jobs.deal_validation_report(spark, folder).collect() if r.valid}
    periods = {r.contract_uuid: (r.start_period, r.end_period) for r in jobs.deal_parse(spark, folder).collect()}
    deals: dict[tuple, set] = {}
    for r in read_table(spark, folder, "deals").select("contract_uuid", "hpmn", "vpmn").collect():
        deals.setdefault((r.hpmn, r.vpmn), set()).add(r.contract_uuid)
    got = {(r.sha_256_hash, r.home_pmn_code, r.visitor_pmn_code): r.contract_uuid
           for r in jobs.contract_lookup(spark, folder).collect()}
    pairs = {(r.sha_256_hash, r.home_pmn_code, r.visitor_pmn_code): r.ref_month
             for r in jobs.pair_reference_month(spark, folder).collect()}
    assert got.keys() == pairs.keys()
    for key, ref in pairs.items():
        candidates = [c for c in deals.get(key[1:], set())
                      if c in valid and periods[c][0] <= ref <= periods[c][1]]
        best = min(candidates, key=lambda c: (-periods[c][0].timestamp(), c)) if candidates else None
        assert got[key] == best, key
