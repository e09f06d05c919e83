"""Term matching checked against a nested loop over the contract terms in
list order, the plain statement of the first-match rule."""

from __future__ import annotations

import os

import pytest

from roamsettle.plans import jobs

DEST = {"sms", "voice_mo", "volte"}


def first(terms, service, home, visitor, dest):
    for t in terms:
        if (t.service == service and home in t.serving_party and visitor in t.served_party
                and (dest is None or t.destination in (dest, "all"))):
            return t
    return None


def ids(by_kind, service, home, visitor, dest):
    r = first(by_kind.get("iot_rate", []), service, home, visitor, dest)
    c = first(by_kind.get("commitment", []), service, home, visitor, dest)
    t = first(by_kind.get("tap_rate", []), service, home, visitor, dest)
    return [r.term_uuid if r else None, c.term_uuid if c else None,
            c.service_rate_uuid if c else None, t.term_uuid if t else None]


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_usage_match_is_first_match_in_list_order(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    terms: dict[str, dict[str, list]] = {}
    for t in sorted(jobs.deal_terms_flatten(spark, folder).collect(), key=lambda t: (t.term_pos, t.sr_pos)):
        terms.setdefault(t.contract_uuid, {}).setdefault(t.kind, []).append(t)
    lookup = {(r.sha_256_hash, r.home_pmn_code, r.visitor_pmn_code): r.contract_uuid
              for r in jobs.contract_lookup(spark, folder).collect()}
    month = {(r.sha_256_hash, r.row_pos, r.block): r.valid for r in jobs.month_normalize(spark, folder).collect()}
    dest = {(r.sha_256_hash, r.row_pos, r.block): (r.destination, r.valid)
            for r in jobs.destination_classify(spark, folder).collect()}
    expected = {}
    for u in jobs.usage_standardize(spark, folder).collect():
        key = (u.sha_256_hash, u.row_pos, u.block)
        h, v, st = u.home_pmn_code, u.visitor_pmn_code, u.service_type
        if not h or not v or not month[key]:
            continue
        contract = lookup.get((u.sha_256_hash, h, v))
        if contract is None:
            continue
        d, ok = dest.get(key, (None, True))
        if st in DEST and not ok:
            continue
        by_kind = terms.get(contract, {})
        if st in ("sms", "voice_mo"):
            expected[key] = ids(by_kind, st, h, v, d)
        elif st in ("data", "voice_mt"):
            expected[key] = ids(by_kind, st, h, v, None)
        elif st == "volte":
            own = ids(by_kind, "volte", h, v, d)
            data = ids(by_kind, "data", h, v, None)
            expected[key] = [a if a is not None else b for a, b in zip(own, data)]
        else:
            expected[key] = [None] * 4
    got = {(r.sha_256_hash, r.row_pos, r.block): [r.service_uuid, r.commitment_uuid, r.service_rate_uuid, r.tap_uuid]
           for r in jobs.usage_match(spark, folder).collect()}
    assert got.keys() == expected.keys()
    bad = [(k, got[k], expected[k]) for k in got if got[k] != expected[k]]
    assert not bad, bad[:3]
