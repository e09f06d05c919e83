"""The last-row-wins upsert checked against a plain-Python version built
from the prepared rows, the ledger and the stored monthly facts."""

from __future__ import annotations

import hashlib
import os

import pytest

from roamsettle.plans import jobs
from roamsettle.sources.tables import read_table


def new_file_uuid(sha: str) -> str:
    h = hashlib.sha256(f"file|{sha}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:32]}"


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_upsert_last_matches_plain_python(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    first: dict[str, tuple] = {}
    for r in read_table(spark, folder, "file_ledger").collect():
        cand = (r.uploaded_at, r.uuid)
        if r.sha_256_hash not in first or cand < first[r.sha_256_hash]:
            first[r.sha_256_hash] = cand
    target: dict[tuple, str] = {}
    for r in read_table(spark, folder, "monthly_facts").collect():
        k = (r.date, r.file_uuid, r.hpmn, r.vpmn, r.service_type)
        target[k] = min(target.get(k, r.uuid), r.uuid)
    best: dict[tuple, object] = {}
    for r in jobs.monthly_prepare(spark, folder).collect():
        if not r.accepted:
            continue
        fu = first[r.sha_256_hash][1] if r.sha_256_hash in first else new_file_uuid(r.sha_256_hash)
        k = (r.date, fu, r.hpmn, r.vpmn, r.service_type)
        if k not in best or (r.block, r.row_pos) > (best[k].block, best[k].row_pos):
            best[k] = r
    got = {(r.date, r.hpmn, r.vpmn, r.service_type, r.sha_256_hash): r for r in jobs.monthly_upsert(spark, folder).collect()}
    assert len(got) == len(best)
    for k, r in best.items():
        g = got[(k[0], k[2], k[3], k[4], r.sha_256_hash)]
        assert (g.volume, g.service_uuid, g.commitment_uuid, g.tap_uuid, g.contract_uuid) == \
            (r.volume, r.service_uuid, r.commitment_uuid, r.tap_uuid, r.contract_uuid)
        assert g.action == ("update" if k in target else "insert")
        if k in target:
            assert g.uuid == target[k]
    assert len({r.uuid for r in got.values()}) == len(got)
