"""Corrected reports: what they change, and the tables after them."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest
from roamsettle.operators import store
from roamsettle.plans.settlement import Settlement
from roamsettle.plans.stored import correct_reports, ingest_files, settlement_tables
from roamsettle.sources import landing

SCHEMA = "path string, name string, org_name string, arrived_at timestamp, length long, content binary"


@pytest.fixture(scope="module")
def corrected(spark, small, tmp_path_factory):
    """The stored listing, where three new reports came again with made-up
    corrections: one with other figures, one corrected and put back, one whose
    first version also lies under another path."""
    s = Settlement(spark, small)
    new = landing.file_dedup(s.landed, s.feeds, s.ledger).join(s.usage.select("path").distinct(), "path", "left_semi")
    chosen = {r.path for r in new.orderBy("path").limit(3).collect()}
    listed = [tuple(r) for r in s.landed.select("path", "name", "org_name", "arrived_at", "length", "content").collect()]
    firsts = sorted({r[0]: r for r in listed if r[0] in chosen}.values())
    more = []
    for n, (path, name, org, at, length, content) in enumerate(firsts):
        lines = bytes(content).rstrip(b"\r\n").split(b"\n")
        shorter = b"\n".join(lines[:-1] + [lines[-2]])     # the last row gives way to a repeated one
        again = [shorter, shorter, bytes(content)] if n == 1 else [shorter]
        more += [(path, name, org, at + timedelta(days=d + 1), len(c), c) for d, c in enumerate(again)]
        if n == 2:
            more.append((path + ".copy", name, org, at + timedelta(hours=1), length, content))
    folder = tmp_path_factory.mktemp("corrected")
    for part, listing in {"before": listed, "after": listed + more}.items():
        spark.createDataFrame(listing, SCHEMA).write.parquet(str(folder / part))
    read = lambda part: landing.identified(spark.read.parquet(str(folder / part)))
    return firsts, more, read


def test_tables_hold_the_current_versions(spark, small, corrected, tmp_path):
    firsts, more, read = corrected
    tables = settlement_tables(spark, str(tmp_path / "corrected"), small)
    ingest_files(spark, small, tables, landed=read("before"))
    plan = Settlement(spark, small, landed=read("after"))
    correct_reports(spark, small, tables, plan)
    # The same tables as if only the versions that now lie there had ever come.
    direct = settlement_tables(spark, str(tmp_path / "direct"), small)
    current = plan.landed.join(plan.versions.where("replaced_at IS NULL"), "row_id", "left_semi")
    ingest_files(spark, small, direct, landed=current)
    facts = lambda t: sorted(map(repr, t.read("monthly_facts").select(*store.MONTHLY_COLUMNS).collect()))
    files = lambda t: sorted(r.sha_256_hash for r in t.read("file_ledger").collect())
    assert files(tables) == files(direct)
    assert facts(tables) == facts(direct)
    version = tables.version
    correct_reports(spark, small, tables, Settlement(spark, small, landed=read("after")))
    assert tables.version == version
