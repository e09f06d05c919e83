"""Writing steps: ingests, upserts and retractions, read back from the store;
the continuous ingests must equal the batch ingest."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from roamsettle.operators import store
from roamsettle.plans import ingest
from roamsettle.plans.settlement import Settlement
from roamsettle.plans.stored import (ingest_files, retract_files, rows_ingested, settlement_tables, upsert_monthly,
                                     write_changes)
from roamsettle.sources.tables import read_table
from roamsettle.streaming.ingest import drain_listing, poll_folders

COLUMNS = ingest.ADDED_COLUMNS + ["org_name"]


@pytest.fixture(scope="module")
def batch_rows(spark, small):
    return sorted(tuple(r) for r in ingest.multi_feed_ingest(spark, small).select(*COLUMNS).collect())


def added(spark, folder, tables):
    before = read_table(spark, folder, "file_ledger")
    return sorted(tuple(r) for r in rows_ingested(tables, before).select(*COLUMNS).collect())


def stop_once():
    calls = []

    def stop():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("stopped on purpose")

    return stop


def test_stopped_ingest_is_repeated_and_a_rerun_adds_nothing(spark, small, tmp_path, batch_rows):
    tables = settlement_tables(spark, str(tmp_path), small)
    with pytest.raises(RuntimeError):
        ingest_files(spark, small, tables, before_switch=stop_once())
    assert added(spark, small, tables) == []
    assert ingest_files(spark, small, tables)
    assert added(spark, small, tables) == batch_rows
    assert tables.read("usage_rejects").count() > 0 and tables.read("contract_misses").count() > 0
    assert not ingest_files(spark, small, settlement_tables(spark, str(tmp_path), small))


def test_stream_equals_batch_after_restart(spark, small, tmp_path, batch_rows):
    tables, listing = settlement_tables(spark, str(tmp_path / "store"), small), str(tmp_path / "listing")
    landed = read_table(spark, small, "landed_files")
    middle = landed.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    landed.where(F.col("arrived_at") <= middle).write.parquet(listing)
    stop = stop_once()
    with pytest.raises(Exception, match="stopped on purpose"):
        drain_listing(spark, small, tables, listing, before_switch=stop)
    landed.where(F.col("arrived_at") > middle).write.mode("append").parquet(listing)
    drain_listing(spark, small, tables, listing, before_switch=stop)
    assert added(spark, small, tables) == batch_rows
    hashes = tables.read("file_ledger").join(read_table(spark, small, "file_ledger").select("uuid"), "uuid", "left_anti")
    assert hashes.groupBy("sha_256_hash").count().where("count > 1").isEmpty()


def test_landing_folders(spark, small, tmp_path, batch_rows):
    root = tmp_path / "landing root"
    last = {}
    for r in read_table(spark, small, "landed_files").orderBy("arrived_at").collect():
        last[r.path] = r
    for path, r in last.items():
        os.makedirs(os.path.dirname(f"{root}{path}"), exist_ok=True)
        with open(f"{root}{path}", "wb") as file:
            file.write(r.content)
        os.utime(f"{root}{path}", (r.arrived_at.timestamp(),) * 2)
    (root / "elsewhere").mkdir()
    tables = settlement_tables(spark, str(tmp_path / "store"), small)
    feeds = [r.org_name for r in read_table(spark, small, "feeds").select("org_name").collect()]
    assert poll_folders(spark, small, tables, str(root), feeds)
    latest = spark.createDataFrame(list(last.values()), read_table(spark, small, "landed_files").schema)
    assert {r[0] for r in added(spark, small, tables)} <= {r[0] for r in batch_rows}
    assert latest.count() >= tables.read("seen_files").count() > 0
    stored = added(spark, small, tables)
    assert not poll_folders(spark, small, tables, str(root))
    # A new name for an old content adds nothing; a file written anew is taken up.
    path = next(p for p, r in last.items() if r.length > 0 and "hub_north" in p and p.endswith(".csv") and "_MFS_" in p)
    content = last[path].content
    (root / path[1:]).with_name("COPY_MFS_PAY_202401_x.csv").write_bytes(content)
    assert not poll_folders(spark, small, tables, str(root))
    (root / path[1:]).write_bytes(bytes(content) + b"\n\n")
    assert poll_folders(spark, small, tables, str(root))
    assert set(stored) <= set(added(spark, small, tables))


def test_upsert_is_written_and_repeats_nothing(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    tables, plan = settlement_tables(spark, str(tmp_path), folder), Settlement(spark, folder)
    before = [tuple(r) for r in tables.read("monthly_facts").select(*store.MONTHLY_COLUMNS).collect()]
    changes = upsert_monthly(tables, plan)
    place = [store.MONTHLY_COLUMNS.index(c) for c in store.MONTHLY_KEY]
    key = lambda row: tuple(row[i] for i in place)
    new = [tuple(r) for r in changes.select(*store.MONTHLY_COLUMNS).collect()]
    written = {key(r) for r in new}
    expected = [r for r in before if key(r) not in written] + new
    after = [tuple(r) for r in tables.read("monthly_facts").select(*store.MONTHLY_COLUMNS).collect()]
    assert sorted(map(repr, after)) == sorted(map(repr, expected))
    # Stored rows are now met again: updates replace them in place, and "first" keeps them.
    twice = store.upsert_last(plan.upsert_source(), tables.read("monthly_facts"), files=plan.file_uuids)
    assert {r.action for r in twice.select("action").distinct().collect()} == {"update"}
    doubled = twice.withColumn("volume", F.col("volume") * 2).limit(5)
    with pytest.raises(RuntimeError):
        write_changes(tables, doubled, before_switch=stop_once())
    assert sorted(map(repr, (tuple(r) for r in tables.read("monthly_facts").select(*store.MONTHLY_COLUMNS).collect()))) \
        == sorted(map(repr, after))
    kept = store.upsert_first(plan.upsert_source(), tables.read("monthly_facts"), files=plan.file_uuids)
    assert {r.action for r in kept.select("action").distinct().collect()} == {"kept"}


@pytest.mark.parametrize("delete_links", [False, True])
def test_retraction_rewrites_four_tables(spark, data_dir, tmp_path, delete_links):
    folder = os.path.join(data_dir, "odd")
    tables = settlement_tables(spark, str(tmp_path), folder)
    old = {t: tables.read(t).collect() for t in ("file_ledger", "monthly_facts", "daily_facts", "subscriber_links")}
    gone = {r.uuid for r in old["file_ledger"] if r.org_name is None}
    retract_files(tables, read_table(spark, folder, "file_ledger").where("org_name IS NULL"), delete_links)
    rows = {t: sorted(map(repr, tables.read(t).collect())) for t in old}
    assert rows["file_ledger"] == sorted(repr(r) for r in old["file_ledger"] if r.uuid not in gone)
    lost = {}
    for table in ("monthly_facts", "daily_facts"):
        lost[table] = {r.uuid for r in old[table] if r.file_uuid in gone}
        assert rows[table] == sorted(repr(r) for r in old[table] if r.file_uuid not in gone) and lost[table]
    links = []
    for r in old["subscriber_links"]:
        daily, monthly = r.daily_uuid in lost["daily_facts"], r.monthly_uuid in lost["monthly_facts"]
        if not (delete_links and (daily or monthly)):
            links.append((r.uuid, None if daily else r.daily_uuid, None if monthly else r.monthly_uuid, r.imsi))
    assert sorted(map(repr, (tuple(r) for r in tables.read("subscriber_links").collect()))) == sorted(map(repr, links))
