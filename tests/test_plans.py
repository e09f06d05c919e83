"""Plan shape: the reports are scanned once for the reshape, and no plan
evaluates Python per row or builds a cartesian product."""

from __future__ import annotations

import re

from roamsettle.operators import store
from roamsettle.plans import ingest, jobs
from roamsettle.plans.settlement import Settlement

FORBIDDEN = re.compile(r"BatchEvalPython|ArrowEvalPython|CartesianProduct|BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_unpivot_scans_reports_once(spark, small):
    plan = physical(Settlement(spark, small).blocks)
    assert len(re.findall(r"FileScan parquet [^\n]*landed_files", plan)) == 1
    assert not FORBIDDEN.search(plan)


def test_file_bytes_are_not_shuffled(spark, small):
    for df in (Settlement(spark, small).blocks, Settlement(spark, small).files, jobs.file_dedup(spark, small)):
        plan = physical(df)
        assert not re.findall(r"(?:Exchange|Sort|Aggregate)[^\n]*content#", plan)


def test_monthly_table_is_filtered_where_it_lies(spark, tmp_path):
    plan = Settlement(spark, str(tmp_path), ledger=spark.createDataFrame(
        [("known", "a", None)], "uuid string, sha_256_hash string, uploaded_at timestamp"))
    plan.usage = spark.createDataFrame([("a",), ("a",), ("b",)], "sha_256_hash string")
    spark.createDataFrame([("known", 1.0), ("other", 2.0)], "file_uuid string, volume double").write.parquet(f"{tmp_path}/facts")
    touched = store.touched_target(spark.read.parquet(f"{tmp_path}/facts"), plan.file_uuids)
    assert not re.search(r"SortMergeJoin|ShuffledHashJoin", physical(touched))
    assert [tuple(r) for r in touched.collect()] == [("known", 1.0)]


def test_usage_stays_in_place_when_terms_are_matched(spark, small):
    plan = physical(Settlement(spark, small).matched)
    assert "BroadcastHashJoin" in plan and not re.search(r"SortMergeJoin|ShuffledHashJoin", plan)


def test_pipeline_plans_stay_in_the_jvm(spark, small):
    for df in (jobs.usage_match(spark, small), jobs.monthly_upsert(spark, small),
               ingest.multi_feed_ingest(spark, small), jobs.contract_volume_report(spark, small),
               jobs.tier_attainment(spark, small), jobs.deal_validation_report(spark, small)):
        assert not FORBIDDEN.search(physical(df))


def test_counts_do_not_depend_on_partitioning(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        counts = []
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            counts.append(sorted((r.contract_uuid, r.kind, r.ref, round(r.volume, 6), r.rows)
                                 for r in jobs.contract_volume_report(spark, small).collect()))
        assert counts[0] == counts[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
