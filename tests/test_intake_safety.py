"""Odd input to the intake: rows without a call type, broken text, new files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roamsettle.operators import matching
from roamsettle.plans.settlement import Settlement
from roamsettle.session import checkpoint_dir, require_utc
from roamsettle.sources import reports


def test_usage_without_a_service_type_is_matched(spark):
    # Made-up usage row: no call type and a country code that is not one.
    usage = spark.createDataFrame(
        [("s", "AAAAA", "BBBBB", None, False, True)],
        "sha_256_hash string, home_pmn_code string, visitor_pmn_code string, service_type string, "
        "destination_valid boolean, month_valid boolean")
    lookup = spark.createDataFrame(
        [("s", "AAAAA", "BBBBB", "c")], "sha_256_hash string, home_pmn_code string, visitor_pmn_code string, contract_uuid string")
    assert matching.eligible_usage(usage, lookup).count() == 1


def test_text_that_is_not_utf8_is_read(spark):
    kept = spark.createDataFrame([(0, bytearray("a,b\nM\u00fcller,1".encode("latin-1")))], "skip_rows int, content binary")
    row = reports.with_lines(kept).first()
    assert row["header_raw"] == ["a", "b"] and row["data_lines"] == ["M\ufffdller,1"]


def test_next_plan_sees_new_files(spark, small, tmp_path):
    landed = spark.read.parquet(f"{small}/landed_files.parquet")
    middle = landed.agg(F.percentile_approx(F.unix_timestamp("arrived_at"), 0.5)).first()[0]
    path = str(tmp_path / "landed")
    landed.where(F.unix_timestamp("arrived_at") <= middle).write.parquet(path)
    before = Settlement(spark, small, landed=spark.read.parquet(path)).usage.count()
    landed.where(F.unix_timestamp("arrived_at") > middle).write.mode("append").parquet(path)
    assert Settlement(spark, small, landed=spark.read.parquet(path)).usage.count() > before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_checkpoint_folder_is_the_one_in_use(spark):
    assert checkpoint_dir(spark) == spark.sparkContext._jsc.sc().getCheckpointDir().get()


def test_other_time_zones_are_refused(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        with pytest.raises(ValueError, match="UTC"):
            require_utc(spark)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
