"""Jobs whose result plain SQL can state, compared with that SQL in DuckDB
over the same tables (the smallest scale and the folder of odd rows)."""

from __future__ import annotations

import os

import pytest

from helpers import duck, same_rows
from roamsettle.operators import store, volumes
from roamsettle.plans import jobs
from roamsettle.sources import landing

CASES = {
    "file_fingerprint": landing.FILE_FINGERPRINT_SQL,
    "file_discovery": landing.FILE_DISCOVERY_SQL,
    "file_dedup": landing.FILE_DEDUP_SQL,
    "duplicate_files": landing.DUPLICATE_FILES_SQL,
    "ledger_lookup": landing.LEDGER_LOOKUP_SQL,
    "volume_by_rate": volumes.VOLUME_BY_RATE_SQL,
    "volume_by_commitment": volumes.VOLUME_BY_COMMITMENT_SQL,
    "volume_by_tap_rate": volumes.VOLUME_BY_TAP_RATE_SQL,
    "volume_uncontracted": volumes.VOLUME_UNCONTRACTED_SQL,
    "contract_volume_report": volumes.CONTRACT_VOLUME_REPORT_SQL,
    "pair_service_monthly_totals": volumes.PAIR_SERVICE_MONTHLY_TOTALS_SQL,
    "contract_records": volumes.CONTRACT_RECORDS_SQL,
    "distinct_subscribers": volumes.DISTINCT_SUBSCRIBERS_SQL,
    "referential_check": store.REFERENTIAL_CHECK_SQL,
    "file_retract": store.FILE_RETRACT_SQL,
    "file_name_metadata": landing.FILE_NAME_METADATA_SQL,
    "record_conform": store.RECORD_CONFORM_SQL,
}


def folders(data_dir: str) -> list[str]:
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name):
    for folder in folders(data_dir):
        got, exp = same_rows(getattr(jobs, name)(spark, folder), duck(folder, CASES[name]))
        assert got == exp, f"{name} differs on {folder}"


def test_approx_subscribers_close_to_exact(spark, data_dir):
    for folder in folders(data_dir):
        exact = {(r.hpmn, r.vpmn, r.date): r.subscribers for r in jobs.distinct_subscribers(spark, folder).collect()}
        approx = {(r.hpmn, r.vpmn, r.date): r.subscribers
                  for r in jobs.distinct_subscribers_approx(spark, folder).collect()}
        assert exact.keys() == approx.keys()
        for k, n in exact.items():
            if n <= 10:
                assert abs(approx[k] - n) <= 1
            else:
                assert abs(approx[k] - n) <= 0.05 * n


def test_rate_plus_uncontracted_is_total(spark, small):
    from pyspark.sql import functions as F
    from roamsettle.sources.tables import read_table
    facts = read_table(spark, small, "monthly_facts").distinct().where(F.col("contract_uuid").isNotNull())
    total = {r.contract_uuid: r.v for r in facts.groupBy("contract_uuid").agg(F.sum("volume").alias("v")).collect()}
    covered = dict.fromkeys(total, 0.0)
    for r in jobs.volume_by_rate(spark, small).collect():
        covered[r.contract_uuid] += r.volume
    for r in jobs.volume_uncontracted(spark, small).collect():
        covered[r.contract_uuid] += r.volume
    for c, v in total.items():
        assert covered[c] == pytest.approx(v)
