"""One report and one contract end to end: reshape, lookup, matching, the
three upsert modes and the per-contract volume sums, against values worked
out by hand. All rows, names and identifiers are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from roamsettle.operators import store, volumes
from roamsettle.plans.settlement import Settlement
from roamsettle.sources.tables import read_table

REPORT = """Monthly report
TADIG,Country,CallMonth,Currency,Call Type,Called Country ISO Code,No. IMSI,MOC Telephony - Charge (excl. tax),MOC Telephony - Duration(min) charged,MOC SMS - Charge (excl. tax),MOC SMS - No. Records,GPRS - Charge (excl. tax),GPRS - Volume(KB) charged
FRABB,France,202505,EUR,Voice MO,FRA,3,10.0,100,,,,
FRABB,France,202505,EUR,Voice MO,USA,2,4.0,20,,,,
FRABB,France,202505,EUR,SMS MO,FRA,5,,,1.5,30,,
FRABB,France,202505,EUR,GPRS,FRA,7,,,,,8.0,2048
FRABB,France,202505,EUR,VoLTE,FRA,1,,,,,2.0,512
FRABB,France,202505,EUR,Fax,FRA,1,0.5,5,,,,
FRABB,France,202505,EUR,Voice MT,FRA,1,0,9,,,,
"""

ID = "00000000-0000-4000-8000-{:012d}"
R1, R2, R3, C1, S1, T1, CONTRACT = (ID.format(i) for i in range(1, 8))


def term(**kw):
    base = {"serving_party": ["GBRAA"], "served_party": ["FRABB"]}
    base.update(kw)
    return base


def tiers():
    return [{"rate": 0.1, "rate_unit": 1.0, "rate_type": "minutes", "charge_unit": 1.0,
             "charge_type": "minutes", "threshold": None, "threshold_type": None}]


DEAL = {
    "contract_period": {"start_period": "2025-01-01T00:00:00Z", "end_period": "2025-12-31T23:59:59Z"},
    "contract_template_uuid": "uploaded_contract", "client_uuid": ID.format(100), "partner_uuid": ID.format(101),
    "laterality": "unilateral", "addendums": [],
    "inbound": {
        "currency_code": "EUR", "tax": False, "tap_rate_currency_code": "EUR",
        "iot_rates": [
            term(uuid=R1, model_type="structured", service="voice_mo", destination="home", back_to_first=False, tiers=tiers()),
            term(uuid=R2, model_type="structured", service="voice_mo", destination="local", back_to_first=False, tiers=tiers()),
            term(uuid=R3, model_type="structured", service="data", destination="all", back_to_first=False, tiers=tiers()),
        ],
        "commitments": [term(uuid=C1, commitment_type="financial", destination="all", amount=100.0, service_rates=[
            {"uuid": S1, "service": "data", "rate": 0.01, "rate_unit": 1.0, "rate_type": "MB"}])],
        "tap_rates": [term(uuid=T1, model_type="tap_rate", service="voice_mo", destination="all", rate=0.5,
                           rate_unit=1.0, rate_type="minutes", charge_unit=1.0, charge_type="minutes")],
    },
}


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("worked"))
    given = os.path.join(data_dir, "sf0.001")
    read_table(spark, given, "feeds").write.parquet(f"{out}/feeds.parquet")
    content = REPORT.encode()
    arrived = dt.datetime(2025, 6, 3, 8, 0, 0)
    spark.createDataFrame(
        [("/landing/hub_north/GBRAA_MFS_PAY_202505.csv", "GBRAA_MFS_PAY_202505.csv", "hub_north", arrived,
          len(content), bytearray(content))],
        "path string, name string, org_name string, arrived_at timestamp, length long, content binary",
    ).write.parquet(f"{out}/landed_files.parquet")
    spark.createDataFrame([("France", "FRA"), ("United States", "USA")], "alias string, iso3 string") \
        .write.parquet(f"{out}/country_names.parquet")
    spark.createDataFrame([(CONTRACT, "GBRAA", "FRABB", arrived, json.dumps(DEAL))],
                          "contract_uuid string, hpmn string, vpmn string, updated_at timestamp, deal_json string") \
        .write.parquet(f"{out}/deals.parquet")
    spark.createDataFrame([], "uuid string, sha_256_hash string, uploaded_at timestamp, org_name string") \
        .write.parquet(f"{out}/file_ledger.parquet")
    read_table(spark, given, "monthly_facts").limit(0).write.parquet(f"{out}/monthly_facts.parquet")
    return out


def test_long_usage_and_matches(spark, folder):
    s = Settlement(spark, folder)
    got = {(r.row_pos, r.service_type): (r.volume_charged, r.destination, r.service_uuid, r.commitment_uuid,
                                         r.service_rate_uuid, r.tap_uuid)
           for r in s.matched.collect()}
    assert got == {
        (1, "voice_mo"): (100.0, "home", R1, None, None, T1),
        (2, "voice_mo"): (20.0, "local", R2, None, None, T1),
        (3, "sms"): (30.0, "home", None, None, None, None),
        (4, "data"): (2048.0, "home", R3, C1, S1, None),
        (5, "volte"): (512.0, "home", R3, C1, S1, None),
        (6, "fax"): (5.0, "home", None, None, None, None),
    }
    assert s.usage.where(F.col("row_pos") == 7).count() == 0
    assert s.rejects.count() == 0


def sums(rows):
    facts = rows.withColumn("contract_uuid", F.lit(CONTRACT))
    rate = {r.service_uuid: r.volume for r in volumes.volume_by(facts, "service_uuid").collect()}
    commit = {r.commitment_uuid: r.volume for r in volumes.volume_by(facts, "commitment_uuid").collect()}
    tap = {r.tap_uuid: r.volume for r in volumes.volume_by(facts, "tap_uuid").collect()}
    free = {r.service_type: r.volume for r in volumes.volume_uncontracted(facts).collect()}
    return rows.count(), rate, commit, tap, free


@pytest.mark.parametrize("mode,expected", [
    (store.upsert_last, (5, {R2: 20.0, R3: 2560.0}, {C1: 2560.0}, {T1: 20.0}, {"fax": 5.0, "sms": 30.0})),
    (store.upsert_first, (5, {R1: 100.0, R3: 2560.0}, {C1: 2560.0}, {T1: 100.0}, {"fax": 5.0, "sms": 30.0})),
    (store.upsert_sum, (6, {R1: 100.0, R2: 20.0, R3: 2560.0}, {C1: 2560.0}, {T1: 120.0}, {"fax": 5.0, "sms": 30.0})),
])
def test_upsert_modes(spark, folder, mode, expected):
    s = Settlement(spark, folder)
    rows = mode(s.upsert_source(), s.monthly).drop("contract_uuid")
    assert sums(rows) == expected
    assert {r.action for r in rows.collect()} == {"insert"}
