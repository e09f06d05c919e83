"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roamsettle.functions.columns import (
    clean_header, lenient_double, lenient_int, month_start, service_type_of,
)
from roamsettle.operators.usage import destination_of
from roamsettle.sources.reports import split_fields


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_clean_header(spark):
    raw = ["MOC SMS - No. Records", "% of Total Charge", "  Call Type ", "GPRS - Volume(KB) charged",
           "Pays d'émission", None]
    assert one_col(spark, raw, clean_header) == [
        "moc_sms__no_records", "_of_total_charge", "__call_type_", "gprs__volumekb_charged",
        "pays_démission", None]
    once = one_col(spark, raw, clean_header)
    assert one_col(spark, once, clean_header) == once


def test_service_type(spark):
    raw = ["Voice MO", " Voice MO ", "GPRS", "gprs", "SMS MO", "SMS-MO", "sms", "VoLTE", "", None]
    assert one_col(spark, raw, service_type_of) == [
        "voice_mo", "_voice_mo_", "data", "data", "sms", "sms-mo", "sms", "volte", "", None]


def test_lenient_numbers(spark):
    raw = [" 12.5 ", "-3.30", "1e3", "n/a", "1,234.50", "", None, "+7", ".5"]
    assert one_col(spark, raw, lenient_double) == [12.5, -3.3, 1000.0, None, None, None, None, 7.0, 0.5]
    ints = [" 42 ", "unknown", "3.7", "99999999999", "-5"]
    assert one_col(spark, ints, lenient_int) == [42, None, None, None, -5]


def test_month_start(spark):
    ok = ["202505", "2025-05-17", "20250517", " 202501 ", "2025-05-31T23:30:00-05:00", "2024-02-29"]
    bad = ["202513", "2025-05", None, "20250230", "usd", "2023-02-29"]
    got = one_col(spark, ok + bad, month_start)
    assert got[:6] == [dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 1), dt.datetime(2025, 5, 1),
                       dt.datetime(2025, 1, 1), dt.datetime(2025, 5, 1), dt.datetime(2024, 2, 1)]
    assert got[6:] == [None] * 6


def test_split_fields(spark):
    # Made-up report lines for the test, with quoted commas and doubled quotes.
    lines = ['a,b,,c', 'ITAX3,"Italy Mobile X3, Ltd",Italy', '"say ""hi""",x', '', 'a,', '"",z',
             ',ITA,202302', ',,x,']
    got = one_col(spark, lines, split_fields)
    assert got == [["a", "b", "", "c"], ["ITAX3", "Italy Mobile X3, Ltd", "Italy"],
                   ['say "hi"', "x"], [""], ["a", ""], ["", "z"], ["", "ITA", "202302"], ["", "", "x", ""]]


def test_destination(spark):
    df = spark.createDataFrame(
        [("FRA", "FRA", "FRA"), ("FRA", "USA", "USA"), ("FRA", "USA", "DEU"), ("fra", "FRA", "FRA"),
         ("FRA", "GB", "GB"), (None, "FRA", "FRA")], "h string, v string, c string")
    d, ok = destination_of(F.col("h"), F.col("v"), F.col("c"))
    got = [(r[0], r[1]) for r in df.select(d, ok).collect()]
    assert got == [("home", True), ("local", True), ("international", True), (None, False),
                   (None, False), (None, False)]
