"""Reshaping wide operator reports into long usage rows.

A report row holds up to a dozen service blocks side by side. Column
positions are resolved once per file from its normalised header (the presence
of a column changes how a report is read), then every data row is turned into
one row per charged block with a generator. All of it is narrow: the only
join is a broadcast lookup of the small country-alias table.

Long usage columns: ``date, currency_code, home_country, destination_country,
called_country_code, home_pmn_code, visitor_pmn_code, service_type,
volume_charged, volume_chargeable, imsi_used, charge_excluding_tax,
charge_including_tax, pct_of_total_charge``, keyed by
``(sha_256_hash, row_pos, block)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamsettle.functions.columns import (
    ISO3_PATTERN, cell, first_present, lenient_double, lenient_int, month_start,
    service_type_of, strip_ws,
)
from roamsettle.sources.reports import explode_rows, once

# Default partner-code columns, tried in this order after the configured one.
PARTNER_COLUMNS = ["tadig", "hplmn_operator_id", "vplmn_operator_id"]

# Service types matched against contract terms.
MATCHED_SERVICES = ["voice_mo", "voice_mt", "sms", "data", "volte"]

# Service types whose matching depends on the call destination.
DESTINATION_SERVICES = ["sms", "voice_mo", "volte"]

LONG_COLUMNS = [
    "date", "currency_code", "home_country", "destination_country", "called_country_code",
    "home_pmn_code", "visitor_pmn_code", "service_type", "volume_charged", "volume_chargeable",
    "imsi_used", "charge_excluding_tax", "charge_including_tax", "pct_of_total_charge",
]


def _pos(header: Column, name: Column | str) -> Column:
    n = F.lit(name) if isinstance(name, str) else name
    return F.coalesce(F.array_position(header, n), F.lit(0)).cast("int")


def with_layout(files: DataFrame) -> DataFrame:
    """Resolve, per file, the 1-based header positions the reshape reads
    (0 when a column is absent), including one struct per service block."""
    h = F.col("header")
    maps = F.col("service_mappings")
    configured = F.get(F.filter(F.transform(maps, lambda m: m["pmn_code_col"]), lambda x: x.isNotNull()), 0)
    partner_col = first_present(h, [configured, F.col("partner_column"), *PARTNER_COLUMNS])
    called_col = F.coalesce(F.get(maps, 0)["called_country_col"], F.lit("called_country_iso_code"))

    def block(m: Column, i: Column) -> Column:
        label = F.coalesce(m["label_column"], F.lit("call_type"))
        return F.struct(
            i.cast("int").alias("block"),
            m["service_name"].alias("service_name"),
            _pos(h, label).alias("p_label"),
            _pos(h, m["charge_excl_tax_col"]).alias("p_excl"),
            _pos(h, m["charge_incl_tax_col"]).alias("p_incl"),
            _pos(h, m["volume_charged_col"]).alias("p_vol"),
            _pos(h, m["volume_chargeable_col"]).alias("p_volc"),
        )

    return once(
        files,
        p_call=_pos(h, "call_type"),
        p_iso3=_pos(h, "country_iso3"),
        p_country=_pos(h, "country"),
        partner_column_used=partner_col,
        p_partner=_pos(h, partner_col),
        p_month=_pos(h, "callmonth"),
        p_currency=_pos(h, "currency"),
        p_called=_pos(h, called_col),
        p_imsi=_pos(h, "no_imsi"),
        p_pct=_pos(h, "_of_total_charge"),
        blocks=F.coalesce(F.transform(maps, block), F.array()),
    )


def alias_table(countries: DataFrame) -> DataFrame:
    """Country aliases keyed by their trimmed, lower-cased spelling. Should
    two spellings collide, the smallest code is taken so the lookup stays
    one-to-one."""
    return (
        countries.select(F.lower(strip_ws("alias")).alias("_country_key"), "iso3")
        .groupBy("_country_key").agg(F.min("iso3").alias("_alias_iso3"))
    )


def report_rows(files: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per (file, row_pos) with every row-level value resolved:
    call type and service type, country and its code, partner code, home and
    visitor codes, month text, currency, called country, subscriber count and
    charge share. ``fields`` and ``blocks`` are kept for the block step."""
    laid = with_layout(files).drop("header_raw", "header", "service_mappings")
    rows = explode_rows(laid)
    fields = F.col("fields")
    country_cell = F.when(F.col("p_iso3") > 0, cell(fields, F.col("p_iso3"))).when(
        F.col("p_country") > 0, cell(fields, F.col("p_country")))
    lookup_key = F.when((F.col("p_iso3") == 0) & (F.col("p_country") > 0),
                        F.lower(strip_ws(cell(fields, F.col("p_country")))))
    partner = F.when(F.col("p_partner") > 0, cell(fields, F.col("p_partner")))
    owner = F.col("owner_token")
    ft = F.col("file_type")
    rows = rows.select(
        "*",
        F.when(F.col("p_call") > 0, cell(fields, F.col("p_call"))).alias("call_type"),
        country_cell.alias("country"),
        lookup_key.alias("_country_key"),
        partner.alias("partner_code"),
        F.when(ft == "home", owner).when(ft == "visiting", partner).alias("home_pmn_code"),
        F.when(ft == "home", partner).when(ft == "visiting", owner).alias("visitor_pmn_code"),
        cell(fields, F.col("p_month")).alias("date"),
        cell(fields, F.col("p_currency")).alias("currency_code"),
        cell(fields, F.col("p_called")).alias("destination_country"),
        F.coalesce(lenient_int(cell(fields, F.col("p_imsi"))), F.lit(0)).alias("imsi_used"),
        F.coalesce(lenient_double(cell(fields, F.col("p_pct"))), F.lit(0.0)).alias("pct_of_total_charge"),
    )
    joined = rows.join(alias_table(countries), "_country_key", "left")
    return joined.select(
        "*",
        F.when(F.col("p_iso3") > 0, F.col("country")).otherwise(F.col("_alias_iso3")).alias("home_country"),
        F.col("destination_country").alias("called_country_code"),
        service_type_of(F.col("call_type")).alias("row_service_type"),
    ).drop("_country_key", "_alias_iso3")


def block_rows(rows: DataFrame) -> DataFrame:
    """One row per (file, row_pos, block) for every block whose tax-exclusive
    charge column is in the file's header, with the measures read leniently
    (0 for anything unreadable)."""
    b = rows.select("*", F.inline("blocks")).where(F.col("p_excl") > 0)
    fields = F.col("fields")

    def num(p: str) -> Column:
        return F.coalesce(lenient_double(cell(fields, F.col(p))), F.lit(0.0))

    excl = num("p_excl")
    return b.select(
        "*",
        excl.alias("charge_excluding_tax"),
        F.when(F.col("p_incl") > 0, num("p_incl")).otherwise(excl).alias("charge_including_tax"),
        num("p_vol").alias("volume_charged"),
        num("p_volc").alias("volume_chargeable"),
        F.when(F.col("p_label") > 0, service_type_of(cell(fields, F.col("p_label"))))
        .otherwise(F.col("service_name")).alias("service_type"),
    ).drop("fields", "blocks")


def charged(blocks: DataFrame) -> DataFrame:
    """Keep service rows with a non-zero charge (credits stay, free usage goes)."""
    return blocks.where((F.col("charge_excluding_tax") != 0) | (F.col("charge_including_tax") != 0))


def long_usage(files: DataFrame, countries: DataFrame) -> DataFrame:
    """Charged long usage rows with file context (org_name, path, names) kept
    beside the 14 usage columns."""
    return charged(block_rows(report_rows(files, countries)))


def with_month(usage: DataFrame) -> DataFrame:
    """Add ``month`` (first of the month, UTC) and ``month_valid``."""
    m = month_start(F.col("date"))
    return usage.withColumn("month", m).withColumn("month_valid", m.isNotNull())


def destination_of(home_country: Column, destination_country: Column, called: Column) -> tuple[Column, Column]:
    """(destination, valid): home when the called country is the home
    country, else local when it is the visited country, else international.
    All three codes must be three upper-case letters."""
    ok = (
        F.coalesce(home_country.rlike(ISO3_PATTERN), F.lit(False))
        & F.coalesce(destination_country.rlike(ISO3_PATTERN), F.lit(False))
        & F.coalesce(called.rlike(ISO3_PATTERN), F.lit(False))
    )
    dest = (
        F.when(~ok, F.lit(None).cast("string"))
        .when(home_country == called, F.lit("home"))
        .when(destination_country == called, F.lit("local"))
        .otherwise(F.lit("international"))
    )
    return dest, ok


def with_destination(usage: DataFrame) -> DataFrame:
    dest, ok = destination_of(F.col("home_country"), F.col("destination_country"), F.col("called_country_code"))
    return usage.withColumn("destination", dest).withColumn("destination_valid", ok)


def unknown_countries(rows: DataFrame) -> DataFrame:
    """Country spellings the alias table cannot resolve, with the number of
    report rows and distinct files that use each."""
    return (
        rows.where((F.col("p_iso3") == 0) & (F.col("p_country") > 0)
                   & F.col("country").isNotNull() & F.col("home_country").isNull())
        .groupBy("country")
        .agg(F.count("*").alias("rows"), F.countDistinct("sha_256_hash").alias("files"))
    )
