"""The reshape checked against a plain-Python version of the same rules,
written independently with the csv module and loops over every file."""

from __future__ import annotations

import csv
import os
import re

import duckdb
import pytest

from roamsettle.plans import jobs

NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INTEGER = re.compile(r"^[+-]?\d+$")
PAD = " \t\n\r\f\v "


def rows(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    return con.execute(f"SELECT * FROM read_parquet('{os.path.join(folder, table + '.parquet')}')").df().to_dict("records")


def clean(name: str) -> str:
    return re.sub(r"[^\w\s]", "", name).replace(" ", "_").strip().lower()


def num(text):
    if text is None:
        return 0.0
    t = text.strip(PAD)
    return float(t) if NUMBER.match(t) else 0.0


def service(label):
    if label is None:
        return None
    s = label.lower().replace(" ", "_")
    return "data" if s == "gprs" else "sms" if s.startswith("sms_") else s


def expected_usage(folder: str) -> list[tuple]:
    feeds = {f["org_name"]: f for f in rows(folder, "feeds")}
    aliases: dict[str, str] = {}
    for a in rows(folder, "country_names"):
        key = a["alias"].strip().lower()
        aliases[key] = min(aliases.get(key, a["iso3"]), a["iso3"])
    kept: dict[str, dict] = {}
    import hashlib
    for f in rows(folder, "landed_files"):
        feed = feeds.get(f["org_name"])
        if feed is None or f["length"] <= 0 or not f["name"].lower().endswith(".csv"):
            continue
        if not re.fullmatch(feed["file_pattern"], f["name"]):
            continue
        h = hashlib.sha256(bytes(f["content"])).hexdigest()
        if h not in kept or (f["arrived_at"], f["path"]) < (kept[h]["arrived_at"], kept[h]["path"]):
            kept[h] = f
    out = []
    for h, f in kept.items():
        feed = feeds[f["org_name"]]
        lines = [x[:-1] if x.endswith("\r") else x for x in bytes(f["content"]).decode("utf-8", "replace").split("\n")]
        skip = int(feed["skip_rows"])
        if len(lines) <= skip:
            continue
        header = [clean(x) for x in next(csv.reader([lines[skip]]))]
        maps = list(feed["service_mappings"]) if feed["service_mappings"] is not None else []

        def pos(name):
            return header.index(name) if name is not None and name in header else None

        configured = next((m["pmn_code_col"] for m in maps if m["pmn_code_col"] is not None), None)
        partner_col = next((c for c in [configured, feed["partner_column"], "tadig", "hplmn_operator_id",
                                        "vplmn_operator_id"] if c is not None and c in header), None)
        called_col = (maps[0]["called_country_col"] if maps and maps[0]["called_country_col"] else
                      "called_country_iso_code")
        parts = f["name"].split("_")
        owner = parts[feed["owner_position"]] if feed["owner_position"] < len(parts) else None
        ftype = ("home" if re.search(feed["home_pattern"], f["name"]) else
                 "visiting" if re.search(feed["visiting_pattern"], f["name"]) else "unknown")
        data = [x for x in lines[skip + 1:] if x != ""]
        for row_pos, line in enumerate(data, start=1):
            fields = next(csv.reader([line])) if line else [""]

            def cell(name):
                p = pos(name)
                if p is None or p >= len(fields) or fields[p] == "":
                    return None
                return fields[p]

            partner = cell(partner_col) if partner_col else None
            home, visitor = {"home": (owner, partner), "visiting": (partner, owner)}.get(ftype, (None, None))
            if pos("country_iso3") is not None:
                hc = cell("country_iso3")
            elif pos("country") is not None:
                c = cell("country")
                hc = aliases.get(c.strip().lower()) if c is not None else None
            else:
                hc = None
            imsi_t = (cell("no_imsi") or "").strip(PAD)
            imsi = int(imsi_t) if INTEGER.match(imsi_t) and -2**31 <= int(imsi_t) < 2**31 else 0
            for block, m in enumerate(maps):
                if pos(m["charge_excl_tax_col"]) is None:
                    continue
                excl = num(cell(m["charge_excl_tax_col"]))
                incl = num(cell(m["charge_incl_tax_col"])) if pos(m["charge_incl_tax_col"]) is not None else excl
                if excl == 0 and incl == 0:
                    continue
                label = m["label_column"] or "call_type"
                st = service(cell(label)) if pos(label) is not None else m["service_name"]
                out.append((h, row_pos, block, cell("callmonth"), cell("currency"), hc, cell(called_col),
                            cell(called_col), home, visitor, st, round(num(cell(m["volume_charged_col"])), 6),
                            round(num(cell(m["volume_chargeable_col"])), 6), imsi, round(excl, 6), round(incl, 6),
                            round(num(cell("_of_total_charge")), 6)))
    return sorted(out, key=lambda r: (r[0], r[1], r[2]))


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_usage_standardize_matches_plain_python(spark, data_dir, sub):
    folder = os.path.join(data_dir, sub)
    if not os.path.isdir(folder):
        pytest.skip("no such folder")
    got = sorted(
        (r.sha_256_hash, r.row_pos, r.block, r.date, r.currency_code, r.home_country, r.destination_country,
         r.called_country_code, r.home_pmn_code, r.visitor_pmn_code, r.service_type, round(r.volume_charged, 6),
         round(r.volume_chargeable, 6), r.imsi_used, round(r.charge_excluding_tax, 6),
         round(r.charge_including_tax, 6), round(r.pct_of_total_charge, 6))
        for r in jobs.usage_standardize(spark, folder).collect())
    exp = expected_usage(folder)
    assert len(got) == len(exp)
    diffs = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diffs, diffs[:3]
