"""Texts rearranged with the middle last, against a plain-Python version."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roamsettle.llm.fill_middle import fill_middle, restored

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb\n", "é\n漢字\n😀 end", "has <S> inside\nx\n", "ends in <\nand <\n",
         "\r\n\x0b\n", "line\n" * 3000, "x" * 100_000, *["word é\n" * n + "tail" for n in range(30)]]
UNIT = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s)."}


def expected(doc_id, text, unit, percent):
    text = text or ""
    units = re.findall(UNIT[unit], text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return len(units), "spm", prefix, middle, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", prefix, middle, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit,percent", [("line", 100), ("character", 60)])
def test_equals_plain_python(spark, unit, percent):
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(TEXTS)], "doc_id int, text string, output string")
    made = fill_middle(docs, unit, percent).withColumn("back", restored(F.col("output"), F.col("form")))
    rows = {r.doc_id: r for r in made.collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        r = rows[i]
        assert (r.units, r.form, r.prefix, r.middle, r.output) == expected(i, text, unit, percent)
        assert r.back == (text or "")


def test_empty_table_and_unknown_unit(spark):
    docs = spark.createDataFrame(pa.table({"doc_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())}))
    assert fill_middle(docs).collect() == []
    with pytest.raises(ValueError):
        fill_middle(docs, unit="word")
