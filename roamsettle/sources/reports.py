"""Reading landed report files as comma-separated text.

A report is preamble lines (the feed's ``skip_rows``), a header line, then data
rows. Each kept file is one row holding its bytes; it is decoded, split into
lines, and its data lines are exploded in the same task, so scanning needs no
shuffle and a file's header is resolved once for all of its rows.

Fields are split by a regular expression evaluated in the JVM: double quotes
enclose commas, a doubled quote inside quotes is one quote, enclosing quotes
are removed. Quoted line breaks are not supported (a record is one line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamsettle.functions.columns import clean_header

# One field after a comma: a quoted field with doubled quotes inside, or a run
# of non-comma characters. Lines are matched with a comma put in front, so
# every match consumes its comma and no field is ever an empty match (after
# an empty match the matcher would skip a character and lose a field).
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*+)'


def split_fields(line: Column) -> Column:
    """Split one CSV line into its field texts (quotes removed, unescaped)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.regexp_replace(F.regexp_replace(x, r'^"|"$', ""), '""', '"')
        return F.when(quoted, inner).otherwise(x)

    return F.transform(raw, unquote)


def once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns evaluated exactly once per row.

    The optimizer inlines a projected expression into every later use, which
    would redo a whole-file decode or a line split for each cell read. A
    one-element generator is a boundary it does not collapse through, so the
    values are computed once and later steps read them as plain columns.
    """
    packed = F.struct(*[c.alias(n) for n, c in cols.items()])
    return df.select("*", F.inline(F.array(packed)))


def with_lines(kept: DataFrame) -> DataFrame:
    """Add ``header_raw`` (raw header fields), ``header`` (normalised names)
    and ``data_lines`` (non-empty lines after the header, in file order) to
    each kept file row; the bytes are dropped. Bytes that are not valid UTF-8
    are read as replacement characters."""
    d = once(kept, _lines=F.split(F.make_valid_utf8(F.col("content").cast("string")), r"\r?\n")).drop("content")
    lines = F.col("_lines")
    header_line = F.get(lines, F.col("skip_rows"))
    after = F.slice(lines, F.col("skip_rows") + 2, F.greatest(F.size(lines), F.lit(1)))
    d = once(d, header_raw=F.when(header_line.isNotNull(), split_fields(header_line)),
             data_lines=F.filter(after, lambda x: x != "")).drop("_lines")
    return once(d, header=F.transform(F.col("header_raw"), clean_header))


def explode_rows(files: DataFrame) -> DataFrame:
    """One row per data line: ``row_pos`` (1-based among non-empty lines after
    the header) and ``fields`` (the split cells)."""
    rows = (
        files.select("*", F.posexplode("data_lines").alias("_pos", "_line"))
        .withColumn("row_pos", (F.col("_pos") + 1).cast("int"))
        .drop("_pos", "data_lines")
    )
    return once(rows, fields=split_fields(F.col("_line"))).drop("_line")


def report_scan(files: DataFrame) -> DataFrame:
    """Every cell of every data row with its raw header name."""
    rows = explode_rows(files)
    return rows.select(
        "sha_256_hash", "row_pos",
        F.posexplode("header_raw").alias("col_pos", "column"),
        "fields",
    ).select(
        "sha_256_hash", "row_pos",
        F.col("col_pos").cast("int").alias("col_pos"),
        "column",
        F.nullif(F.get(F.col("fields"), F.col("col_pos")), F.lit("")).alias("value"),
    )


def header_normalize(files: DataFrame) -> DataFrame:
    """Raw and normalised name of each header field of each file."""
    return files.select(
        "sha_256_hash",
        F.posexplode(F.arrays_zip(F.col("header_raw").alias("raw"), F.col("header").alias("clean")))
        .alias("col_pos", "h"),
    ).select(
        "sha_256_hash", F.col("col_pos").cast("int").alias("col_pos"),
        F.col("h.raw").alias("raw"), F.col("h.clean").alias("clean"),
    )


def report_layouts(files: DataFrame) -> DataFrame:
    """Distinct normalised headers per feed with the number of contents."""
    return (
        files.where(F.col("header").isNotNull())
        .groupBy("org_name", "header")
        .agg(F.count("*").alias("files"))
    )
