"""Column expressions shared by the jobs.

Every function here returns a ``Column`` built from Spark's built-in
functions, so it runs inside whole-stage code generation with no Python in
the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID written as 32 hexadecimal digits in 8-4-4-4-12 groups, any case.
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# An integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?\d+$"

# Five characters, letters or digits, the first three letters.
PMN_PATTERN = r"^[A-Za-z]{3}[A-Za-z0-9]{2}$"

# Three upper-case letters (ISO 3166 alpha-3).
ISO3_PATTERN = r"^[A-Z]{3}$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


# White-space characters trimmed around numbers.
NUMBER_PADDING = " \t\n\r\f\u000b\u00a0"


def trim_padding(c: Column | str) -> Column:
    """Trim white space around a number (a character-set trim, no regex)."""
    return F.trim(col_of(c), F.lit(NUMBER_PADDING))


def lenient_double(c: Column | str) -> Column:
    """Read text as a double; anything that is not a plain number gives null."""
    t = trim_padding(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def lenient_int(c: Column | str) -> Column:
    """Read text as a 32-bit integer; other text or overflow gives null."""
    t = trim_padding(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_uuid(c: Column | str) -> Column:
    return col_of(c).rlike(UUID_PATTERN)


def uuid_from_text(c: Column | str) -> Column:
    """A stable identifier: the first 32 hex digits of SHA-256 of the text,
    grouped 8-4-4-4-12. Retries over the same input give the same value."""
    h = F.sha2(col_of(c).cast("string"), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def stable_uuid(*parts: Column | str) -> Column:
    """Stable identifier of a natural key given as several columns.

    Null parts are written as a marker distinct from empty text, so keys that
    differ only by null versus empty get different identifiers.
    """
    cols = [F.coalesce(col_of(p).cast("string"), F.lit("\u0000")) for p in parts]
    return uuid_from_text(F.concat_ws("|", *cols))


def clean_header(c: Column | str) -> Column:
    """Normalise a raw report header name.

    In order: drop every character that is neither a word character nor white
    space, turn each space into '_', strip surrounding white space, lower-case.
    Runs of '_' stay. Applying it twice changes nothing.
    """
    kept = F.regexp_replace(col_of(c), r"(?U)[^\w\s]", "")
    spaced = F.regexp_replace(kept, " ", "_")
    return F.lower(strip_ws(spaced))


def service_type_of(label: Column | str) -> Column:
    """Service type used for matching from a report's call-type label.

    Lower-case, spaces to '_'; 'gprs' becomes 'data' and anything starting
    with 'sms_' becomes 'sms'. No trimming; null stays null.
    """
    base = F.regexp_replace(F.lower(col_of(label)), " ", "_")
    return (
        F.when(base == "gprs", F.lit("data"))
        .when(base.startswith("sms_"), F.lit("sms"))
        .otherwise(base)
    )


def month_start(text: Column | str) -> Column:
    """Parse month text and floor it to midnight UTC on the month's first day.

    Accepted, after trimming: ``YYYYMM`` (month 01-12); ``YYYY-MM-DD`` optionally
    followed by 'T' or a space and a time with an optional offset; ``YYYYMMDD``.
    The day must exist. The written year and month are kept: an offset never
    moves a row to another month. Anything else gives null.
    """
    t = strip_ws(text)
    six = t.rlike(r"^\d{6}$")
    iso = t.rlike(
        r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\s*(Z|z|[+-]\d{2}(:?\d{2})?)?)?$"
    )
    eight = t.rlike(r"^\d{8}$")
    year = (
        F.when(six | eight, F.substring(t, 1, 4))
        .when(iso, F.substring(t, 1, 4))
    )
    month = (
        F.when(six | eight, F.substring(t, 5, 2))
        .when(iso, F.substring(t, 6, 2))
    )
    day = (
        F.when(six, F.lit("01"))
        .when(eight, F.substring(t, 7, 2))
        .when(iso, F.substring(t, 9, 2))
    )
    as_date = F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")
    first = F.trunc(as_date, "month")
    return F.to_timestamp(first)


def first_present(header: Column, names: list[Column | str]) -> Column:
    """The first of ``names`` contained in the ``header`` array, else null."""
    options = []
    for n in names:
        name = F.lit(n) if isinstance(n, str) else n
        options.append(F.when(F.array_contains(header, name), name))
    return F.coalesce(*options) if options else F.lit(None).cast("string")


def cell(fields: Column, position: Column) -> Column:
    """Cell text at a 1-based header position (0 means absent); empty is null."""
    return F.nullif(F.get(fields, position - F.lit(1)), F.lit(""))
