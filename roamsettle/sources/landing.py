"""Landed-file intake: which files a feed takes, their content fingerprints,
content dedup across names and feeds, and the ledger of processed contents.

A landing listing is a table ``landed_files(path, name, org_name, arrived_at,
length, content)``; a listing seen twice repeats rows that are equal in
``(path, arrived_at)``. Content identity is the SHA-256 of the bytes, so the
same report arriving under another name or feed is processed once.

File bytes are never sorted or grouped. Which files to take is decided on their
fingerprints and names alone; the bytes of the chosen rows are then read from
the listing by ``row_id``, which names a row of the stored listing for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roamsettle.functions.columns import uuid_from_text
from roamsettle.sources.tables import read_table

FEED_COLUMNS = [
    "org_name", "file_pattern", "home_pattern", "visiting_pattern",
    "owner_position", "pmn_code_length", "skip_rows", "poll_interval_s",
    "partner_column", "service_mappings",
]


def identified(listing: DataFrame) -> DataFrame:
    """Add ``row_id`` to a listing read from Parquet files: the file and the
    place in it."""
    return listing.select("*", F.concat_ws("#", "_metadata.file_path", "_metadata.row_index").alias("row_id"))


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored landing listing with its row identifiers."""
    return identified(read_table(spark, folder, "landed_files"))


def with_fingerprint(landed: DataFrame) -> DataFrame:
    """Add ``sha_256_hash``: lower-case hex SHA-256 of the content bytes."""
    return landed.withColumn("sha_256_hash", F.sha2(F.col("content"), 256))


def file_fingerprint(landed: DataFrame) -> DataFrame:
    """One row per distinct ``(path, arrived_at)`` of every landed file,
    accepted or not, with the content fingerprint."""
    return (
        with_fingerprint(landed)
        .groupBy("path", "arrived_at")
        .agg(F.min("sha_256_hash").alias("sha_256_hash"))
    )


def _accepted(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Landed rows (copies included) that their feed takes, joined to the
    feed's configuration. The name must match the feed pattern as a whole,
    case-sensitively, end in '.csv' in any case, and the file be non-empty."""
    full_match = F.concat(F.lit("^(?:"), F.col("file_pattern"), F.lit(")$"))
    return (
        landed.join(feeds.select(*FEED_COLUMNS), "org_name")
        .where(
            (F.col("length") > 0)
            & F.lower(F.col("name")).endswith(".csv")
            & F.regexp_like(F.col("name"), full_match)
        )
    )


def file_discovery(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Files a feed should process; one row per distinct (path, arrived_at)."""
    return (
        _accepted(landed.drop("content"), feeds)
        .groupBy("path", "arrived_at")
        .agg(
            F.min("name").alias("name"),
            F.min("org_name").alias("org_name"),
            F.min("length").alias("length"),
        )
    )


def _name_metadata(name: F.Column, owner_position: F.Column, code_length: F.Column,
                   home_pattern: F.Column, visiting_pattern: F.Column) -> list[F.Column]:
    token = F.get(F.split(name, "_"), owner_position)
    file_type = (
        F.when(F.regexp(name, home_pattern), F.lit("home"))
        .when(F.regexp(name, visiting_pattern), F.lit("visiting"))
        .otherwise(F.lit("unknown"))
    )
    return [
        token.alias("owner_token"),
        F.left(token, code_length).alias("owner_code"),
        file_type.alias("file_type"),
    ]


def file_name_metadata(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Owner token, owner network code and home/visiting type of each
    discovered file, read from its name with its feed's rules."""
    found = file_discovery(landed, feeds).join(feeds.select(*FEED_COLUMNS), "org_name")
    return found.select(
        "path", "arrived_at",
        *_name_metadata(F.col("name"), F.col("owner_position"), F.col("pmn_code_length"),
                        F.col("home_pattern"), F.col("visiting_pattern")),
    )


def discovered_with_hash(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Discovered files (distinct path, arrived_at) with their fingerprint."""
    return (
        _accepted(with_fingerprint(landed).drop("content"), feeds)
        .groupBy("path", "arrived_at")
        .agg(
            F.min("sha_256_hash").alias("sha_256_hash"),
            F.min("name").alias("name"),
            F.min("org_name").alias("org_name"),
            F.min("length").alias("length"),
        )
    )


def kept_files(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per distinct accepted content, without its bytes: the earliest
    arrival, ties broken by the smallest path, with its feed configuration.

    The winner is picked with ``min_by`` in a hash aggregate keyed on the
    fingerprint. Partial aggregation runs before the shuffle, so a content that
    arrives many times ships at most one row per map task.
    """
    carried = ["path", "arrived_at", "name", "org_name", "length", *[c for c in ("row_id",) if c in landed.columns]]
    kept = (
        _accepted(with_fingerprint(landed).drop("content"), feeds)
        .groupBy("sha_256_hash")
        .agg(F.min_by(F.struct(*carried), F.struct("arrived_at", *[c for c in carried if c in ("path", "row_id")])).alias("k"))
        .select("sha_256_hash", "k.*")
    )
    return _with_feed(kept, feeds)


def _with_feed(files: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add the feed's configuration and what the file's name tells."""
    return files.join(feeds.select(*FEED_COLUMNS), "org_name").select(
        *files.columns, *[c for c in FEED_COLUMNS if c != "org_name"],
        *_name_metadata(F.col("name"), F.col("owner_position"), F.col("pmn_code_length"),
                        F.col("home_pattern"), F.col("visiting_pattern")),
    )


def report_versions(landed: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every version of every accepted path, without its bytes.

    A path's versions are its arrivals in order, but for those that only repeat
    the bytes of the arrival before. ``corrects`` tells that an earlier version
    exists, ``replaced_at`` when the next one came (null for the current one).
    """
    found = (
        _accepted(with_fingerprint(landed).drop("content"), feeds)
        .groupBy("path", "arrived_at")
        .agg(F.min(F.struct("row_id", "sha_256_hash", "name", "org_name", "length")).alias("v"))
    )
    arrivals = Window.partitionBy("path").orderBy("arrived_at")
    changed = (
        found.select("path", "arrived_at", "v.*", F.lag("v.sha_256_hash").over(arrivals).alias("_before"))
        .where("_before IS NULL OR _before <> sha_256_hash")
    )
    versions = changed.select(
        *[c for c in changed.columns if c != "_before"], F.col("_before").isNotNull().alias("corrects"),
        F.lead("arrived_at").over(arrivals).alias("replaced_at"))
    return _with_feed(versions, feeds)


def with_content(files: DataFrame, landed: DataFrame) -> DataFrame:
    """Add the bytes of chosen listing rows. The list of chosen rows travels to
    the bytes as long as it is below Spark's broadcast threshold."""
    return landed.select("row_id", "content").join(files, "row_id").drop("row_id")


def ledger_hashes(ledger: DataFrame) -> DataFrame:
    return ledger.select("sha_256_hash").distinct()


def file_dedup(landed: DataFrame, feeds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each accepted content once, minus contents already in the ledger."""
    kept = kept_files(landed, feeds)
    return (
        kept.join(ledger_hashes(ledger), "sha_256_hash", "left_anti")
        .select("sha_256_hash", "path", "arrived_at", "org_name")
    )


def duplicate_files(landed: DataFrame, feeds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Discovered files that are skipped, with the reason: 'ledger' when the
    content is already registered, else 'earlier' with the kept copy's path."""
    found = discovered_with_hash(landed, feeds)
    kept = kept_files(landed, feeds).select(
        "sha_256_hash", F.col("path").alias("kept_path"), F.col("arrived_at").alias("kept_at"))
    in_ledger = ledger_hashes(ledger).withColumn("in_ledger", F.lit(True))
    j = found.join(kept, "sha_256_hash", "left").join(in_ledger, "sha_256_hash", "left")
    is_kept = (F.col("path") == F.col("kept_path")) & (F.col("arrived_at") == F.col("kept_at"))
    return (
        j.where(F.col("in_ledger").isNotNull() | ~is_kept)
        .select(
            "path", "arrived_at", "sha_256_hash",
            F.when(F.col("in_ledger").isNotNull(), F.lit("ledger")).otherwise(F.lit("earlier")).alias("reason"),
            F.when(F.col("in_ledger").isNull(), F.col("kept_path")).alias("kept_path"),
        )
    )


def ledger_file_uuid(ledger: DataFrame) -> DataFrame:
    """Per fingerprint, the ledger uuid registered first (earliest
    ``uploaded_at``, then smallest uuid)."""
    return ledger.groupBy("sha_256_hash").agg(
        F.min_by(F.col("uuid"), F.struct("uploaded_at", "uuid")).alias("file_uuid"))


def ledger_lookup(landed: DataFrame, feeds: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each discovered file with the ledger identifier of its content."""
    found = discovered_with_hash(landed, feeds)
    return found.join(ledger_file_uuid(ledger), "sha_256_hash", "left").select(
        "path", "arrived_at", "sha_256_hash", "file_uuid")


def file_uuid_for(sha: F.Column) -> F.Column:
    """Identifier a newly registered content gets; derived from the content
    fingerprint so that a retried registration yields the same value."""
    return uuid_from_text(F.concat(F.lit("file|"), sha))


def ledger_additions(new_files: DataFrame) -> DataFrame:
    """Ledger rows for contents not yet registered (``file_dedup`` rows)."""
    return new_files.select(
        "sha_256_hash", "org_name",
        file_uuid_for(F.col("sha_256_hash")).alias("uuid"),
        F.greatest(F.current_timestamp(), F.col("arrived_at")).alias("uploaded_at"),
    )


def ledger_register(landed: DataFrame, feeds: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger rows a run adds: one per new content, none for contents
    already registered."""
    return ledger_additions(file_dedup(landed, feeds, ledger))


# The same results stated in SQL (DuckDB, tables registered as views under their names):
# what the intake jobs return; the tests compare the jobs with it.

_ACCEPTED_SQL = """
    SELECT DISTINCT l.path, l.arrived_at, l.name, l.org_name, l.length, sha256(l.content) AS sha_256_hash
    FROM landed_files l JOIN feeds f ON l.org_name = f.org_name
    WHERE l.length > 0 AND lower(l.name) LIKE '%.csv' AND regexp_full_match(l.name, f.file_pattern)
"""

FILE_FINGERPRINT_SQL = """
SELECT path, arrived_at, min(sha256(content)) AS sha_256_hash
FROM landed_files GROUP BY path, arrived_at
"""

FILE_DISCOVERY_SQL = f"""
SELECT path, arrived_at, min(name) AS name, min(org_name) AS org_name, min(length) AS length
FROM ({_ACCEPTED_SQL}) GROUP BY path, arrived_at
"""

FILE_DEDUP_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sha_256_hash ORDER BY arrived_at, path) AS rn
    FROM ({_ACCEPTED_SQL})
)
SELECT sha_256_hash, path, arrived_at, org_name FROM ranked
WHERE rn = 1 AND sha_256_hash NOT IN (SELECT sha_256_hash FROM file_ledger)
"""

DUPLICATE_FILES_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sha_256_hash ORDER BY arrived_at, path) AS rn
    FROM ({_ACCEPTED_SQL})
), registered AS (SELECT DISTINCT sha_256_hash FROM file_ledger)
SELECT r.path, r.arrived_at, r.sha_256_hash,
       CASE WHEN g.sha_256_hash IS NOT NULL THEN 'ledger' ELSE 'earlier' END AS reason,
       CASE WHEN g.sha_256_hash IS NOT NULL THEN NULL ELSE k.path END AS kept_path
FROM ranked r
JOIN ranked k ON k.sha_256_hash = r.sha_256_hash AND k.rn = 1
LEFT JOIN registered g ON g.sha_256_hash = r.sha_256_hash
WHERE g.sha_256_hash IS NOT NULL OR r.rn > 1
"""

LEDGER_LOOKUP_SQL = f"""
WITH first_uuid AS (
    SELECT sha_256_hash, uuid AS file_uuid FROM (
        SELECT *, row_number() OVER (PARTITION BY sha_256_hash ORDER BY uploaded_at, uuid) AS rn
        FROM file_ledger) WHERE rn = 1
)
SELECT a.path, a.arrived_at, a.sha_256_hash, f.file_uuid
FROM (SELECT DISTINCT path, arrived_at, sha_256_hash FROM ({_ACCEPTED_SQL})) a
LEFT JOIN first_uuid f ON f.sha_256_hash = a.sha_256_hash
"""

FILE_NAME_METADATA_SQL = f"""
WITH found AS (
    SELECT path, arrived_at, min(name) AS name, min(org_name) AS org_name
    FROM ({_ACCEPTED_SQL}) GROUP BY path, arrived_at
), parts AS (
    SELECT d.path, d.arrived_at, d.name, f.home_pattern, f.visiting_pattern, f.pmn_code_length,
           CASE WHEN f.owner_position < len(string_split(d.name, '_'))
                THEN string_split(d.name, '_')[f.owner_position + 1] END AS owner_token
    FROM found d JOIN feeds f ON d.org_name = f.org_name
)
SELECT path, arrived_at, owner_token, left(owner_token, pmn_code_length) AS owner_code,
       CASE WHEN regexp_matches(name, home_pattern) THEN 'home'
            WHEN regexp_matches(name, visiting_pattern) THEN 'visiting' ELSE 'unknown' END AS file_type
FROM parts
"""
