"""URL filtering with a list of allowed and blocked sites, folders and pages.

Every URL names the sites and folders it lies in and its page. A blocked Bloom filter of the
listed ones passes the few names that may be listed, and an exact join on
hashes and names removes its false positives. DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamsettle.sources.tables import broadcast_if_small

BITS_PER_ENTRY = 16         # of the filter; about one false positive in two hundred names
PROBES = 4                  # bits set per entry, all in one 64-bit block
BROADCAST_BLOCKS = 4_000_000    # up to so many blocks of the filter are sent to all tasks
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _query(url: Column) -> Column:
    """Query of a URL with its question mark; empty without one."""
    return F.coalesce(F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1), F.lit(""))


def _names(host: Column, path: Column, query: Column) -> Column:
    """All that a URL lies in: sites and folders as ``site/folder/``, each end
    of the host from a label on with each start of the path up to a slash, and
    the page itself, without and with its query."""
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    sites = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.sequence(F.lit(1), F.size(folders) - 1),
                         lambda i: F.concat(F.array_join(F.slice(folders, 1, i), "/"), F.lit("/")))
    within = F.flatten(F.transform(sites, lambda s: F.transform(starts, lambda p: F.concat(s, p))))
    page = F.array(F.concat(host, path), F.concat(host, path, query))
    return F.when(host != "", F.array_distinct(F.concat(F.when(F.size(folders) > 1, within).otherwise(F.array().cast("array<string>")), page)))


def _block(hashed: Column, blocks: int) -> Column:
    return F.pmod(hashed, F.lit(blocks))


def _bits(hashed: Column) -> Column:
    """The bits that an entry sets in its block."""
    bits = F.lit(0).cast("bigint")
    for probe in range(PROBES):
        place = F.shiftrightunsigned(hashed, 20 + 6 * probe).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def filter_urls(pages: DataFrame, listed: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Judge every URL by the longest listed entry that it lies in.

    ``listed`` has an ``entry`` such as ``example.org/news/`` (a host, which
    covers its subdomains, and a path that ends with a slash) or the URL of a
    page, which covers that page with any query, or with its own if it has one.
    Of both, a scheme, a fragment and the case of the host don't count. Each
    entry has its ``verdict``. Returns ``page_id``, ``host``, ``path``, ``rule`` (the entry,
    null without one) and ``verdict`` (the entry's, or else ``otherwise``) for
    every row of ``pages`` (``page_id``, ``url``). A URL without ``://`` and a
    null one have empty host and path and lie in nothing; a URL without a path
    lies in no folder, not even the top one. Of an entry listed twice, also in
    two spellings, the smaller verdict counts. Rows may repeat; other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    entry = F.col("entry")
    entry_url = F.when(entry.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), entry).otherwise(F.concat(F.lit("http://"), entry))
    listed = (listed.where("entry is not null").groupBy(F.concat(*split_url(entry_url), _query(entry_url)).alias("name"))
              .agg(F.min(F.struct(F.col("verdict").alias("listed"), entry.alias("rule"))).alias("best"))
              .select("name", "best.rule", "best.listed", F.xxhash64("name").alias("hashed")))
    blocks = max(1, listed.count() * BITS_PER_ENTRY // 64)
    bloom = listed.groupBy(_block(F.col("hashed"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("hashed"))).alias("bits"))
    urls = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"), _query(F.col("url")).alias("query"))
    # A URL is judged once, however many pages have it.
    parts = ["host", "path", "query"]
    names = (urls.select(*parts).distinct().select(*parts, F.explode(_names(*map(F.col, parts))).alias("name"))
             .withColumn("hashed", F.xxhash64("name")))
    possible = (names.withColumn("block", _block(F.col("hashed"), blocks))
                .join(broadcast_if_small(bloom, BROADCAST_BLOCKS), "block")
                .where(F.col("bits").bitwiseAND(_bits(F.col("hashed"))) == _bits(F.col("hashed"))))
    judged = (possible.join(broadcast_if_small(listed, BROADCAST_BLOCKS), ["hashed", "name"]).groupBy(*parts)
              .agg(F.max(F.struct(F.length("name").alias("size"), "rule", "listed")).alias("best")))
    return (urls.join(judged, parts, "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.listed", F.lit(otherwise)).alias("verdict")))
