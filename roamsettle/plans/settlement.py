"""The settlement plan over one folder of stored tables.

``Settlement`` wires the operators into one lazy plan: landed files to kept
report contents, report rows to long usage, contract documents to typed and
validated deals, and usage to matched, storable monthly rows. Each step is a
property, built once per instance, so jobs that need several steps share them
and Spark can reuse the common exchanges.

Typed deals are written to the session's checkpoint folder once per plan:
their expressions are large, and cutting the lineage there keeps every later
plan small. Deals are a small table next to the usage they govern.

The long usage feeds several branches of one plan (reference months, contract
lookup, key resolution, the join back, the rejects). It is checkpointed once
per plan, so the reports are read and reshaped once, a lost executor costs
nothing, and the next plan sees files that have landed since.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamsettle.operators import deals as deal_ops
from roamsettle.operators import matching, store, usage, validation
from roamsettle.session import checkpoint_dir, require_utc
from roamsettle.sources import landing, reports
from roamsettle.sources.tables import read_table, written


class Settlement:
    """Lazy plan over the tables in ``folder``.

    ``feeds`` restricts intake to those feed names (all feeds when None).
    ``only_new`` drops, right after dedup, contents already in the ledger, so
    an ingest run reads and reshapes only new reports; ``only_known`` keeps just
    those. ``landed``, ``ledger``
    and ``monthly`` replace the stored tables of those names.
    """

    def __init__(self, spark: SparkSession, folder: str, feeds: list[str] | None = None,
                 landed: DataFrame | None = None, ledger: DataFrame | None = None,
                 monthly: DataFrame | None = None, only_new: bool = False, only_known: bool = False,
                 deal_status: DataFrame | None = None):
        require_utc(spark)
        self.spark = spark
        self._deal_status = deal_status
        self.only_new, self.only_known = only_new, only_known
        self.folder = folder
        self.feed_names = feeds
        self._landed = landed
        self._ledger = ledger
        self._monthly = monthly

    # ------------------------------------------------------------ tables
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def landed(self) -> DataFrame:
        if self._landed is None:
            return landing.read_landed(self.spark, self.folder)
        return self._landed if "row_id" in self._landed.columns else landing.identified(self._landed)

    @cached_property
    def monthly(self) -> DataFrame:
        return self._monthly if self._monthly is not None else self.table("monthly_facts")

    @cached_property
    def feeds(self) -> DataFrame:
        f = self.table("feeds")
        if self.feed_names is not None:
            f = f.where(F.col("org_name").isin(self.feed_names))
        return f

    @cached_property
    def ledger(self) -> DataFrame:
        return self._ledger if self._ledger is not None else self.table("file_ledger")

    # ------------------------------------------------------------ intake
    @cached_property
    def kept(self) -> DataFrame:
        """Distinct accepted contents with their feed configuration, but
        without bytes; written once per plan."""
        kept = landing.kept_files(self.landed, self.feeds)
        if self.only_new or self.only_known:
            how = "left_anti" if self.only_new else "left_semi"
            kept = kept.join(landing.ledger_hashes(self.ledger), "sha_256_hash", how)
        return written(kept, "kept-files")

    @cached_property
    def versions(self) -> DataFrame:
        """All versions of all accepted paths, without bytes; written once per plan."""
        return written(landing.report_versions(self.landed, self.feeds), "report-versions")

    @cached_property
    def files(self) -> DataFrame:
        """Kept contents split into header and data lines."""
        return reports.with_lines(landing.with_content(self.kept, self.landed))

    @cached_property
    def version_usage(self) -> DataFrame:
        """Charged long usage of all versions of the paths that were corrected."""
        several = self.versions.where("corrects OR replaced_at IS NOT NULL")
        files = reports.with_lines(landing.with_content(several, self.landed))
        return usage.with_month(usage.long_usage(files, self.table("country_names")))

    @cached_property
    def rows(self) -> DataFrame:
        return usage.report_rows(self.files, self.table("country_names"))

    @cached_property
    def blocks(self) -> DataFrame:
        return usage.block_rows(self.rows)

    @cached_property
    def usage(self) -> DataFrame:
        """Charged long usage with month and destination resolved."""
        u = usage.with_destination(usage.with_month(usage.charged(self.blocks)))
        keep = ["sha_256_hash", "org_name", "path", "arrived_at", "file_type", "row_pos", "block", "service_name",
                *usage.LONG_COLUMNS, "month", "month_valid", "destination", "destination_valid"]
        checkpoint_dir(self.spark)
        return u.select(*keep).checkpoint()

    @cached_property
    def ledger_uuids(self) -> DataFrame:
        return landing.ledger_file_uuid(self.ledger)

    @cached_property
    def file_uuids(self) -> DataFrame:
        """``file_uuid`` of every content with usage: its ledger uuid, or the
        one it is registered under when new. Written once per plan, so that
        the monthly table is filtered by it where it lies, not shuffled."""
        return written(
            self.usage.select("sha_256_hash").distinct().join(self.ledger_uuids, "sha_256_hash", "left")
            .select("sha_256_hash", F.coalesce(F.col("file_uuid"), landing.file_uuid_for(F.col("sha_256_hash")))
                    .alias("file_uuid")), "file-identifiers")

    @cached_property
    def new_hashes(self) -> DataFrame:
        """Kept contents not yet in the ledger."""
        return self.kept.select("sha_256_hash").join(
            landing.ledger_hashes(self.ledger), "sha_256_hash", "left_anti")

    # ------------------------------------------------------------ deals
    @cached_property
    def parsed(self) -> DataFrame:
        checkpoint_dir(self.spark)
        return deal_ops.parse_deals(self.table("deals")).checkpoint()

    @cached_property
    def deal_status(self) -> DataFrame:
        """Typed deals with ``rules`` and ``valid``."""
        if self._deal_status is not None:
            return self._deal_status
        return validation.with_rules(self.parsed).checkpoint()

    @cached_property
    def valid_deals(self) -> DataFrame:
        return self.deal_status.where("valid")

    @cached_property
    def terms(self) -> DataFrame:
        return deal_ops.inbound_terms(self.valid_deals)

    # ------------------------------------------------------------ matching
    @cached_property
    def pairs(self) -> DataFrame:
        return matching.pair_reference_month(self.usage)

    @cached_property
    def lookup(self) -> DataFrame:
        """The contract of every file and pair; written once per plan, as the
        matching, the rejects and the misses all start from it."""
        return written(matching.contract_lookup(self.pairs, self.valid_deals), "contract-lookup")

    @cached_property
    def eligible(self) -> DataFrame:
        return matching.eligible_usage(self.usage, self.lookup)

    @cached_property
    def matched(self) -> DataFrame:
        return matching.match_usage(self.eligible, self.terms)

    @cached_property
    def prepared(self) -> DataFrame:
        return store.monthly_prepare(self.matched)

    @cached_property
    def rejects(self) -> DataFrame:
        """Every usage row that is not stored, with its reason."""
        found = self.lookup.select("sha_256_hash", "home_pmn_code", "visitor_pmn_code", "contract_uuid")
        acc = self.prepared.select("sha_256_hash", "row_pos", "block", "accepted")
        u = (self.usage.join(found, ["sha_256_hash", "home_pmn_code", "visitor_pmn_code"], "left")
             .join(acc, ["sha_256_hash", "row_pos", "block"], "left"))
        return store.reject_reason(u).where(F.col("reason").isNotNull())

    def upsert_source(self, only_new: bool = False) -> DataFrame:
        src = store.upsert_source(self.prepared, self.file_uuids)
        if only_new:
            src = src.join(self.new_hashes, "sha_256_hash", "left_semi")
        return src
