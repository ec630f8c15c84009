"""Incremental loads: stage each feed, merge it into its SCD Type 2 history and audit the load."""

import logging
import time
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from shelfmark.operators.merge import (
    LINEAGE_SCHEMA,
    PRICE_RULES,
    PRODUCT_RULES,
    MergeRules,
    merge_batches,
)
from shelfmark.operators.versions import was_valid
from shelfmark.plans.loads import intake
from shelfmark.plans.loads.audit import (
    AUDIT_ENTRY_SCHEMA,
    AuditLog,
    build_audit_entries,
    should_audit,
)
from shelfmark.plans.loads.intake import SUCCESS, LoadResult, PriceFile, ProductFile
from shelfmark.schemas import LONG, TEXT, VERSION_SCHEMA, columns
from shelfmark.session import create_local_df
from shelfmark.sources.feeds import PRICE_FEED, PRODUCT_FEED, Feed, FeedError
from shelfmark.sources.inbox import land_feeds
from shelfmark.sources.tables import ROWS, Folders
from shelfmark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_RESULT_SCHEMA = columns(
    file_id=LONG,
    status=TEXT,
    audit_id=LONG,
    records_processed=LONG,
    records_inserted=LONG,
    records_updated=LONG,
    error_message=TEXT,
)


@dataclass(frozen=True)
class LoadTarget:
    """Target tables and merge rules for a feed type. `audit_name` is the table name in the audit log."""

    staging: str
    history: str
    audit_name: str
    rules: MergeRules


PRICE_TARGET = LoadTarget("stg_prices", "price_history", "prices", PRICE_RULES)
PRODUCT_TARGET = LoadTarget(
    "stg_products", "product_history", "products_v2", PRODUCT_RULES
)


class HistoryLoader:
    """Merges feeds into a history table in input order.

    Up to `files_per_commit` feeds share one scan, one merge and one commit marker. The result is the
    same as loading the feeds sequentially, but current rows are rewritten only once, and for prices
    only for the affected distributors. Audit entries are part of the same commit, so a restart never
    reprocesses a merged feed that has a `file_id` and never loses or duplicates an audit row. A commit's
    duration is prorated across its feeds; with one file per commit, each is timed individually.

    Unless `allow_backdated` is set, a feed fails if it would close a version at or before that
    version's `valid_from`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        target: LoadTarget,
        files_per_commit: int = 32,
        allow_backdated: bool = False,
    ):
        self.target = target
        self.files_per_commit = files_per_commit
        self.allow_backdated = allow_backdated
        self.staging = warehouse.table(target.staging)
        self.history = warehouse.table(target.history)
        self.audit = AuditLog(warehouse.table("etl_audit_log"))

    def load(self, feeds: Sequence[Feed], stop_runs: bool = False) -> list[LoadResult]:
        """Load the feeds that have not been merged yet and return their results.

        A `FeedError` is audited and returned in the feed's result; with `stop_runs`, the remaining
        feeds in the same run are skipped. Any other error is audited and re-raised.
        """
        return self._load_groups(
            self.resume(feeds), self.files_per_commit, set() if stop_runs else None
        )

    def resume(self, feeds: Sequence[Feed]) -> list[Feed]:
        """Backfill missing audit rows from earlier loads and return the feeds that have not been merged yet."""
        # The history's ledger also contains rows written by other jobs.
        entries = self.history.ledger(AUDIT_ENTRY_SCHEMA).filter(isnotnull("entry_id"))
        self.audit.catch_up(entries)
        return intake.filter_unprocessed_feeds(
            feeds, entries.filter(col("status") == SUCCESS)
        )

    def _load_groups(
        self, feeds: Sequence[Feed], group_size: int, failed_run_ids: set | None
    ) -> list[LoadResult]:
        results = []
        for group in batched(feeds, group_size):
            if failed_run_ids is not None:
                failed_run_ids = failed_run_ids | intake.get_failed_run_ids(results)
            results += self._load_group(group, failed_run_ids)
        return results

    def _load_group(
        self, pending_feeds: Sequence[Feed], failed_run_ids: set | None
    ) -> list[LoadResult]:
        start_time = time.monotonic()
        feeds = intake.assign_load_timestamps(pending_feeds)
        try:
            results = intake.ingest_feeds(self.staging, feeds, failed_run_ids)
            results, entries = self._stage_and_merge(results, start_time)
        except Exception as error:
            if len(feeds) > 1:
                log.warning(
                    "Loading %d feeds together failed, so each is tried alone: %s",
                    len(feeds),
                    error,
                )
                return self._load_groups(pending_feeds, 1, failed_run_ids)
            results = [LoadResult.failure(feeds[0], error)]
            entries = self._describe(results, start_time)
            if not isinstance(error, FeedError):
                self.audit.record(entries)
                raise
        intake.log_results(results)
        audit_ids = iter(self.audit.record(entries))
        return [
            replace(r, audit_id=next(audit_ids, None)) if should_audit(r) else r
            for r in results
        ]

    def _describe(self, results: list[LoadResult], start_time: float) -> list[dict]:
        elapsed = timedelta(seconds=time.monotonic() - start_time)
        return build_audit_entries(self.target.audit_name, results, elapsed)

    def _stage_and_merge(
        self, results: list[LoadResult], start_time: float
    ) -> tuple[list[LoadResult], list[dict]]:
        """Merge and commit the valid feeds; return the results with row counts, and their audit entries."""
        successful_results = [result for result in results if result.status == SUCCESS]
        if not successful_results:
            return results, self._describe(results, start_time)
        for result in successful_results:
            self.staging.publish({ROWS: [result.folder]}, replaced=[ROWS])
        staged = self.staging.scan(
            [result.folder for result in successful_results],
            columns(self.staging.schema, batch=LONG),
        ).withColumnRenamed("ingestion_timestamp", "load_ts")

        scope = (
            list({r.feed.distributor for r in successful_results})
            if self.history.scope_column
            else None
        )
        merged = merge_batches(self.history.current(scope), staged, self.target.rules)
        written_folders, replaced_partitions = self.history.write_merge(merged, scope)
        results = self._with_counts(results, written_folders)
        self._before_commit(successful_results)
        entries = self._describe(results, start_time)
        self.history.publish(
            written_folders | self.history.write_few(entries, AUDIT_ENTRY_SCHEMA),
            replaced_partitions,
        )
        return results, entries

    def _before_commit(self, successful_results: list[LoadResult]) -> None:
        """Hook for extra processing of feeds that have passed validation and are about to be committed."""

    def _with_counts(
        self, results: list[LoadResult], folders: Folders
    ) -> list[LoadResult]:
        """Add row counts to the results, computed from the written files so task retries cannot double-count."""
        written = self.history.scan(folders, columns(VERSION_SCHEMA, LINEAGE_SCHEMA))
        is_backdated = (col("valid_to") <= col("valid_from")).alias("backdated")
        inserted = Counter()
        closed = Counter()
        added = Counter()
        opened = Counter()
        for row in (
            written.groupBy(
                *LINEAGE_SCHEMA.names, is_backdated, was_valid().alias("valid")
            )
            .count()
            .collect()
        ):
            if row.backdated and row.closed_by is not None and not self.allow_backdated:
                feed = results[row.closed_by].feed
                raise FeedError(
                    feed.path, f"it would close versions from {feed.load_ts} or later"
                )
            inserted[row.inserted_by] += row["count"]
            closed[row.closed_by] += row["count"]
            added[row.added_by] += row["count"]
            opened[row.added_by] += row["count"] if row.valid else 0
        return [
            (
                replace(
                    result,
                    records_inserted=inserted[batch_id],
                    records_updated=closed[batch_id],
                    history_growth=added[batch_id],
                    current_growth=opened[batch_id] - closed[batch_id],
                )
                if result.status == SUCCESS
                else result
            )
            for batch_id, result in enumerate(results)
        ]


def merge_price_feeds(
    warehouse: Warehouse,
    files: Iterable[PriceFile],
    stop_runs: bool = True,
    check: bool = True,
    **options,
) -> list[LoadResult]:
    """Merge price lists, given as (path, distributor) pairs, into `price_history` in order.

    By default, the first failed file aborts the rest of its run, and with `check` its error is raised.
    Earlier files remain committed. `options` are passed to `HistoryLoader`.
    """
    loader = HistoryLoader(warehouse, PRICE_TARGET, **options)
    results = loader.load(intake.to_price_feeds(files), stop_runs)
    if check:
        intake.raise_first_failure(results)
    return results


def merge_product_feeds(
    warehouse: Warehouse,
    files: ProductFile | Iterable[ProductFile],
    check: bool = True,
    **options,
) -> list[LoadResult]:
    """Merge product feeds into `product_history`. With `check`, raise the first failure afterwards."""
    results = HistoryLoader(warehouse, PRODUCT_TARGET, **options).load(
        intake.to_product_feeds(files)
    )
    if check:
        intake.raise_first_failure(results)
    return results


def load_prices_incremental(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge each valid price list in the inbox at its load time and return `price_history`."""
    warehouse = Warehouse(spark, location, seed=data_dir)
    feeds = land_feeds(spark, data_dir, PRICE_FEED)
    merge_price_feeds(
        warehouse, feeds, stop_runs=False, check=False, allow_backdated=True
    )
    return warehouse.read("price_history")


def multi_feed_incremental(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the inbox's price lists, stopping each run at its first failure, and return one result row per file."""
    warehouse = Warehouse(spark, location, seed=data_dir)
    feeds = land_feeds(spark, data_dir, PRICE_FEED)
    results = merge_price_feeds(warehouse, feeds, check=False, allow_backdated=True)
    rows = (
        {**vars(r), "file_id": r.feed.file_id, "error_message": r.error_message}
        for r in results
    )
    return create_local_df(spark, rows, LOAD_RESULT_SCHEMA)


def load_products_incremental(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge each valid product feed in the inbox at its load time and return `product_history`."""
    return _merge_inbox_products(spark, data_dir, location).read("product_history")


def product_load_audit(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge the inbox's product feeds and return the updated audit log."""
    return _merge_inbox_products(spark, data_dir, location).read("etl_audit_log")


def _merge_inbox_products(
    spark: SparkSession, data_dir: str, location: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, location, seed=data_dir)
    feeds = land_feeds(spark, data_dir, PRODUCT_FEED)
    merge_product_feeds(warehouse, feeds, check=False, allow_backdated=True)
    return warehouse
