"""Append-only loads into the raw tables, and the batch job that ends with the summary report."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfmark.operators.keyed import union_by_name
from shelfmark.plans.loads import intake
from shelfmark.plans.loads.intake import (
    EMPTY,
    ERROR,
    SUCCESS,
    LoadResult,
    PriceFile,
    ProductFile,
    serialize_id,
)
from shelfmark.plans.reports.summary import publish_report, summarize
from shelfmark.schemas import LONG, TEXT, columns
from shelfmark.sources.feeds import PRICE_FEED, PRODUCT_FEED, Feed
from shelfmark.sources.inbox import land_feeds
from shelfmark.sources.tables import ROWS, Table
from shelfmark.sources.warehouse import Warehouse

RAW_TABLES = {PRODUCT_FEED: "raw_products", PRICE_FEED: "raw_prices"}

PROCESSED_FILES_SCHEMA = columns(
    file_id=TEXT, run_id=TEXT, attempt=LONG, status=TEXT, folder=TEXT, error=TEXT
)


class RawLoader:
    """Appends feeds to the raw tables, atomically per file. It writes no audit rows.

    A feed with a `file_id` counts as processed once it is loaded, found empty or marked as failed. Its
    ledger entry is committed together with its rows, and a processed feed is never read again.
    `null_text` maps each feed kind to a placeholder for null text values.
    """

    def __init__(
        self, warehouse: Warehouse, null_text: Mapping[str, str] | None = None
    ):
        self.tables: dict[str, Table] = {
            kind: warehouse.table(name) for kind, name in RAW_TABLES.items()
        }
        self.null_text = null_text or {}

    def load(self, feeds: Sequence[Feed], stop_runs: bool = False) -> list[LoadResult]:
        """Load the unprocessed feeds, products before prices, and return their results.

        With `stop_runs`, a failure skips the remaining feeds in the same run.
        """
        feeds, attempts = intake.assign_load_timestamps(feeds), self._attempts(feeds)
        results = []
        for kind, table in self.tables.items():
            pending_feeds = intake.filter_unprocessed_feeds(
                [feed for feed in feeds if feed.kind == kind], self.settled(kind)
            )
            failed_run_ids = intake.get_failed_run_ids(results) if stop_runs else None
            table_results = intake.ingest_feeds(
                table, pending_feeds, failed_run_ids, self.null_text.get(kind)
            )
            self._settle(
                kind,
                [r for r in table_results if r.status in (SUCCESS, EMPTY)],
                attempts,
            )
            intake.log_results(table_results)
            results += table_results
        return results

    def append_checked(self, result: LoadResult, df: DataFrame) -> None:
        """Append a valid feed that another loader has already parsed, and mark it as processed."""
        table = self.tables[result.feed.kind]
        (folder,) = table.write(table.conform(df))[ROWS]
        self._settle(result.feed.kind, [replace(result, folder=folder)], attempts={})

    def set_aside(self, failures: Sequence[LoadResult]) -> None:
        """Record failed feeds and their errors in the ledger, so that retries skip them."""
        attempts = self._attempts([failure.feed for failure in failures])
        for kind in self.tables:
            self._settle(kind, [r for r in failures if r.feed.kind == kind], attempts)

    def settled(self, kind: str) -> DataFrame:
        """Return the persisted ledger of processed feeds of the given kind."""
        return self.tables[kind].ledger(PROCESSED_FILES_SCHEMA)

    def _attempts(self, feeds: Sequence[Feed]) -> dict[str, int]:
        """Return the next attempt number by run ID. Each recorded failure counts as one past attempt."""
        run_ids = list({serialize_id(feed.run_id) for feed in feeds})
        ledgers = union_by_name(*map(self.settled, self.tables))
        failures = ledgers.filter(
            (col("status") == ERROR) & col("run_id").isin(run_ids)
        )
        return dict(failures.groupBy("run_id").agg(count("*") + 1).collect())

    def _settle(
        self, kind: str, results: list[LoadResult], attempts: dict[str, int]
    ) -> None:
        table = self.tables[kind]
        folders = [result.folder for result in results if result.status == SUCCESS]
        entries = [
            {
                "file_id": serialize_id(result.feed.file_id),
                "run_id": serialize_id(result.feed.run_id),
                "attempt": attempts.get(serialize_id(result.feed.run_id), 1),
                "status": result.status,
                "folder": result.folder,
                "error": result.error_message,
            }
            for result in results
            if result.feed.file_id is not None
        ]
        if folders or entries:
            table.publish(
                {ROWS: folders}
                | (table.write_few(entries, PROCESSED_FILES_SCHEMA) if entries else {})
            )


def append_products(
    warehouse: Warehouse, files: ProductFile | Iterable[ProductFile], check: bool = True
) -> list[LoadResult]:
    """Append product feeds to `raw_products`. With `check`, raise the first failure after loading."""
    return _load(warehouse, intake.to_product_feeds(files), check)


def append_prices(
    warehouse: Warehouse, files: Iterable[PriceFile], check: bool = True
) -> list[LoadResult]:
    """Append (path, distributor) price lists to `raw_prices`. See `append_products` for `check`."""
    return _load(warehouse, intake.to_price_feeds(files), check)


@dataclass(frozen=True)
class BatchOutcome:
    results: list[LoadResult]
    report: DataFrame


def run_batch(
    warehouse: Warehouse,
    product_files: ProductFile | Iterable[ProductFile],
    price_files: Iterable[PriceFile],
    check: bool = True,
) -> BatchOutcome:
    """Load the product feeds, then the price lists, then write the summary report.

    The first failed file stops its run and earlier files stay loaded. With `check`, its error is
    raised and the previous report is left unchanged.
    """
    feeds = intake.to_product_feeds(product_files) + intake.to_price_feeds(price_files)
    results = _load(warehouse, feeds, check, stop_runs=True)
    report = summarize(warehouse.read("raw_products"), warehouse.read("raw_prices"))
    return BatchOutcome(results, publish_report(warehouse, report))


def _load(
    warehouse: Warehouse, feeds: list[Feed], check: bool, stop_runs: bool = False
) -> list[LoadResult]:
    results = RawLoader(warehouse).load(feeds, stop_runs)
    if check:
        intake.raise_first_failure(results)
    return results


def load_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append every valid product feed in the inbox and return the `raw_products` table."""
    warehouse = Warehouse(spark, location, seed=data_dir)
    append_products(warehouse, land_feeds(spark, data_dir, PRODUCT_FEED), check=False)
    return warehouse.read("raw_products")


def load_prices(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append every valid price list in the inbox and return the `raw_prices` table."""
    warehouse = Warehouse(spark, location, seed=data_dir)
    append_prices(warehouse, land_feeds(spark, data_dir, PRICE_FEED), check=False)
    return warehouse.read("raw_prices")


def batch_load_and_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load each run in the inbox up to its first failed file and return the report."""
    feeds = land_feeds(spark, data_dir, PRODUCT_FEED, PRICE_FEED)
    return run_batch(
        Warehouse(spark, location, seed=data_dir),
        [feed for feed in feeds if feed.kind == PRODUCT_FEED],
        [feed for feed in feeds if feed.kind == PRICE_FEED],
        check=False,
    ).report
