"""Load retries and crash recovery. Each attempt reopens the warehouse and uses only persisted state."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    input_file_name,
    regexp_extract,
    zeroifnull,
)

from shelfmark.operators.keyed import null_safe_join, union_by_name
from shelfmark.plans.loads.audit import AuditLog
from shelfmark.plans.loads.incremental import PRICE_TARGET, HistoryLoader
from shelfmark.plans.loads.intake import EMPTY, ERROR, SUCCESS
from shelfmark.plans.loads.raw import RawLoader
from shelfmark.session import create_scratch_folder
from shelfmark.sources.feeds import PRICE_FEED, PRODUCT_FEED, Feed
from shelfmark.sources.inbox import land_feeds
from shelfmark.sources.tables import Folders, HistoryTable
from shelfmark.sources.warehouse import Warehouse, read_table

log = logging.getLogger(__name__)

OUTCOMES = {SUCCESS: "loaded", EMPTY: "empty", ERROR: "failed"}


def load_skipping_failures(
    open_warehouse: Callable[[], Warehouse], feeds: Sequence[Feed]
) -> None:
    """Retry the raw load with the full feed list until it succeeds, skipping files that have failed."""
    while True:
        loader = RawLoader(open_warehouse())
        failures = [r for r in loader.load(feeds, stop_runs=True) if r.status == ERROR]
        if not failures:
            return
        loader.set_aside(failures)


def get_processed_files(warehouse: Warehouse) -> DataFrame:
    """Return the outcome, attempt number and appended row count of each processed raw feed."""
    loader = RawLoader(warehouse)
    entries = union_by_name(*map(loader.settled, loader.tables)).replace(
        OUTCOMES, subset="status"
    )
    part_file_counts = union_by_name(
        *(
            table.scan([folder for folder in table.folders() if "/part=" in folder])
            .select(input_file_name().alias("part"))
            .groupBy("part")
            .count()
            for table in loader.tables.values()
        )
    )
    folder = regexp_extract("part", r"([^/]+/[^/]+)/[^/]+$", 1).alias("folder")
    folder_counts = part_file_counts.groupBy(folder).agg(F.sum("count").alias("rows"))
    return entries.join(folder_counts, "folder", "left").select(
        col("file_id").try_cast("long"),
        col("status").alias("outcome"),
        col("attempt").cast("int"),
        zeroifnull("rows").alias("rows_appended"),
    )


def batch_load_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Retry the inbox's batch runs, skipping failed files, and return the outcome of each file."""
    location = location or create_scratch_folder(spark, "warehouse")
    feeds = land_feeds(spark, data_dir, PRODUCT_FEED, PRICE_FEED)
    load_skipping_failures(lambda: Warehouse(spark, location, seed=data_dir), feeds)
    warehouse = Warehouse(spark, location)
    RawLoader(warehouse).load(feeds, stop_runs=True)
    return get_processed_files(warehouse)


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing the loader's error handling."""


class CrashingHistoryTable(HistoryTable):
    """Crashes mid-merge, after writing the closed versions and before writing the current ones."""

    def write(self, df: DataFrame, partition: Column | None = None) -> Folders:
        super().write(df.filter("NOT is_current"), partition)
        raise SimulatedCrash("while the history was partly written")


class CrashingAuditLog(AuditLog):
    """Crashes after a merge is published and before its audit row is written."""

    def record(self, entries: Sequence[dict]) -> list[int]:
        if any(entry["status"] == SUCCESS for entry in entries):
            raise SimulatedCrash("between a merge and its audit row")
        return super().record(entries)


def simulate_price_load_crashes(
    open_warehouse: Callable[[], Warehouse], feeds: Sequence[Feed]
) -> int:
    """Load price lists with crashes injected mid-merge and before auditing; return the crash count.

    Every attempt receives the full feed list. The completed load is rerun once to exercise idempotency.
    """

    def create_loader(**options) -> HistoryLoader:
        return HistoryLoader(
            open_warehouse(), PRICE_TARGET, allow_backdated=True, **options
        )

    def load_and_detect_crash(loader: HistoryLoader) -> bool:
        try:
            loader.load(feeds)
        except SimulatedCrash as crash:
            log.warning("The load was stopped %s", crash)
            return True
        return False

    merge_crash_loader = create_loader(files_per_commit=1)
    table = merge_crash_loader.history
    merge_crash_loader.history = CrashingHistoryTable(
        table.spark, table.location, table.schema, table.scope_column
    )
    crash_count = load_and_detect_crash(merge_crash_loader)

    audit_crash_loader = create_loader(files_per_commit=1)
    audit_crash_loader.audit = CrashingAuditLog(audit_crash_loader.audit.table)
    crash_count += load_and_detect_crash(audit_crash_loader)

    create_loader().load(feeds)
    create_loader().load(feeds)
    return crash_count


def summarize_price_loads(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Count the history versions and successful audit rows per file (`file_id, distributor, load_ts`)."""
    version_events = warehouse.read("price_history").selectExpr(
        "distributor",
        "is_current",
        "stack(2, valid_from, true, valid_to, false) AS (load_ts, added)",
    )
    version_counts = version_events.groupBy("distributor", "load_ts").agg(
        expr("count_if(added) AS versions_added"),
        expr("count_if(added AND is_current) AS still_current"),
        expr("count_if(NOT added) AS versions_closed"),
    )
    audit = AuditLog(warehouse.table("etl_audit_log"))
    audit_file_ids = audit.receipts().select(
        "audit_id", col("file_id").try_cast("long")
    )
    audit_counts = (
        audit.table.read()
        .filter(col("status") == SUCCESS)
        .join(audit_file_ids, "audit_id")
        .groupBy("file_id")
        .agg(count("*").alias("success_audits"))
    )
    return (
        null_safe_join(files, version_counts, ["distributor", "load_ts"], "left")
        .join(audit_counts, "file_id", "left")
        .select(
            "file_id",
            "versions_added",
            "still_current",
            "versions_closed",
            "success_audits",
        )
        .fillna(0)
    )


def price_load_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the inbox's price lists with simulated crashes to show that each is applied exactly once."""
    location = location or create_scratch_folder(spark, "warehouse")
    feeds = land_feeds(spark, data_dir, PRICE_FEED)
    simulate_price_load_crashes(
        lambda: Warehouse(spark, location, seed=data_dir), feeds
    )
    files = read_table(spark, data_dir, "feed_files").filter(col("feed") == PRICE_FEED)
    return summarize_price_loads(Warehouse(spark, location), files)
