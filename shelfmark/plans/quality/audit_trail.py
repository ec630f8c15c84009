"""Audit log reporting and reconciliation against the history tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    median,
    struct,
    when,
)

from shelfmark.functions.times import epoch_micros, seconds_between, week_start
from shelfmark.operators.intervals import range_join
from shelfmark.operators.keyed import union_by_name
from shelfmark.plans.loads.incremental import PRICE_TARGET, PRODUCT_TARGET
from shelfmark.plans.loads.intake import ERROR, SUCCESS
from shelfmark.operators.skew import broadcast_or_skew_join
from shelfmark.schemas import OFFER_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import read_table

CHANGE_KEY = ["table_name", "changed_at"]


def compute_weekly_load_health(audit_log: DataFrame) -> DataFrame:
    """Aggregate load counts, failures, volume and successful load durations per table and week.

    The median is exact: each group has only one row per load in that week, regardless of load size.
    """
    is_failed = col("status") == ERROR
    duration = seconds_between("start_time", "end_time").cast("double")
    success_duration = when(col("status") == SUCCESS, duration)
    failure_order = when(is_failed, struct("start_time", "audit_id"))
    return audit_log.groupBy(
        "table_name", week_start("start_time").alias("week_start")
    ).agg(
        count("*").alias("loads"),
        count_if(is_failed).alias("errors"),
        F.sum("records_processed").alias("records_processed"),
        median(success_duration).alias("median_seconds"),
        F.max(success_duration).alias("max_seconds"),
        max_by("error_message", failure_order).alias("last_error"),
    )


def extract_change_events(
    price_history: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Return one event for each time a history row was added or closed, using the audit log's table names."""
    events_per_table = (
        history.selectExpr(
            *target.rules.keys,
            "stack(2, valid_from, true, valid_to, false) AS (changed_at, is_added)",
        ).withColumn("table_name", lit(target.audit_name))
        for history, target in (
            (price_history, PRICE_TARGET),
            (product_history, PRODUCT_TARGET),
        )
    )
    return union_by_name(*events_per_table).filter(isnotnull("changed_at"))


def _with_enclosing_loads(change_times: DataFrame, audit_log: DataFrame) -> DataFrame:
    successful_loads = audit_log.filter(col("status") == SUCCESS)
    range_cols = (
        epoch_micros(name) for name in ("changed_at", "start_time", "end_time")
    )
    return range_join(
        change_times, successful_loads, ["table_name"], *range_cols
    ).select(*CHANGE_KEY, "audit_id")


def reconstruct_audit_counts(
    audit_log: DataFrame, change_events: DataFrame
) -> DataFrame:
    """Count the history rows that each audited load closed and those it inserted for new keys.

    The range join runs only on distinct change times; history rows are then attached with an equi-join.
    """
    load_lookup = _with_enclosing_loads(
        change_events.select(*CHANGE_KEY).distinct(), audit_log
    )
    counts_per_key = (
        broadcast_or_skew_join(change_events, load_lookup, CHANGE_KEY, "inner")
        .groupBy("audit_id", *OFFER_KEY)
        .agg(
            expr("count_if(is_added) AS added"),
            expr("count_if(NOT is_added) AS closed"),
        )
    )
    counts_per_load = counts_per_key.groupBy("audit_id").agg(
        expr("sum(IF(closed = 0, added, 0)) AS records_inserted"),
        F.sum("closed").alias("records_updated"),
    )
    loads = audit_log.select("audit_id", "table_name", "status")
    return loads.join(counts_per_load, "audit_id", "left").fillna(0)


def find_unaudited_changes(audit_log: DataFrame, change_events: DataFrame) -> DataFrame:
    """Return change times not covered by any successful load, with counts of rows added and closed."""
    change_times = change_events.groupBy(*CHANGE_KEY).agg(
        expr("count_if(is_added) AS rows_added"),
        expr("count_if(NOT is_added) AS rows_closed"),
    )
    change_times = materialize(change_times, "change-times")
    return change_times.join(
        _with_enclosing_loads(change_times, audit_log), CHANGE_KEY, "left_anti"
    )


def _read_audit_log_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    audit_log, *histories = (
        read_table(spark, data_dir, name)
        for name in ("etl_audit_log", "price_history", "product_history")
    )
    return audit_log, extract_change_events(*histories)


def audit_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly load counts, failures, volume and duration per history table."""
    return compute_weekly_load_health(read_table(spark, data_dir, "etl_audit_log"))


def audit_merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the inserted and updated counts that past loads never wrote to the audit log."""
    return reconstruct_audit_counts(*_read_audit_log_and_changes(spark, data_dir))


def unaudited_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find history changes with no matching audit row, since audit writes may fail."""
    return find_unaudited_changes(*_read_audit_log_and_changes(spark, data_dir))
