"""Tests that compare each deterministic job with its DuckDB reference query."""

from pathlib import Path

import pytest

from shelfmark import sql
from shelfmark.jobs import discover_jobs
from tests.support import assert_matches_statement, get_test_data_dir, get_physical_plan

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if sql.has_statement(name)]

# Job name -> (reference statement, columns excluded as implementation-specific or time-dependent).
PARTLY_DETERMINISTIC_JOBS = {
    "multi_feed_incremental": ("price_run_counts", ["error_message"]),
    "product_load_audit": ("product_audit_counts", ["end_time", "error_message"]),
    "feed_dry_run": ("file_verdicts", ["problem"]),
    "price_star_schema": ("described_price_facts", ["product_key", "distributor_key"]),
}

# Jobs that switch to a different query plan for skewed keys or many distributors.
JOBS_WITH_ALTERNATE_PLAN = [
    "best_price_timeline",
    "distributor_comparison",
    "flag_latest_products",
    "history_integrity_check",
    "late_product_overwrites",
    "load_products_incremental",
    "merge_staged_prices",
    "merge_staged_products",
    "new_price_keys",
    "price_history_repair",
    "price_star_schema",
    "prices_with_product_as_of",
    "product_attribute_changes",
    "product_history_by_source_time",
    "product_history_compaction",
    "product_price_timeline",
    "raw_history_reconciliation",
    "stale_offers",
    "stockout_spells",
]

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check(spark, name, data_dir):
    statement_name, excluded_columns = PARTLY_DETERMINISTIC_JOBS.get(name, (name, []))
    result_df = JOBS[name](spark, data_dir)
    assert_matches_statement(
        result_df.drop(*excluded_columns), statement_name, data_dir
    )
    return result_df


@pytest.mark.parametrize("name", [*JOBS_WITH_SQL, *PARTLY_DETERMINISTIC_JOBS])
def test_matches_sql_on_sample_tables(spark, name, written_plans):
    plans = [
        get_physical_plan(check(spark, name, get_test_data_dir("sf0.01"))),
        *written_plans,
    ]
    assert [
        operator
        for operator in FORBIDDEN_OPERATORS
        for plan in plans
        if operator in plan
    ] == []


@pytest.mark.parametrize("name", [*JOBS_WITH_SQL, *PARTLY_DETERMINISTIC_JOBS])
def test_matches_sql_on_sample_tables_with_nulls_and_duplicates(spark, name):
    if not Path(data_dir := get_test_data_dir("odd")).exists():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    check(spark, name, data_dir)


@pytest.mark.parametrize("name", [*JOBS_WITH_SQL, *PARTLY_DETERMINISTIC_JOBS])
def test_matches_sql_on_edge_case_tables(spark, name, awkward_dir):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS_WITH_ALTERNATE_PLAN)
def test_matches_sql_with_skew_handling_plans(
    spark, name, awkward_dir, tiny_thresholds, written_plans
):
    plans = [get_physical_plan(check(spark, name, awkward_dir)), *written_plans]
    assert [
        operator
        for operator in FORBIDDEN_OPERATORS
        for plan in plans
        if operator in plan
    ] == []


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, name, empty_dir):
    if sql.has_statement(name):
        check(spark, name, empty_dir)
    else:
        rows = JOBS[name](spark, empty_dir).collect()
        assert [row for row in rows if row.asDict().get("estimate") != 0] == []
