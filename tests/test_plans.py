"""Tests for the physical plan properties that determine how a job scales."""

import pytest

from shelfmark import PRICE_RULES, PRODUCT_RULES, read_table, settings, summarize
from shelfmark.jobs import discover_jobs
from shelfmark.operators import merge
from shelfmark.plans.history.checks import broken_chains
from shelfmark.schemas import OFFER_KEY
from tests.samples import T1, T2, T3
from tests.support import (
    assert_rows,
    create_df,
    get_test_data_dir,
    get_physical_plan,
    count_rows_per_task,
)


@pytest.fixture
def plan_of(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )
    return lambda job_name: get_physical_plan(
        discover_jobs()[job_name](spark, get_test_data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("stringify_price_columns", 0),
        ("price_merge_preview", 1),
        ("product_merge_preview", 1),
        ("price_change_feed", 1),
        ("stockout_spells", 1),
        ("monthly_time_weighted_price", 1),
        ("product_attribute_changes", 1),
        ("product_attribute_table", 1),
        ("history_integrity_check", 2),
        ("price_outliers", 2),
        ("stock_value_cube", 5),
    ],
)
def test_job_shuffle_count(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    "history, staging, rules, shuffles",
    [
        ("price_history", "stg_prices", PRICE_RULES, 2),
        ("product_history", "stg_products", PRODUCT_RULES, 1),
    ],
)
def test_merge_shuffle_count(spark, history, staging, rules, shuffles):
    history_df, staged_df = (
        read_table(spark, get_test_data_dir("sf0.001"), name)
        for name in (history, staging)
    )
    plan = get_physical_plan(
        merge.merge_batch(history_df.filter("is_current"), staged_df, rules, T3)
    )
    assert plan.count(" Exchange ") == shuffles


def test_small_feed_shuffles_only_matching_products(spark, monkeypatch):
    current_df = read_table(
        spark, get_test_data_dir("sf0.001"), "product_history"
    ).filter("is_current")
    sku = current_df.filter("sku IS NOT NULL").first().sku
    shuffled_rows = []
    original_fn = merge._close_and_add

    def spy(target_df, *args):
        shuffled_rows.extend(target_df.collect())
        return original_fn(target_df, *args)

    monkeypatch.setattr(merge, "_close_and_add", spy)
    merged_df = merge.merge_batch(
        current_df, current_df.filter(current_df.sku == sku), PRODUCT_RULES, T3
    )
    assert {row.sku for row in shuffled_rows} == {
        sku
    } and merged_df.count() == current_df.count()


@pytest.mark.parametrize("copies", [1, 3000])
def test_integrity_check_task_count_scales_with_history_size(spark, configure, copies):
    configure({settings.TASK_ROWS.key: 100, settings.HOT_KEY_ROWS.key: 500})
    periods = [(T1, T2, False, T1), (T3, None, True, T3)]
    rows = [
        ("m", str(n), 1.0, 1, "North", T1, *period)
        for n in range(1000)
        for period in periods
    ]
    history_df = create_df(spark, "price_history", rows + [rows[0]] * copies)
    violations_df = broken_chains(history_df, OFFER_KEY)
    assert_rows(
        violations_df,
        [("m", str(n), "North", 1, 1, 0 if n else copies) for n in range(1000)],
    )
    assert max(count_rows_per_task(violations_df)) * len(periods) <= 2 * 100


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_price_moves")


def test_filters_are_pushed_down_to_scans(plan_of):
    assert plan_of("catalog_as_of").count("LessThanOrEqual(valid_from,") == 2
    assert plan_of("catalog_coverage").count("EqualTo(is_current,true)") == 2


def test_report_scans_each_table_once_with_column_pruning(spark):
    tables = (
        read_table(spark, get_test_data_dir("sf0.001"), n)
        for n in ("raw_products", "raw_prices")
    )
    scans = [
        line
        for line in get_physical_plan(summarize(*tables)).splitlines()
        if "FileScan" in line
    ]
    assert [scan.partition("ReadSchema: ")[2] for scan in scans] == [
        "struct<manufacturer:string,sku:string,category:string>",
        "struct<sku:string,distributor:string>",
    ]
