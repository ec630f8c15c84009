"""Tests for the JSON summary report and the accuracy of approximate aggregations."""

import json
from bisect import bisect_left, bisect_right

import pytest

from shelfmark import sql
from shelfmark.plans.reports import sketches
from shelfmark.plans.reports.summary import (
    BREAKDOWN_METRICS,
    TOTAL_METRICS,
    summary_report,
)
from shelfmark.sources.files import Files
from tests.support import (
    assert_rows,
    run_duckdb_query,
    get_test_data_dir,
    to_sorted_tuples,
)


@pytest.fixture(params=["given", "awkward"])
def data_dir(request, awkward_dir):
    return get_test_data_dir("sf0.1") if request.param == "given" else awkward_dir


def index_by_key(rows):
    return {row[:-1]: row[-1] for row in to_sorted_tuples(rows)}


def assert_close(estimates, exact):
    assert estimates.keys() == exact.keys()
    for key, count in exact.items():
        assert abs(estimates[key] - count) <= 0.05 * count, key


def test_json_report_matches_result_and_overwrites_previous_report(
    spark, awkward_dir, empty_dir, tmp_path
):
    report_df = summary_report(spark, awkward_dir, str(tmp_path))
    document = json.loads(
        (tmp_path / "summary_report.json").read_text(encoding="utf-8")
    )
    assert list(document) == [*TOTAL_METRICS, *BREAKDOWN_METRICS]
    totals = [(metric, None, document[metric]) for metric in TOTAL_METRICS]
    assert_rows(
        report_df,
        totals
        + [
            (metric, *pair) for metric in BREAKDOWN_METRICS for pair in document[metric]
        ],
    )

    summary_report(spark, empty_dir, str(tmp_path))
    document = json.loads((tmp_path / "summary_report.json").read_text())
    assert document == dict.fromkeys(TOTAL_METRICS, 0) | dict.fromkeys(
        BREAKDOWN_METRICS, []
    )


def test_approx_summary_counts_are_within_tolerance(spark, data_dir):
    exact = index_by_key(
        run_duckdb_query(data_dir, sql.build_statement("summary_report"))
    )
    distinct_counts = {
        key: count for key, count in exact.items() if not key[0].startswith("product_")
    }
    assert_close(
        index_by_key(sketches.approx_summary_counts(spark, data_dir)), distinct_counts
    )


def test_approx_rolling_assortment_is_within_tolerance(spark, data_dir):
    exact = index_by_key(
        run_duckdb_query(data_dir, sql.build_statement("exact_rolling_assortment"))
    )
    assert_close(
        index_by_key(sketches.approx_rolling_assortment(spark, data_dir)), exact
    )


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    query = """SELECT distributor, date_trunc('month', updated_on)::DATE, list(price ORDER BY price)
        FROM raw_prices WHERE isfinite(price) AND price > 0 GROUP BY ALL"""
    prices_by_group = index_by_key(run_duckdb_query(data_dir, query))
    rows = sketches.approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == len(prices_by_group)
    for row in rows:
        prices = prices_by_group[row.distributor, row.month_start]
        assert row.price_rows == len(prices)
        for name, quantile in sketches.QUANTILES.items():
            lower_rank = bisect_left(prices, row[name])
            upper_rank = bisect_right(prices, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.005) * len(prices)
            assert upper_rank >= (quantile - 0.005) * len(prices)


def test_approx_heavy_keys_includes_all_frequent_keys_and_excludes_rare_keys(
    spark, data_dir
):
    exact = index_by_key(
        run_duckdb_query(
            data_dir, "SELECT manufacturer, sku, count(*) FROM raw_prices GROUP BY ALL"
        )
    )
    total = sum(exact.values())
    rows = sketches.approx_heavy_keys(spark, data_dir).collect()
    assert {key for key, count in exact.items() if count >= 0.002 * total} <= {
        row[:2] for row in rows
    }
    for row in rows:
        assert row.total_rows == total
        assert (
            abs(row.rows_estimate - exact[row[:2]]) <= 0.001 * total <= exact[row[:2]]
        )


def test_finds_heavy_hitter_at_frequency_threshold_among_many_rare_keys(spark):
    sku_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1001 = 1 THEN 'light' ELSE STRING(id) END"
    prices_df = spark.range(500_000).selectExpr(
        "CAST(NULL AS STRING) AS manufacturer", f"{sku_expr} AS sku"
    )
    (row,) = sketches.find_heavy_hitters(prices_df).collect()
    assert row[:2] == (None, "heavy") and abs(row.rows_estimate - 1000) <= 125


def test_interrupted_replace_leaves_previous_report_intact(
    spark, write_file, monkeypatch
):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    files = Files(spark)
    target = write_file("report.json", "last")
    source = write_file("new.json", "the new one")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Files, "_rename_over", raise_interrupt)
        files.replace(source, target)
    assert files.read(target) == b"last"
    files.replace(source, target)
    assert files.read(target) == b"the new one"
