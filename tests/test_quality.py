"""Tests for data quality checks on price loads, using synthetic price lists with injected errors."""

import re
from datetime import timedelta

import pytest
from pyspark.sql.functions import lit

from shelfmark import settings
from shelfmark.plans.market.offers import find_pack_priced_offers
from shelfmark.plans.quality import price_loads
from shelfmark.plans.quality.deliveries import find_delivery_gaps, find_misscaled_loads
from tests.samples import T1
from tests.support import assert_rows, create_df, get_physical_plan


def week(offset):
    return T1 + timedelta(weeks=offset)


def loads(spark, batches):
    rows = [
        (*row, "North", week(n)) for n, batch in enumerate(batches) for row in batch
    ]
    return create_df(spark, "raw_prices", rows)


@pytest.mark.parametrize("flood, paths", [(2, 1), (3000, 2)])
def test_large_loads_are_grouped_by_key_in_bounded_partitions(
    spark, configure, flood, paths
):
    configure({settings.TASK_ROWS.key: 100, settings.HOT_KEY_ROWS.key: 500})
    rows = [("m", str(n), 1.0, 1) for n in range(2000)] + [
        ("m", "0", 1.0, None),
        ("m", "1", 1.0, 1),
    ]
    scored_df = price_loads.score_loads(
        loads(spark, [rows + [("m", None, n, 1) for n in range(flood)]])
    )
    plan = get_physical_plan(scored_df)
    num_partitions, child_node = re.search(
        r"hashpartitioning\(.*sku#\d+, (\d+)\).*\n(.*)", plan
    ).groups()
    assert (
        int(num_partitions) >= 20
        and "Aggregate" not in child_node
        and plan.count("LocalTableScan") == paths
    )
    assert_rows(
        scored_df, [("North", week(0), 2002 + flood, flood, 1, 1, 2, None, False)]
    )


def test_duplicate_loads_require_equal_row_multisets(spark):
    a, b = ("m", None, 0.0, 1), (None, "m", 0.0, 1)
    batches = [
        [a, a, b],
        [a, b, b],
        [b, a, ("m", None, -0.0, 1)],
        [("m", "", 0.0, 1), a, b],
        [b, a, a],
    ]
    duplicates_df = price_loads.repeated_loads(loads(spark, batches))
    assert_rows(
        duplicates_df, [("North", week(2), week(0), 3), ("North", week(4), week(0), 3)]
    )


def test_hash_collisions_are_not_flagged_as_duplicate_loads(spark, monkeypatch):
    original_row_hash = price_loads.row_hash
    monkeypatch.setattr(
        price_loads,
        "row_hash",
        lambda seed: original_row_hash(seed) if seed else lit(1),
    )
    batches = [[("m", sku, 1.0, 1)] for sku in "abb"]
    assert_rows(
        price_loads.repeated_loads(loads(spark, batches)),
        [("North", week(2), week(1), 1)],
    )


def test_detects_load_priced_in_cents_despite_hot_key(spark):
    hot_key_rows = [("m", "to order", 5.0, 1)] * 50
    batches = [
        [("m", str(n), factor * (n + 1.0), 1) for n in range(5)] + hot_key_rows
        for factor in (1, 1.1, 100, 0.9)
    ]
    assert_rows(
        find_misscaled_loads(loads(spark, batches)), [("North", week(2), 100.0, 6, 5)]
    )


def test_detects_loads_priced_in_cents_by_comparing_distributors(spark):
    factors_by_distributor = {
        "mostly cents": (1, 100, 100),
        "new": (100,),
        "a": (1.1, 1.1),
        "b": (0.9,),
    }
    rows = [
        ("m", str(sku), factor * sku, 1, distributor, week(n))
        for distributor, factors in factors_by_distributor.items()
        for n, factor in enumerate(factors)
        for sku in (1.0, 2.0, 3.0)
    ]
    prices_df = create_df(spark, "raw_prices", rows)
    loads_in_cents = [("mostly cents", week(n), 100.0, 3, 3) for n in (1, 2)]
    assert_rows(
        find_misscaled_loads(prices_df),
        [*loads_in_cents, ("new", week(0), 100.0, 3, 3)],
    )
    assert_rows(
        find_misscaled_loads(prices_df.filter("distributor = 'mostly cents'")),
        loads_in_cents,
    )


def test_reloads_and_corrections_do_not_count_as_separate_deliveries(spark):
    load_times = {
        "twice": [
            week(n) + timedelta(minutes=delay) for n in range(6) for delay in (0, 10)
        ],
        "corrected": [
            week(n) + timedelta(days=delay) for n in (0, 1, 2, 4, 5) for delay in (0, 1)
        ],
        "hourly": [week(5) + timedelta(hours=n) for n in range(25) if n != 7],
    }
    rows = [
        ("m", "s", 1.0, 1, name, ts)
        for name, timestamps in load_times.items()
        for ts in timestamps
    ]
    gaps_df = find_delivery_gaps(create_df(spark, "raw_prices", rows)).select(
        "distributor", "usual_days", "missed_loads"
    )
    assert_rows(gaps_df, [("corrected", 7.0, 1), ("hourly", 1 / 24, 1)])


def test_detects_missed_deliveries_and_stale_feeds(spark):
    delivery_weeks = {
        "steady": range(8),
        "gap": [0, 1, 2, 5, 6, 7],
        "silent": [0, 1, 2],
        "once": [0],
    }
    rows = [
        ("m", "s", 1.0, 1, name, week(n))
        for name, weeks in delivery_weeks.items()
        for n in weeks
    ]
    assert_rows(
        find_delivery_gaps(create_df(spark, "raw_prices", rows * 2)),
        [("gap", week(2), week(5), 7.0, 2), ("silent", week(2), None, 7.0, 4)],
    )


def test_distinguishes_pack_price_from_high_unit_price(spark):
    scd_values = (T1, T1, None, True, T1)
    prices = {"a": 9.0, "b": 10.0, "c": 10.0, "per pack": 110.0, "dear": 40.0}
    offers_df = create_df(
        spark,
        "price_history",
        [("m", "s", p, 1, d, *scd_values) for d, p in prices.items()],
    )
    product = ("m", "s", None, None, '{"package":{"units":10}}', *scd_values)
    pack_priced_df = find_pack_priced_offers(
        create_df(spark, "product_history", [product]), offers_df
    )
    assert_rows(pack_priced_df, [("m", "s", "per pack", 110.0, 10, 11.0, 10.0)])
