"""Tests for the SCD Type 2 merge, using hand-written cases and a row-by-row reference implementation."""

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmark import PRICE_RULES, PRODUCT_RULES, merge_history
from shelfmark.operators.merge import LINEAGE_SCHEMA, merge_batches
from shelfmark.schemas import (
    LONG,
    PRICES_SCHEMA,
    PRODUCTS_SCHEMA,
    TABLE_SCHEMAS,
    TIMESTAMP,
    VERSION_SCHEMA,
    columns,
)
from shelfmark.session import create_local_df, materialize
from tests.samples import T1, T2, T3
from tests.support import assert_rows, create_df

# Per SKU: the (price, quantity) rows of two batches, then the expected versions with valid_from and valid_to.
PRICE_CASES = {
    "unchanged": ([(10, 5)], [(10, 5)], [(10, 5, T1, None)]),
    "price": ([(10, 5)], [(11, 5)], [(10, 5, T1, T2), (11, 5, T2, None)]),
    "quantity": ([(10, 5)], [(10, 0)], [(10, 5, T1, T2), (10, 0, T2, None)]),
    "blank": ([(10, 5)], [(None, 5)], [(10, 5, T1, T2), (None, 5, T2, None)]),
    "new": ([], [(7, 1)], [(7, 1, T2, None)]),
    "repeated": ([], [(7, 1), (8, 1), (None, 9)], [(8, 1, T2, None)]),
    "absent": ([(10, 5)], [], [(10, 5, T1, None)]),
    None: ([(1, 4)], [(1, 4)], [(1, 4, T1, None)]),
}

# Per SKU: the (title, updated_on day) rows of two batches, then expected rows with valid_to and is_current.
PRODUCT_CASES = {
    "later": ([("A", 1)], [("A", 2)], [("A", 1, T2, False), ("A", 2, None, True)]),
    "older": ([("A", 2)], [("A", 1)], [("A", 2, None, True)]),
    "older, changed": (
        [("A", 2)],
        [("B", 1)],
        [("A", 2, T2, False), ("B", 1, None, True)],
    ),
    "replayed": (
        [("A", 1), ("B", 2)],
        [("A", 1), ("B", 2)],
        [("A", 1, None, False), ("B", 2, None, True)],
    ),
    "tied": ([("A", 1), ("B", 1)], [], [("A", 1, None, False), ("B", 1, None, True)]),
    "copies": (
        [],
        [("A", 1)] * 3,
        [("A", 1, None, False)] * 2 + [("A", 1, None, True)],
    ),
}


def run_price_merge(spark, rules):
    history_df = create_df(spark, "price_history", [])
    for batch_id, load_ts in enumerate((T1, T2)):
        rows = [
            ("Acme", sku, *values, "North", load_ts)
            for sku, case in PRICE_CASES.items()
            for values in case[batch_id]
        ]
        staged_df = create_df(spark, "raw_prices", rows)
        history_df = materialize(
            merge_history(history_df, staged_df, rules, load_ts), "test"
        )
    return history_df


def test_price_merge_produces_expected_versions(spark):
    expected = [
        (
            "Acme",
            sku,
            price and float(price),
            quantity,
            "North",
            start,
            start,
            end,
            not end,
            start,
        )
        for sku, case in PRICE_CASES.items()
        for price, quantity, start, end in case[2]
    ]
    assert_rows(run_price_merge(spark, PRICE_RULES), expected)


def test_non_null_safe_comparison_misses_price_change_to_null(spark):
    history_df = run_price_merge(spark, replace(PRICE_RULES, null_safe=False))
    assert_rows(
        history_df.filter("sku = 'blank'").select("price", "is_current"), [(10.0, True)]
    )
    assert history_df.filter("sku = 'price'").count() == 2


def test_product_merge_produces_expected_versions(spark):
    history_df = create_df(spark, "product_history", [])
    for batch_id, load_ts in enumerate((T1, T2)):
        rows = [
            ("Acme", sku, "Tools", title, "{}", datetime(2024, 1, day))
            for sku, case in PRODUCT_CASES.items()
            for title, day in case[batch_id]
        ]
        staged_df = create_df(spark, "raw_products", rows)
        history_df = materialize(
            merge_history(history_df, staged_df, PRODUCT_RULES, load_ts), "test"
        )
    assert_rows(
        history_df.selectExpr(
            "sku", "title", "day(updated_on)", "valid_to", "is_current"
        ),
        [(sku, *row) for sku, case in PRODUCT_CASES.items() for row in case[2]],
    )


def merge_row_by_row(history, batch, rules, batch_id, load_ts):
    def get_sort_key(row):
        return [(row[name] is not None, row[name]) for name in rules.rank]

    def get_merge_key(row):
        return tuple(row[name] for name in rules.keys)

    for key in {get_merge_key(row) for row in batch}:
        *superseded_rows, top_row = sorted(
            (row for row in batch if get_merge_key(row) == key), key=get_sort_key
        )
        current_rows = [
            row for row in history if row["is_current"] and get_merge_key(row) == key
        ]
        for row in current_rows:
            is_newer = (
                rules.newer_is_change and top_row["updated_on"] > row["updated_on"]
            )
            if is_newer or any(top_row[name] != row[name] for name in rules.tracked):
                row.update(valid_to=load_ts, is_current=False, closed_by=batch_id)
        metadata = {"valid_from": load_ts, "ingestion_timestamp": load_ts}
        metadata |= {
            "added_by": batch_id,
            "inserted_by": None if current_rows else batch_id,
        }
        if not any(row["is_current"] for row in current_rows):
            history.append({**top_row, **metadata, "is_current": True})
        if rules.keeps_older_rows and not current_rows:
            history.extend(
                {**row, **metadata, "is_current": False} for row in superseded_rows
            )


@pytest.mark.parametrize(
    "rules, schema", [(PRICE_RULES, PRICES_SCHEMA), (PRODUCT_RULES, PRODUCTS_SCHEMA)]
)
@given(rng=st.randoms(use_true_random=True))
def test_single_pass_merge_matches_sequential_merges(spark, rules, schema, rng):
    def make_random_row():
        return {
            "manufacturer": rng.choice(["Acme", None]),
            "sku": str(rng.randrange(25)),
            "distributor": "North",
            "price": rng.choice([1.0, 2.0, None]),
            "quantity": 1,
            "category": None,
            "title": rng.choice(["Saw", "Saw", None]),
            "details": "{}",
            "updated_on": rng.choice([T1, T2, T3]),
        }

    history = [
        {**make_random_row(), "valid_from": T1, "is_current": True} for _ in range(50)
    ]
    current_df = create_local_df(spark, history, columns(schema, VERSION_SCHEMA))
    staged = []
    for batch_id in range(5):
        batch, load_ts = [make_random_row() for _ in range(50)], T3 + timedelta(
            days=batch_id // 2
        )
        staged += [
            {**values, "batch": batch_id, "load_ts": load_ts} for values in batch
        ]
        merge_row_by_row(history, batch, rules, batch_id, load_ts)
    rng.shuffle(staged)
    staged = create_local_df(
        spark, staged, columns(schema, batch=LONG, load_ts=TIMESTAMP)
    )
    expected_df = create_local_df(
        spark, history, columns(schema, VERSION_SCHEMA, LINEAGE_SCHEMA)
    )
    assert_rows(
        merge_batches(current_df, staged.repartition(rng.randint(1, 5)), rules),
        expected_df,
    )


@pytest.mark.parametrize(
    "rules, staging, target",
    [
        (PRICE_RULES, "stg_prices", "price_history"),
        (PRODUCT_RULES, "stg_products", "product_history"),
    ],
)
def test_merge_is_idempotent(spark, awkward_dir, rules, staging, target):
    history_df, staged_df = (
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{awkward_dir}/{name}.parquet")
        for name in (target, staging)
    )
    merged_df = materialize(
        merge_history(history_df, staged_df, rules, datetime(2024, 8, 1)), "test"
    )
    assert_rows(
        merge_history(merged_df, staged_df, rules, datetime(2024, 8, 2)), merged_df
    )
