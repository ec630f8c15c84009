"""Tests for the analysis jobs against hand-computed results on a small synthetic shop dataset."""

from datetime import date, datetime, timedelta

import pytest

from shelfmark.jobs import discover_jobs
from tests.support import assert_rows, write_tables

DEC = datetime(2023, 12, 1)
JAN, FEB, MAR, APR, MAY, JUN, JUL = (datetime(2024, month, 1) for month in range(1, 8))
APR_5, APR_8, APR_15 = (APR.replace(day=day) for day in (5, 8, 15))
JUN_16 = JUN.replace(day=16)

SAW = ("Acme", "saw")
OLD = ("Acme", "old")
TYPO = ("Acme", "SAW-")
OTHER_SAW = ("Bolt", "saw")
SAW_II = (*SAW, "Tools", "Saw II", '{"barcode":"1","watts":1e3}')
OLD_SAW = (*OLD, "Tools", "Old", '{"replaced_by":"saw"}')


def make_version(values, updated_on, valid_from, valid_to=None):
    return *values, updated_on, valid_from, valid_to, valid_to is None, valid_from


def make_offer(product_key, price, quantity, distributor, valid_from, valid_to=None):
    return make_version(
        (*product_key, price, quantity, distributor), valid_from, valid_from, valid_to
    )


def load(audit_id, table_name, record_count, start_time, duration_seconds, error=None):
    end_time = start_time + timedelta(seconds=duration_seconds)
    status = "ERROR" if error else "SUCCESS"
    return (
        audit_id,
        table_name,
        "MERGE",
        record_count,
        None,
        None,
        start_time,
        end_time,
        status,
        error,
    )


SHOP_TABLES = {
    "product_history": [
        make_version(
            (*SAW, "Tools", "Saw", '{"barcode":"1","watts":1000}'), JAN, JAN, MAR
        ),
        make_version(SAW_II, DEC, MAR),
        make_version(OLD_SAW, JAN, JAN, FEB),
        make_version(OLD_SAW, FEB, FEB),
        make_version((*OTHER_SAW, "Garden", "Saw", '{"barcode":"1"}'), JAN, JAN),
        (*OTHER_SAW, "Garden", "Draft", "null", DEC, JAN, None, False, JAN),
    ],
    "price_history": [
        make_offer(SAW, 10.0, 5, "N", JAN, FEB),
        make_offer(SAW, 10.0, 0, "N", FEB, MAR),
        make_offer(SAW, 20.0, 4, "N", MAR, JUN_16),
        make_offer(SAW, 40.0, 4, "N", JUN_16),
        make_offer(SAW, 10.0, 2, "S", APR),
        make_offer(SAW, 20.0, 0, "W", MAY),
        make_offer(TYPO, 5.0, 1, "S", JUN),
        make_offer(OLD, None, 1, "N", JAN, FEB),
    ],
    "stg_products": [
        (*SAW_II, JUL, JUL),
        (*OLD_SAW, JAN, JUL),
        ("Acme", "new", "Tools", "A", "null", JUN, JUL),
        ("Acme", "new", "Tools", "B", "null", JUL, JUL),
    ],
    "stg_prices": [
        (*SAW, 40.0, 4, "N", JUL, JUL),
        (*SAW, None, 2, "S", JUL, JUL),
        (*OLD, 3.0, 1, "N", JUL, JUL),
        (*OTHER_SAW, 7.0, 1, "N", JUL, JUL),
    ],
    "raw_products": [
        *[(*SAW, "Tools", "Saw", "{}", JAN)] * 2,
        (*SAW, "Tools", "Saw II", "{}", APR_5),
        (*OTHER_SAW, None, " ", "{}", JAN),
    ],
    "raw_prices": [
        (*SAW, 20.0, 4, "N", APR),
        (*SAW, 19.0, 4, "N", APR),
        (*OLD, None, 1, "N", APR),
        (None, "saw", 1.0, -1, "N", APR),
        (*SAW, 21.0, 4, "N", APR_8),
        (*OTHER_SAW, 7.0, 1, "S", APR_8),
        (*OTHER_SAW, 7.0, 1, "S", APR_15),
    ],
    "etl_audit_log": [
        load(1, "prices", 2, JAN, 10),
        load(2, "prices", 0, JAN.replace(day=2), 1, "boom"),
        load(3, "prices", 5, FEB, 121 * 86_400),
        load(4, "products_v2", 4, JAN, 4),
    ],
    "feed_files": [
        (n, n, "products", "f", None, None, True, ts) for n, ts in ((1, JAN), (2, FEB))
    ],
    "product_records": [
        (1, 1, '{"SKU":"a"}'),
        (2, 1, "{}"),
        (3, 2, '{"SKU":1}'),
        (4, 2, '{"SKU":"b"}'),
    ],
}

# Maps each job name to a query over its result (without the SELECT keyword), followed by the expected rows.
EXPECTED = {
    "price_merge_preview": (
        "* FROM {result}",
        (*SAW, "N", "unchanged", 40.0, 40.0, 4, 4, False),
        (*SAW, "S", "changed", 10.0, None, 2, 2, True),
        (*SAW, "W", "absent", 20.0, None, 0, None, False),
        (*TYPO, "S", "absent", 5.0, None, 1, None, False),
        (*OLD, "N", "new", None, 3.0, None, 1, False),
        (*OTHER_SAW, "N", "new", None, 7.0, None, 1, False),
    ),
    "product_merge_preview": (
        "* FROM {result}",
        (*SAW, "changed", 1, True, False, False, False),
        (*OLD, "unchanged", 1, False, False, False, False),
        ("Acme", "new", "new", 2, None, None, None, None),
        (*OTHER_SAW, "absent", 0, None, None, None, None),
    ),
    "new_price_keys": (
        "* FROM {result}",
        (*OLD, 3.0, 1, "N", JUL, True, FEB),
        (*OTHER_SAW, 7.0, 1, "N", JUL, False, None),
    ),
    "flag_latest_products": (
        "title, latest_updated_on, is_latest FROM {result}",
        ("Saw II", JUL, True),
        ("Old", JAN, True),
        ("A", JUL, False),
        ("B", JUL, True),
    ),
    "stringify_price_columns": (
        "* FROM {result} WHERE price IS NULL",
        (*OLD, None, 1, "N", "2024-04-01 00:00:00.000000"),
    ),
    "audit_merge_counts": (
        "* FROM {result}",
        (1, "prices", "SUCCESS", 2, 0),
        (2, "prices", "ERROR", 0, 0),
        (3, "prices", "SUCCESS", 3, 3),
        (4, "products_v2", "SUCCESS", 4, 0),
    ),
    "audit_load_health": (
        "* FROM {result}",
        ("prices", date(2024, 1, 1), 2, 1, 2, 10.0, 10.0, "boom"),
        ("prices", date(2024, 1, 29), 1, 0, 5, 10_454_400.0, 10_454_400.0, None),
        ("products_v2", date(2024, 1, 1), 1, 0, 4, 4.0, 4.0, None),
    ),
    "unaudited_loads": (
        "* FROM {result}",
        ("prices", JUN_16, 1, 1),
        ("products_v2", FEB, 1, 1),
        ("products_v2", MAR, 1, 1),
    ),
    "product_feed_schema_drift": (
        "* FROM {result}",
        (1, "SKU", "string", 1, 0.5, True),
        (2, "SKU", "number", 1, 0.5, True),
        (2, "SKU", "string", 1, 0.5, False),
    ),
    "raw_column_profile": (
        "* FROM {result} WHERE column_name IN ('title', 'price')",
        ("raw_products", "title", 4, 0, 3, 2, 1, 6),
        ("raw_prices", "price", 7, 1, 5, 2, None, None),
    ),
    "price_load_quality": (
        "* FROM {result}",
        ("N", APR, 4, 1, 1, 1, 1, None, False),
        ("N", APR_8, 1, 0, 0, 0, 0, 4.0, True),
        ("S", APR_8, 1, 0, 0, 0, 0, None, False),
        ("S", APR_15, 1, 0, 0, 0, 0, 1.0, False),
    ),
    "sku_collisions": ("* FROM {result}", ("saw", 2, "Acme", "Bolt", 6, 1)),
    "raw_history_reconciliation": (
        "* FROM {result}",
        ("N", APR, 1, 1, 2),
        ("N", APR_8, 0, 1, 0),
        ("S", APR_8, 0, 0, 1),
        ("S", APR_15, 0, 0, 1),
    ),
    "primary_key_violations": (
        "* FROM {result}",
        ("product_history", *OTHER_SAW, None, JAN, 2, 1),
    ),
    "history_integrity_check": (
        "* FROM {result}",
        ("price_history", *OLD, "N", 0, 0, 0),
    ),
    "late_product_overwrites": ("* FROM {result}", (*SAW, MAR, DEC, JAN, True)),
    "stale_offers": ("* FROM {result}", (*SAW, "S", APR, None, 2)),
    "expire_stale_offers": (
        "sku, valid_to, is_current FROM {result} WHERE distributor = 'S'",
        ("saw", JUL, False),
        ("SAW-", None, True),
    ),
    "price_history_repair": (
        "* FROM {result} WHERE sku = 'old'",
        make_offer(OLD, None, 1, "N", JAN),
    ),
    "price_history_rollback": (
        "* FROM {result} WHERE is_current",
        make_offer(SAW, 20.0, 4, "N", MAR),
        make_offer(SAW, 10.0, 2, "S", APR),
        make_offer(SAW, 20.0, 0, "W", MAY),
        make_offer(TYPO, 5.0, 1, "S", JUN),
    ),
    "price_history_archive": (
        "* FROM {result} WHERE distributor = 'N'",
        ("archive", FEB.date(), "N", 2, JAN, JAN),
        ("archive", MAR.date(), "N", 1, FEB, FEB),
        ("live", None, "N", 2, MAR, JUN_16),
    ),
    "price_history_backfill": (
        "* FROM {result}",
        (*SAW, "N", 20.0, 4, APR, APR_8, False),
        (*SAW, "N", 21.0, 4, APR_8, None, True),
        (*OLD, "N", None, 1, APR, None, True),
        (None, "saw", "N", 1.0, -1, APR, None, True),
        (*OTHER_SAW, "S", 7.0, 1, APR_8, None, True),
    ),
    "product_history_by_source_time": (
        "title, valid_from, valid_to, is_current, version_no FROM {result}",
        ("Saw", JAN, APR_5, False, 1),
        ("Saw II", APR_5, None, True, 2),
        (" ", JAN, None, True, 1),
    ),
    "product_history_compaction": (
        "manufacturer, title, updated_on, valid_from, valid_to, is_current, source_rows FROM {result}",
        ("Acme", "Saw", JAN, JAN, MAR, False, 1),
        ("Acme", "Saw II", DEC, MAR, None, True, 1),
        ("Acme", "Old", FEB, JAN, None, True, 2),
        ("Bolt", "Saw", JAN, JAN, None, True, 1),
    ),
    "catalog_as_of": (
        "* FROM {result}",
        (*SAW, "N", 20.0, 4, MAR, True, "Tools", "Saw II"),
        (*SAW, "S", 10.0, 2, APR, True, "Tools", "Saw II"),
        (*SAW, "W", 20.0, 0, MAY, True, "Tools", "Saw II"),
    ),
    "price_change_feed": (
        "* FROM {result} WHERE distributor = 'N'",
        (*SAW, "N", JAN, "listed", None, 10.0, None, 5, None),
        (*SAW, "N", FEB, "quantity", 10.0, 10.0, 5, 0, 1.0),
        (*SAW, "N", MAR, "both", 10.0, 20.0, 0, 4, 2.0),
        (*SAW, "N", JUN_16, "price", 20.0, 40.0, 4, 4, 2.0),
        (*OLD, "N", JAN, "listed", None, None, None, 1, None),
    ),
    "product_attribute_changes": (
        "* FROM {result}",
        (*SAW, MAR, "title", "Saw", "Saw II"),
    ),
    "product_price_timeline": (
        "title, distributor, price, valid_from, valid_to FROM {result}",
        ("Saw", "N", 10.0, JAN, FEB),
        ("Saw", "N", 10.0, FEB, MAR),
        ("Saw II", "N", 20.0, MAR, JUN_16),
        ("Saw II", "N", 40.0, JUN_16, None),
        ("Saw II", "S", 10.0, APR, None),
        ("Saw II", "W", 20.0, MAY, None),
        ("Old", "N", None, JAN, FEB),
    ),
    "prices_with_product_as_of": (
        "price, title, product_updated_on FROM {result}",
        (20.0, "Saw", JAN),
        (19.0, "Saw", JAN),
        (21.0, "Saw II", APR_5),
        (None, None, None),
        (1.0, None, None),
        *[(7.0, " ", JAN)] * 2,
    ),
    "monthly_time_weighted_price": (
        "* FROM {result} WHERE distributor = 'N' AND month(month_start) IN (2, 6)",
        (*SAW, "N", FEB.date(), 29.0, 10.0, 10.0, 10.0),
        (*SAW, "N", JUN.date(), 30.0, 30.0, 20.0, 40.0),
    ),
    "stockout_spells": (
        "* FROM {result}",
        (*SAW, "N", FEB, MAR, 5, 4),
        (*SAW, "W", MAY, None, None, None),
    ),
    "daily_stock_value": (
        "* FROM {result} WHERE string(stock_date) IN ('2024-01-31', '2024-02-01', '2024-06-16')",
        ("N", date(2024, 1, 31), 2, 2, 6, 50.0),
        ("N", FEB.date(), 2, 1, 1, 0.0),
        ("N", JUN_16.date(), 2, 2, 5, 160.0),
        ("S", JUN_16.date(), 2, 2, 3, 25.0),
        ("W", JUN_16.date(), 1, 0, 0, 0.0),
    ),
    "category_price_index": (
        "* FROM {result}",
        ("Tools", FEB.date(), 1, 1.0, 100.0),
        ("Tools", MAR.date(), 1, 2.0, 200.0),
        ("Tools", APR.date(), 1, 1.0, 200.0),
        ("Tools", MAY.date(), 2, 1.0, 200.0),
        ("Tools", JUN.date(), 3, 2 ** (1 / 3), 200 * 2 ** (1 / 3)),
    ),
    "best_price_timeline": (
        "* FROM {result}",
        (*SAW, JAN, FEB, 10.0),
        (*SAW, MAR, APR, 20.0),
        (*SAW, APR, None, 10.0),
        (*TYPO, JUN, None, 5.0),
    ),
    "top_price_moves": (
        "* FROM {result}",
        ("Tools", "rise", 1, *SAW, "N", 20.0, 40.0, 2.0),
    ),
    "best_offer_catalog": (
        "* FROM {result}",
        (*SAW, "Tools", "Saw II", 3, 2, 6, 10.0, "S"),
        (*OLD, "Tools", "Old", 0, 0, 0, None, None),
        (*OTHER_SAW, "Garden", "Saw", 0, 0, 0, None, None),
    ),
    "catalog_coverage": (
        "* FROM {result}",
        ("Acme", 1, 1, 1, 0.5),
        ("Bolt", 0, 1, 0, 0.0),
    ),
    "distributor_comparison": (
        "* FROM {result}",
        ("N", "S", 1, 0, 1, 0.5, 4.0),
        ("N", "W", 1, 0, 1, 1.0, 2.0),
        ("S", "W", 1, 1, 0, 0.5, 0.5),
    ),
    "distributor_price_levels": (
        "* FROM {result}",
        ("N", 1, 2.0),
        ("S", 1, 0.5),
        ("W", 1, 1.0),
    ),
    "stock_value_cube": (
        "* FROM {result} WHERE rolled_up IN (3, 6, 7)",
        (3, "Tools", None, None, 2, 1, 6, 180.0),
        (3, None, None, None, 1, 1, 1, 5.0),
        (6, None, None, "N", 1, 1, 4, 160.0),
        (6, None, None, "S", 2, 2, 3, 25.0),
        (7, None, None, None, 3, 2, 7, 185.0),
    ),
    "price_outliers": (
        "* FROM {result}",
        (*SAW, "N", 40.0, 20.0, 3, "high"),
        (*SAW, "S", 10.0, 20.0, 3, "low"),
    ),
    "product_attribute_table": (
        "* FROM {result}",
        (*SAW, "/barcode", "string", "1", None),
        (*SAW, "/watts", "number", None, 1000.0),
        (*OLD, "/replaced_by", "string", "saw", None),
        (*OTHER_SAW, "/barcode", "string", "1", None),
    ),
    "orphan_offer_matching": ("* FROM {result}", (*TYPO, *SAW, 0, 1)),
    "product_identity_clusters": (
        "* FROM {result}",
        (*SAW, *SAW, 2),
        (*OTHER_SAW, *SAW, 2),
        (*OLD, *OLD, 1),
    ),
    "replacement_chains": ("* FROM {result}", (*OLD, "resolved", "saw", 1)),
}


@pytest.fixture(scope="module")
def shop_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("shop"), SHOP_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, shop_dir, name):
    query_body, *expected_rows = EXPECTED[name]
    assert_rows(
        spark.sql(
            f"SELECT {query_body}", result=discover_jobs()[name](spark, shop_dir)
        ),
        expected_rows,
    )
