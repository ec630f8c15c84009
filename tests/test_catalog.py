"""Tests for manufacturer name resolution and attribute harmonisation, using synthetic ground truth."""

import json

import pytest

from shelfmark.plans.catalog.attributes import (
    attribute_harmonisation,
    harmonise_attributes,
    product_attribute_table,
)
from shelfmark.plans.catalog.manufacturers import (
    resolve_canonical_names,
    manufacturer_name_resolution,
)
from tests.samples import T1
from tests.support import assert_rows, run_duckdb_query, create_df, get_test_data_dir


def test_resolves_name_variants_without_merging_distinct_manufacturers(spark):
    catalog = {
        "Valo Works": "abcd",
        "Nord Tools": "efg",
        "Nord Lights": "hij",
        'The "Best" Co': "kl",
        "Besk": "m",
        "Delta": "pqr",
        "Delta Faucet": "stu",
        "Zeta 工房": "an",
        "?": "o",
    }
    price_cases = {
        " VALO\N{NO-BREAK SPACE}WORKS.": ("z", "Valo Works", "case_or_punctuation"),
        "Valo Works, Inc.": ("y", "Valo Works", "legal_form"),
        "Valo Corp": ("x", "Valo Works", "similar_name"),
        "Walo Works": ("bc", "Valo Works", "similar_name"),
        "Nord Corp": ("hi", "Nord Lights", "similar_name"),
        "best": ("w", 'The "Best" Co', "legal_form"),
        "Various": ("ab", "Various", "canonical"),
        "": ("o", "", "canonical"),
    }
    products = [
        (name, sku, None, None, "{}", T1)
        for name, skus in catalog.items()
        for sku in skus
    ]
    prices = [
        (name, sku, 1.0, 1, "North", T1)
        for name, (skus, *_) in price_cases.items()
        for sku in skus
    ]
    resolved_df = resolve_canonical_names(
        create_df(
            spark, "raw_products", [*products, (None, "a", None, None, "{}", T1)]
        ),
        create_df(spark, "raw_prices", prices * 20),
    )
    assert_rows(
        resolved_df,
        [(name, name, "canonical", len(skus), 0) for name, skus in catalog.items()]
        + [
            (name, *match, 0, 20 * len(skus))
            for name, (skus, *match) in price_cases.items()
        ],
    )


@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_resolves_each_name_variant_exactly_once(spark, awkward_dir, tables):
    data_dir = get_test_data_dir("sf0.01") if tables == "given" else awkward_dir
    rows = manufacturer_name_resolution(spark, data_dir).collect()
    query = """SELECT manufacturer, count(*) FROM (FROM raw_products UNION ALL BY NAME FROM raw_prices)
        WHERE manufacturer IS NOT NULL GROUP BY 1"""
    assert_rows(
        [(r.manufacturer, r.product_rows + r.price_rows) for r in rows],
        run_duckdb_query(data_dir, query),
    )
    name_mappings = {
        (row.manufacturer.strip().lower(), row.canonical_name) for row in rows
    }
    assert len(name_mappings) == len(dict(name_mappings)) < len(rows)


def test_names_and_units_are_harmonised_per_category(spark):
    cases = [
        ("Tools", {"weight_kg": 2}, ("weight", None, 2.0, "kg")),
        ("TOOLS ", {"Weight": "0,5 KG"}, ("weight", None, 0.5, "kg")),
        ("Tools", {"weight": "250g"}, ("weight", None, 0.25, "kg")),
        ("Tools", {"mass": "2 lbs"}, ("weight", None, 0.90718474, "kg")),
        ("Tools", {"weight": "1,000 g"}, ("weight", "1,000 g", None, None)),
        ("Screws", {"weight": "4g"}, ("weight", None, 4.0, "g")),
        ("Screws", {"weightGrams": 6}, ("weight", None, 6.0, "g")),
        ("Screws", {"weight_kg": 0.01}, ("weight", None, 10.0, "g")),
        (None, {"Colour": " red"}, ("color", "red", None, None)),
        (None, [{"name": "color", "value": "red"}], ("color", "red", None, None)),
        (None, {"box": {"size_cm": {"l": 3}}}, ("box.size.length", None, 3.0, "cm")),
        (None, {"watts": 90, "warranty_months": None}, ("power", None, 90.0, "w")),
        (None, {"made_in": "Peru"}, ("made_in", "Peru", None, None)),
        (None, {"pages_per_min": 12}, ("pages_per_min", None, 12.0, None)),
        (None, {"ean": "0012"}, ("barcode", "0012", None, None)),
        (None, {"tags": ["3 pack"]}, ("tags", "3 pack", None, None)),
        (None, "see sheet", ("note", "see sheet", None, None)),
    ]
    rows = [
        (
            "Acme",
            str(index),
            category,
            None,
            json.dumps(details),
            T1,
            T1,
            None,
            True,
            T1,
        )
        for index, (category, details, _) in enumerate(cases)
    ]
    result_df = harmonise_attributes(create_df(spark, "product_history", rows))
    assert_rows(
        result_df.select("sku", "attribute", "text_value", "number_value", "unit"),
        [(str(index), *case[2]) for index, case in enumerate(cases)],
    )


@pytest.mark.parametrize("tables", ["given", "awkward"])
def test_harmonisation_keeps_all_values_with_one_unit_per_category_attribute(
    spark, awkward_dir, tables
):
    data_dir = get_test_data_dir("sf0.01") if tables == "given" else awkward_dir
    rows = attribute_harmonisation(spark, data_dir).collect()
    values_df = product_attribute_table(spark, data_dir).filter(
        "json_type <> 'null' AND path <> '/0/name'"
    )
    assert len(rows) == values_df.count()
    units = {((row.category, row.attribute), row.unit) for row in rows if row.unit}
    assert len(units) == len(dict(units))
