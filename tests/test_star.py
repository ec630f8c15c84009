"""Tests for star schema surrogate keys and placeholder dimension members, using hand-built histories."""

from shelfmark.plans.exports.star import PriceStarSchema, price_star_schema
from tests.samples import T1, T2, T3
from tests.support import assert_rows, create_df


def products(spark, *versions):
    rows = [
        ("Acme", sku, "Tools", title, "{}", start, start, None, True, start)
        for sku, title, start in versions
    ]
    return create_df(spark, "product_history", rows)


def prices(spark, *versions):
    rows = [
        ("Acme", sku, 1.0, 1, distributor, start, start, None, True, start)
        for sku, distributor, start in versions
    ]
    return create_df(spark, "price_history", rows)


def keys(star):
    product_keys_df = star.products.read().select("product_key", "sku", "valid_from")
    return set(product_keys_df.collect()), set(star.distributors.read().collect())


def test_incremental_refresh_preserves_surrogate_keys_and_earlier_partitions(
    spark, tmp_path
):
    star = PriceStarSchema(spark, str(tmp_path))
    old_prices = [("A", "North", T1), ("X", "North", T1), ("A", "North", T2)]
    star.refresh(
        products(spark, ("A", "Saw", T2), ("X", "Withdrawn", T2)),
        prices(spark, *old_prices),
    )
    initial_keys = keys(star)
    first_month_dirs = star.facts.folders(["202402"])

    new_prices = [("A", "East", T3), ("X", "East", T3)]
    catalog_df = products(
        spark, ("A", "Hand saw", T2), ("A", "Bow saw", T3), ("U", "Unsold", T3)
    )
    star.refresh(catalog_df, prices(spark, *old_prices, *new_prices), since=T2)

    product_keys, distributor_keys = keys(star)
    assert initial_keys[0] < product_keys and initial_keys[1] < distributor_keys
    assert len({key for key, *_ in product_keys}) == len(product_keys) == 6
    assert star.facts.folders(["202402"]) == first_month_dirs != []
    assert_rows(
        star.read().select(
            "sku", "distributor", "valid_from", "title", "product_valid_from"
        ),
        [
            ("A", "North", T1, None, None),
            ("A", "North", T2, "Hand saw", T2),
            ("A", "East", T3, "Bow saw", T3),
            ("X", "North", T1, None, None),
            ("X", "East", T3, None, None),
        ],
    )


def test_surrogate_keys_map_one_to_one_to_natural_keys(spark, awkward_dir):
    facts = price_star_schema(spark, awkward_dir).collect()
    assert facts
    for surrogate_key_col, natural_key_cols in {
        "product_key": ("manufacturer", "sku", "product_valid_from"),
        "distributor_key": ("distributor",),
    }.items():
        key_pairs = {
            (fact[surrogate_key_col], tuple(fact[name] for name in natural_key_cols))
            for fact in facts
        }
        surrogate_keys, natural_keys = map(set, zip(*key_pairs))
        assert None not in surrogate_keys and len(surrogate_keys) == len(
            natural_keys
        ) == len(key_pairs)
