"""Extract typed, normalized attributes from the current catalog's free-form `details`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    create_map,
    expr,
    forall,
    isnotnull,
    isnull,
    lower,
    mode,
    regexp_extract,
    regexp_replace,
    split,
    to_json,
    transform,
    translate,
    trim,
    try_element_at,
    try_variant_get,
    when,
)

from shelfmark.functions.json_values import json_double, parse_json
from shelfmark.functions.values import evaluate_once
from shelfmark.operators.json_tree import flatten_json, nesting_depth
from shelfmark.operators.skew import broadcast_or_skew_join
from shelfmark.operators.versions import (
    get_current_products,
    filter_complete_product_keys,
)
from shelfmark.schemas import PRODUCT_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import read_table

# Units by dimension, each with its conversion factor to the base unit (listed first).
UNITS = {
    "weight": {"g": 1, "mg": 0.001, "kg": 1000, "oz": 28.349523125, "lb": 453.59237},
    "length": {"mm": 1, "cm": 10, "m": 1000, "in": 25.4, "ft": 304.8},
    "capacity": {"mb": 1, "gb": 1000, "tb": 1_000_000},
    "duration": {"months": 1, "years": 12},
    "power": {"w": 1, "kw": 1000},
    "voltage": {"v": 1},
    "brightness": {"lm": 1},
}
UNIT_ALIASES = {
    "grams": "g",
    "lbs": "lb",
    "inch": "in",
    "inches": "in",
    "month": "months",
    "year": "years",
    "watts": "w",
    "volts": "v",
    "lumens": "lm",
}
ATTRIBUTE_ALIASES = {
    "colour": "color",
    "mass": "weight",
    "ean": "barcode",
    "gtin": "barcode",
    "upc": "barcode",
    "l": "length",
    "w": "width",
    "h": "height",
}

# A comma before exactly three digits may be a thousands separator, so such values are not parsed.
_MEASUREMENT_PATTERN = r"\A\s*([+-]?\d+(?:\.\d+|,(?!\d{3}\D)\d+)?)\s*([a-z]+)\s*\z"


def flatten_details(products: DataFrame, depth: int) -> DataFrame:
    """Flatten `details` into one typed row per scalar, identified by its JSON Pointer `path`."""
    flattened_df = flatten_json(products, "details", depth)
    json_type = col("json_type")
    return flattened_df.withColumns(
        {
            "text_value": when(
                json_type.isin("string", "boolean"), col("value").try_cast("string")
            ),
            "number_value": when(json_type == "number", json_double(col("value"))),
        }
    ).drop("value")


def extract_attributes(product_history: DataFrame) -> DataFrame:
    """Return the flattened details of the current products."""
    products = get_current_products(
        filter_complete_product_keys(product_history)
    ).select(*PRODUCT_KEY, "details")
    return flatten_details(
        products, nesting_depth(product_history.filter("is_current"), "details")
    )


def harmonise_attributes(product_history: DataFrame) -> DataFrame:
    """Normalize the attribute names and units of the current products.

    The unit is parsed from a name suffix (`weight_kg`), the name itself (`watts`) or the value
    (`"0,4 KG"`). Within a category, all values of an attribute are converted to its most common
    unit. `source_name`, `source_value` and `source_unit` record the original data.
    """
    products = get_current_products(
        filter_complete_product_keys(product_history)
    ).select(
        *PRODUCT_KEY, "category", _pairs_to_objects(col("details")).alias("details")
    )
    depth = nesting_depth(product_history.filter("is_current"), "details")
    flattened_df = flatten_details(products, depth).filter("json_type <> 'null'")
    attributes = materialize(_with_name_and_unit(flattened_df), "attributes")

    group_keys = ["shelf", "attribute", "dimension"]
    most_common_units = (
        attributes.filter(isnotnull("source_unit"))
        .groupBy(*group_keys)
        .agg(mode("source_unit", deterministic=True).alias("unit"))
    )
    unit_scales = {
        unit: float(scale) for units in UNITS.values() for unit, scale in units.items()
    }
    factor = _map_lookup(unit_scales, col("source_unit")) / _map_lookup(
        unit_scales, col("unit")
    )
    return broadcast_or_skew_join(attributes, most_common_units, group_keys).select(
        *PRODUCT_KEY,
        "category",
        "attribute",
        when(isnull("amount"), trim("source_value")).alias("text_value"),
        coalesce(F.round(col("amount") * factor, 9), "amount").alias("number_value"),
        "unit",
        "source_name",
        "source_value",
        "source_unit",
    )


def _pairs_to_objects(details: Column) -> Column:
    """Rewrite `[{"name": n, "value": v}, ...]` as `[{n: v}, ...]`, leaving other strings unchanged."""
    pairs = try_variant_get(
        parse_json(details), "$", "array<struct<name:string,value:variant>>"
    )

    def serialize_pairs(pairs: Column) -> Column:
        is_complete = forall(
            pairs, lambda pair: pair["name"].isNotNull() & pair["value"].isNotNull()
        )
        objects = transform(pairs, lambda pair: create_map(pair["name"], pair["value"]))
        return when(is_complete, to_json(objects))

    return coalesce(
        when(details.startswith("["), evaluate_once(pairs, serialize_pairs)), details
    )


def _map_lookup(mapping: dict, key: Column) -> Column:
    """Look up `key` in one of this module's mappings, returning null if it is missing."""
    entries = ", ".join(f"{name!r}, {value!r}" for name, value in mapping.items())
    value_type = "string" if isinstance(next(iter(mapping.values())), str) else "double"
    return try_element_at(
        expr(f"map({entries})").cast(f"map<string,{value_type}>"), key
    )


def _with_name_and_unit(flattened_df: DataFrame) -> DataFrame:
    """Parse each flattened value into a canonical `attribute` name, an `amount` and its source unit."""
    dimension_by_unit = {
        unit: dimension for dimension, units in UNITS.items() for unit in units
    }
    units = {unit: unit for unit in dimension_by_unit} | UNIT_ALIASES
    suffix_pattern = rf"_({'|'.join(units)})(?=/|\z)"

    # '/Box/0/weightGrams' becomes 'box/weight_grams'.
    unindexed_path = regexp_replace("path", r"/\d+(?=/|\z)", "")
    underscored_path = regexp_replace(
        unindexed_path, r"(?<=\p{Ll})(?=\p{Lu})|(?:~[01]|[^\p{L}\p{N}/])+", "_"
    )
    normalized_df = flattened_df.withColumns(
        {
            "name": lower(
                regexp_replace(underscored_path, r"\A/_?|(?<=/)_|_(?=/|\z)", "")
            ),
            "value_unit": _map_lookup(
                units, regexp_extract(lower("text_value"), _MEASUREMENT_PATTERN, 2)
            ),
        }
    )
    amount_text = translate(
        regexp_extract(lower("text_value"), _MEASUREMENT_PATTERN, 1), ",", "."
    )
    parsed_df = normalized_df.withColumns(
        {
            "amount": coalesce(
                "number_value",
                when(isnotnull("value_unit"), amount_text.try_cast("double")),
            ),
            "suffix_unit": _map_lookup(
                units, regexp_extract("name", suffix_pattern, 1)
            ),
            "name_unit": _map_lookup(UNIT_ALIASES, col("name")),
        }
    )
    has_amount = isnotnull("amount")
    unit = when(has_amount, coalesce("value_unit", "suffix_unit", "name_unit"))
    base_name = when(
        has_amount,
        coalesce(
            _map_lookup(dimension_by_unit, col("name_unit")),
            regexp_replace("name", suffix_pattern, ""),
        ),
    ).otherwise(col("name"))
    name_parts = transform(
        split(base_name, "/"),
        lambda part: coalesce(_map_lookup(ATTRIBUTE_ALIASES, part), part),
    )
    return parsed_df.select(
        *PRODUCT_KEY,
        "category",
        lower(trim("category")).alias("shelf"),
        when(col("name") == "", "note")
        .otherwise(array_join(name_parts, "."))
        .alias("attribute"),
        "amount",
        _map_lookup(dimension_by_unit, unit).alias("dimension"),
        col("path").alias("source_name"),
        coalesce("text_value", col("number_value").cast("string")).alias(
            "source_value"
        ),
        unit.alias("source_unit"),
    )


def product_attribute_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the current catalog's details into one typed row per attribute, for search."""
    return extract_attributes(read_table(spark, data_dir, "product_history"))


def attribute_harmonisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize attribute names and convert values to a common unit per category."""
    return harmonise_attributes(read_table(spark, data_dir, "product_history"))
