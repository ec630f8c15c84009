"""Parse raw supplier records into typed rows, with a rejection reason for each invalid record.

The file loaders, quarantine jobs and streams share these parsers, so they apply the same validation
rules. Parsing uses only projections, so it works on both batch and streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    transform,
    try_variant_get,
    when,
)

from shelfmark.functions import csv_values
from shelfmark.functions.json_values import to_canonical_json, json_string, json_text
from shelfmark.functions.times import parse_iso_timestamp
from shelfmark.functions.values import differs, is_true
from shelfmark.operators.keyed import with_column_once
from shelfmark.schemas import PRICE_LIST_SCHEMA, PRICES_SCHEMA, PRODUCT_RECORD_SCHEMA
from shelfmark.session import allow_duplicate_json_keys

# A load drops a product record for these reasons; any other reason fails the whole file.
DROPPED_PRODUCT_REASONS = ("not_object", "missing_keys")

MAX_BROADCAST_FILES = 200_000


def parse_product_records(records: DataFrame, element: Column) -> DataFrame:
    """Add the six product columns, `reason` and `missing_keys` by parsing each row's JSON element.

    `element` is a VARIANT that is null for invalid JSON. `reason` is null for a valid record and
    otherwise the first failed check: 'invalid_json', 'not_object', 'missing_keys' or 'bad_time'.
    """
    allow_duplicate_json_keys(records.sparkSession)
    typed_record = try_variant_get(
        "_element", "$", PRODUCT_RECORD_SCHEMA.simpleString()
    )
    parsed = with_column_once(
        with_column_once(records, "_element", element), "_record", typed_record
    )
    record = col("_record")
    missing_keys = concat_ws(
        ",", *(when(record[key].isNull(), key) for key in PRODUCT_RECORD_SCHEMA.names)
    )
    products = parsed.withColumns(
        {
            "manufacturer": json_text(record["Manufacturer"]),
            "sku": json_text(record["SKU"]),
            "category": json_text(record["Category"]),
            "title": json_text(record["Title"]),
            "details": to_canonical_json(record["Details"]),
            "_time": json_string(record["UpdatedOnUTC"]),
            "missing_keys": when(
                record.isNotNull() & (missing_keys != ""), missing_keys
            ),
        }
    ).withColumn("updated_on", parse_iso_timestamp(col("_time")))
    reason = (
        when(isnull("_element"), "invalid_json")
        .when(record.isNull(), "not_object")
        .when(isnotnull("missing_keys"), "missing_keys")
        .when(isnull("updated_on"), "bad_time")
    )
    return products.withColumn("reason", reason).drop("_element", "_record", "_time")


@dataclass(frozen=True)
class PriceLayouts:
    """Positions of the required columns in each price file.

    `files` has the input columns plus `fields` (the header's field count), `positions`
    (1-based, in `PRICE_LIST_SCHEMA` order, 0 if missing) and `usable_header`. `width` is the maximum
    field count.
    """

    files: DataFrame
    width: int

    @classmethod
    def of(cls, files: DataFrame) -> "PriceLayouts":
        """Parse the `header` column. Names are matched case-insensitively, and the first match is used."""
        with_counts = files.withColumn("fields", csv_values.field_count("header"))
        width, num_files = with_counts.agg(
            coalesce(F.max("fields"), lit(1)), count("*")
        ).first()
        header_names = transform(array("_names.*"), lambda name: lower(name))
        positions = array(
            *(array_position(header_names, name) for name in PRICE_LIST_SCHEMA.names)
        )
        with_positions = (
            with_counts.withColumn(
                "_names", csv_values.parse_csv_fields("header", width)
            )
            .withColumn("positions", positions.cast("array<int>"))
            .drop("_names")
        )
        is_usable = isnotnull("fields") & (array_min("positions") > 0)
        validated = with_positions.withColumn("usable_header", is_true(is_usable))
        return cls(
            broadcast(validated) if num_files <= MAX_BROADCAST_FILES else validated,
            width,
        )


def parse_price_records(
    lines: DataFrame, layouts: PriceLayouts, file_key: str
) -> DataFrame:
    """Add the six price columns and `reason` to the non-empty lines in a `csv_text` column.

    Each line is parsed using its file's header and inherits the file's distributor, with the file's
    `load_ts` as `updated_on`. `reason` is null for a valid line and otherwise the first failed check:
    'bad_header', 'malformed', 'bad_price' or 'bad_quantity'.
    """
    files = layouts.files.select(
        file_key, "distributor", "load_ts", "fields", "positions", "usable_header"
    )
    with_layout = lines.filter(col("csv_text") != "").join(files, file_key, "left")
    parsed = with_column_once(
        with_layout, "_fields", csv_values.parse_csv_fields("csv_text", layouts.width)
    )
    extracted = parsed.withColumn("_fields", array("_fields.*")).withColumns(
        {
            f"_{name}": get("_fields", get("positions", index) - 1)
            for index, name in enumerate(PRICE_LIST_SCHEMA.names)
        }
    )
    raw_price = col("_price")
    raw_quantity = col("_quantity")
    typed = extracted.withColumns(
        {
            "manufacturer": col("_manufacturer"),
            "sku": col("_sku"),
            "price": csv_values.parse_price(raw_price),
            "quantity": csv_values.parse_quantity(raw_quantity),
            "updated_on": col("load_ts"),
        }
    )
    reason = (
        when(~is_true(col("usable_header")), "bad_header")
        .when(differs(csv_values.field_count("csv_text"), "fields"), "malformed")
        .when(csv_values.has_value(raw_price) & isnull("price"), "bad_price")
        .when(csv_values.has_value(raw_quantity) & isnull("quantity"), "bad_quantity")
    )
    return typed.select(*lines.columns, *PRICES_SCHEMA.names, reason.alias("reason"))
