"""Business keys and explicit schemas. All timestamp columns are TIMESTAMP_NTZ values in UTC."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
VARIANT = VariantType()

PRODUCT_KEY = ("manufacturer", "sku")
OFFER_KEY = ("manufacturer", "sku", "distributor")
PRICE_LOAD_KEY = ("distributor", "updated_on")


def columns(*base_schemas: StructType, **extra_columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `extra_columns`."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields
        + [StructField(name, data_type) for name, data_type in extra_columns.items()]
    )


# Supplier feed schemas. VARIANT distinguishes a missing key (SQL null) from a JSON null.
PRODUCT_RECORD_SCHEMA = columns(
    Manufacturer=VARIANT,
    SKU=VARIANT,
    Category=VARIANT,
    Title=VARIANT,
    Details=VARIANT,
    UpdatedOnUTC=VARIANT,
)
PRICE_LIST_SCHEMA = columns(manufacturer=TEXT, sku=TEXT, price=DOUBLE, quantity=LONG)

# Schemas written by the loaders.
PRODUCTS_SCHEMA = columns(
    manufacturer=TEXT,
    sku=TEXT,
    category=TEXT,
    title=TEXT,
    details=TEXT,
    updated_on=TIMESTAMP,
)
PRICES_SCHEMA = columns(PRICE_LIST_SCHEMA, distributor=TEXT, updated_on=TIMESTAMP)
VERSION_SCHEMA = columns(
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
    ingestion_timestamp=TIMESTAMP,
)
AUDIT_LOG_SCHEMA = columns(
    audit_id=LONG,
    table_name=TEXT,
    operation=TEXT,
    records_processed=LONG,
    records_inserted=LONG,
    records_updated=LONG,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    status=TEXT,
    error_message=TEXT,
)

# Landing tables: a manifest of expected files, and their raw records as captured.
FEED_FILES_SCHEMA = columns(
    file_id=LONG,
    run_id=LONG,
    feed=TEXT,
    file_name=TEXT,
    distributor=TEXT,
    header=TEXT,
    delivered=BOOLEAN,
    load_ts=TIMESTAMP,
)

LOADED_TABLE_SCHEMAS = {
    "raw_products": PRODUCTS_SCHEMA,
    "raw_prices": PRICES_SCHEMA,
    "stg_products": columns(PRODUCTS_SCHEMA, ingestion_timestamp=TIMESTAMP),
    "stg_prices": columns(PRICES_SCHEMA, ingestion_timestamp=TIMESTAMP),
    "product_history": columns(PRODUCTS_SCHEMA, VERSION_SCHEMA),
    "price_history": columns(PRICES_SCHEMA, VERSION_SCHEMA),
    "etl_audit_log": AUDIT_LOG_SCHEMA,
}
TABLE_SCHEMAS = {
    "feed_files": FEED_FILES_SCHEMA,
    "product_records": columns(record_id=LONG, file_id=LONG, json_text=TEXT),
    "price_lines": columns(line_id=LONG, file_id=LONG, csv_text=TEXT),
    **LOADED_TABLE_SCHEMAS,
}
