"""Data profiling: JSON schema drift in the feeds, column statistics and SKU collisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    struct,
    trim,
    when,
    zeroifnull,
)

from shelfmark.functions.json_values import json_members, json_type, parse_json
from shelfmark.operators.keyed import union_by_name, with_column_once
from shelfmark.schemas import BOOLEAN, LONG, PRODUCT_KEY, TEXT, columns
from shelfmark.session import allow_duplicate_json_keys, create_local_df, materialize
from shelfmark.sources.feeds import PRODUCT_FEED
from shelfmark.sources.warehouse import read_table


def profile_json_keys(records: DataFrame, files: DataFrame) -> DataFrame:
    """Count objects per product file for each JSON (key, type) pair, flagging its first occurrence."""
    files = files.filter(col("feed") == PRODUCT_FEED).select("file_id", "load_ts")
    allow_duplicate_json_keys(records.sparkSession)
    objects = with_column_once(
        records, "members", json_members(parse_json("json_text"))
    )
    # Count every object once more under a null key to get the file's total in the same pass.
    entries = array_append(map_entries("members"), lit(None))
    counts = (
        objects.filter(isnotnull("members"))
        .select("file_id", inline(entries))
        .groupBy(
            "file_id",
            col("key").alias("json_key"),
            json_type("value").alias("json_type"),
        )
        .agg(count("*").alias("records"))
    )
    counts = materialize(counts.join(files, "file_id"), "json-keys")
    totals = counts.filter(isnull("json_key")).selectExpr(
        "file_id", "records AS objects"
    )
    load_order = struct("load_ts", "file_id")
    first_seen = counts.groupBy("json_key", "json_type").agg(
        F.min(load_order).alias("debut")
    )
    return (
        counts.join(totals, "file_id")
        .join(first_seen, ["json_key", "json_type"])
        .select(
            "file_id",
            "json_key",
            "json_type",
            "records",
            (col("records") / col("objects")).alias("share"),
            (load_order == col("debut")).alias("is_new"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every column from value counts gathered in a single scan."""
    column_names = df.columns
    string_columns = [field.name for field in df.schema if field.dataType == TEXT]
    value_counts = df.groupingSets(
        [[name] for name in column_names], *column_names
    ).agg(grouping_id().alias("column_id"), count("*").alias("rows"))
    is_not_null = expr(" OR ".join(f"`{name}` IS NOT NULL" for name in column_names))
    string_value = coalesce(*string_columns, lit(None).cast("string"))
    statistics = value_counts.groupBy("column_id").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(~is_not_null, col("rows"))).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.max(when(is_not_null, col("rows"))).alias("top_count"),
        F.sum(when(trim(string_value) == "", col("rows"))).alias("blank_count"),
        F.max(length(string_value).cast("long")).alias("max_length"),
    )
    full_grouping_mask = 2 ** len(column_names) - 1
    column_metadata = create_local_df(
        df.sparkSession,
        (
            {
                "column_id": full_grouping_mask - 2**bit,
                "column_name": name,
                "is_text": name in string_columns,
            }
            for bit, name in enumerate(reversed(column_names))
        ),
        columns(column_id=LONG, column_name=TEXT, is_text=BOOLEAN),
    )
    return column_metadata.join(statistics, "column_id", "left").select(
        "column_name",
        *(
            zeroifnull(n).alias(n)
            for n in ("row_count", "null_count", "distinct_count", "top_count")
        ),
        when(col("is_text"), zeroifnull("blank_count")).alias("blank_count"),
        "max_length",
    )


def find_shared_skus(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Find SKUs used by multiple manufacturers and count the price rows that match none of them."""
    product_keys = union_by_name(
        products.select(*PRODUCT_KEY, lit(False).alias("is_price")),
        prices.select(*PRODUCT_KEY, lit(True).alias("is_price")),
    )
    per_product = (
        product_keys.filter(isnotnull("sku"))
        .groupBy(*PRODUCT_KEY)
        .agg(
            count_if("is_price").alias("price_rows"),
            bool_and("is_price").alias("only_priced"),
        )
        .withColumn("owner", when(~col("only_priced"), col("manufacturer")))
    )
    return (
        per_product.groupBy("sku")
        .agg(
            count("owner").alias("manufacturers"),
            F.min("owner").alias("first_manufacturer"),
            F.max("owner").alias("last_manufacturer"),
            F.sum("price_rows").alias("price_rows"),
            expr("sum(IF(owner IS NULL, price_rows, 0)) AS unassigned_price_rows"),
        )
        .filter("manufacturers >= 2")
    )


def product_feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types in each product file, and when each first appears."""
    return profile_json_keys(
        read_table(spark, data_dir, "product_records"),
        read_table(spark, data_dir, "feed_files"),
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of both raw tables: nulls, distinct values, skew, blanks and lengths."""
    return union_by_name(
        *(
            profile_columns(read_table(spark, data_dir, name)).select(
                lit(name).alias("table_name"), "*"
            )
            for name in ("raw_products", "raw_prices")
        )
    )


def sku_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs shared by multiple manufacturers. The summary report counts each as one product."""
    return find_shared_skus(
        read_table(spark, data_dir, "raw_products"),
        read_table(spark, data_dir, "raw_prices"),
    )
