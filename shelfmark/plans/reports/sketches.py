"""Approximate aggregates from bounded-size sketches. Keys are not shuffled, so skew has no effect."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from shelfmark.functions.times import month_start, week_start
from shelfmark.functions.values import all_of, usable_price
from shelfmark.operators.keyed import union_by_name
from shelfmark.operators.versions import filter_complete_product_keys
from shelfmark.plans.reports.summary import with_totals
from shelfmark.schemas import PRODUCT_KEY
from shelfmark.sources.warehouse import Warehouse, read_table

# 2^14 registers give a standard error of about 0.8 percent in at most 16 KB.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# Per-task frequent-items sketches are combined into this many groups before the final merge.
MERGE_GROUPS = 256


def build_distinct_sketch(*column_names: str) -> Column:
    """Build a HyperLogLog sketch over the columns, skipping rows where any of them is null.

    Values are hashed first so that empty strings are counted.
    """
    all_not_null = all_of(isnotnull(name) for name in column_names)
    return hll_sketch_agg(when(all_not_null, xxhash64(*column_names)), HLL_PRECISION)


def estimate_report_counts(products: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimate the summary report's distinct counts as (metric, group_key, estimate) rows."""
    metric_columns = {
        "unique_product_records": "sku",
        "unique_manufacturers": "manufacturer",
        "unique_categories": "category",
    }
    totals = products.agg(
        *(
            hll_sketch_estimate(build_distinct_sketch(name)).alias(metric)
            for metric, name in metric_columns.items()
        )
    )
    per_distributor = prices.groupBy(col("distributor").alias("group_key")).agg(
        lit("price_records_per_distributor").alias("metric"),
        hll_sketch_estimate(build_distinct_sketch("sku")).alias("value"),
    )
    report = with_totals(
        union_by_name(
            totals.unpivot([], list(metric_columns), "metric", "value"), per_distributor
        )
    )
    return report.withColumnRenamed("value", "estimate")


def build_weekly_assortment_sketches(prices: DataFrame) -> DataFrame:
    """Build one sketch of the listed products per distributor and week."""
    return (
        filter_complete_product_keys(prices)
        .groupBy("distributor", week_start("updated_on").alias("week_start"))
        .agg(build_distinct_sketch(*PRODUCT_KEY).alias("products"))
    )


def estimate_rolling_assortment(sketches: DataFrame, weeks: int = 4) -> DataFrame:
    """Estimate distinct products per distributor over a rolling window of `weeks` weeks.

    Rows with a null distributor hold the estimate across all distributors.
    """
    exploded_sketches = sketches.selectExpr(
        "products",
        "week_start AS listed_in",
        "explode(array_distinct(array(distributor, NULL))) AS distributor",
    ).withColumn(
        "week_start",
        explode(array(*(date_add("listed_in", 7 * n) for n in range(weeks)))),
    )
    return (
        exploded_sketches.groupBy("distributor", "week_start")
        .agg(
            hll_sketch_estimate(hll_union_agg("products")).alias("products_estimate"),
            F.max("listed_in").alias("listed_in"),
        )
        .filter("listed_in = week_start")
        .drop("listed_in")
    )


def estimate_monthly_price_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate quantiles of valid prices per distributor and month. Each is an observed price."""
    quantiles = percentile_approx("price", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        prices.filter(usable_price())
        .groupBy("distributor", month_start("updated_on").alias("month_start"))
        .agg(count("*").alias("price_rows"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def find_heavy_hitters(prices: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every product key with at least `min_share` of the rows, and none with less than half that.

    A frequent-items sketch tracking m items over n rows has a worst-case error of 3.5 n / m rows.
    Here m bounds the error at an eighth of `min_share`, and the cutoff is midway between the two limits.
    """
    max_items_tracked = math.ceil(28 / min_share)
    top_k = math.ceil(2 / min_share)
    keys = prices.select(
        to_json(array(*PRODUCT_KEY)).alias("key"),
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches = keys.groupBy("merge_group").agg(
        expr(f"approx_top_k_accumulate(key, {max_items_tracked}) AS sketch"),
        count("*").alias("rows"),
    )
    # Group by a constant so that an empty table, which has no sketch to estimate from, yields no row.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .filter(col("count") >= 0.75 * min_share * col("total_rows"))
        .withColumn("key", from_json("item", "array<string>"))
        .selectExpr(
            "key[0] AS manufacturer",
            "key[1] AS sku",
            "count AS rows_estimate",
            "total_rows",
        )
    )


def approx_summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the report's distinct counts cheaply, for dashboards between exact reports."""
    return estimate_report_counts(
        read_table(spark, data_dir, "raw_products"),
        read_table(spark, data_dir, "raw_prices"),
    )


def approx_rolling_assortment(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Save weekly sketches and estimate rolling four-week product counts from the sketches alone."""
    sketches = build_weekly_assortment_sketches(
        read_table(spark, data_dir, "raw_prices")
    )
    return estimate_rolling_assortment(
        Warehouse(spark, location).save("assortment_sketches", sketches)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each distributor's monthly price distribution over all raw price rows."""
    return estimate_monthly_price_quantiles(read_table(spark, data_dir, "raw_prices"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-frequency catch-all product keys in the price feeds without counting every key."""
    return find_heavy_hitters(read_table(spark, data_dir, "raw_prices"))
