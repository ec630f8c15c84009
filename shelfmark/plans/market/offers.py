"""Analyze current offers against the current catalog. A product has one offer per distributor."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    grouping_id,
    isnotnull,
    lit,
    struct,
    try_divide,
    try_variant_get,
    when,
    zeroifnull,
)

from shelfmark.functions.json_values import parse_json
from shelfmark.functions.values import is_buyable, usable_price
from shelfmark.operators.keyed import null_safe_join, union_by_name
from shelfmark.operators.versions import (
    get_current_categories,
    get_current_offers,
    get_current_products,
    filter_complete_product_keys,
)
from shelfmark.schemas import OFFER_KEY, PRODUCT_KEY
from shelfmark.sources.warehouse import Warehouse, read_table


def get_best_offers(product_history: DataFrame, price_history: DataFrame) -> DataFrame:
    """Return each product with its stock and cheapest buyable offer, breaking ties by highest quantity."""
    sort_key = struct("price", (-col("quantity")).alias("shortage"), "distributor")
    offer_stats = (
        get_current_offers(filter_complete_product_keys(price_history))
        .groupBy(*PRODUCT_KEY)
        .agg(
            count("*").alias("offers"),
            count_if(is_buyable()).alias("buyable_offers"),
            F.sum(when(is_buyable(), col("quantity"))).alias("units"),
            F.min(when(is_buyable(), sort_key)).alias("best"),
        )
    )
    products = get_current_products(filter_complete_product_keys(product_history))
    return products.join(offer_stats, list(PRODUCT_KEY), "left").select(
        *PRODUCT_KEY,
        "category",
        "title",
        *(
            zeroifnull(name).alias(name)
            for name in ("offers", "buyable_offers", "units")
        ),
        col("best.price").alias("best_price"),
        col("best.distributor").alias("best_distributor"),
    )


def compute_manufacturer_coverage(
    product_history: DataFrame, price_history: DataFrame
) -> DataFrame:
    """Count each manufacturer's SKUs that appear in the catalog only, the offers only, or both."""
    tagged_keys = union_by_name(
        *(
            filter_complete_product_keys(history)
            .filter("is_current")
            .select(*PRODUCT_KEY, lit(is_offer).alias("is_offer"))
            for history, is_offer in ((product_history, False), (price_history, True))
        )
    )
    skus = tagged_keys.groupBy(*PRODUCT_KEY).agg(
        bool_or("is_offer").alias("offered"),
        expr("bool_or(NOT is_offer) AS in_catalog"),
    )
    counts = skus.groupBy("manufacturer").agg(
        expr("count_if(offered AND in_catalog) AS offered_products"),
        expr("count_if(NOT offered) AS unoffered_products"),
        expr("count_if(NOT in_catalog) AS orphan_skus"),
    )
    catalog_count = col("offered_products") + col("unoffered_products")
    return counts.withColumn("coverage", try_divide("offered_products", catalog_count))


def build_stock_cube(product_history: DataFrame, price_history: DataFrame) -> DataFrame:
    """Aggregate buyable stock and its value for all combinations of category, manufacturer and distributor.

    A product has one category and one manufacturer, so counting it only for its first distributor
    makes the distinct count additive. The cube then expands pre-aggregated rows instead of every offer.
    """
    offers = get_current_offers(filter_complete_product_keys(price_history)).filter(
        is_buyable()
    )
    product_window = Window.partitionBy(*PRODUCT_KEY)
    dimensions = ("category", "manufacturer", "distributor")
    base_aggregates = (
        union_by_name(offers, get_current_categories(product_history))
        .withColumns(
            {
                "first_distributor": F.min("distributor").over(product_window),
                "category": F.max("category").over(product_window),
            }
        )
        .filter(isnotnull("price"))
        .groupBy(*dimensions)
        .agg(
            count("*").alias("offers"),
            expr("count_if(distributor <=> first_distributor) AS first_offers"),
            F.sum("quantity").alias("units"),
            expr("sum(price * quantity) AS stock_value"),
        )
    )
    cube = base_aggregates.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("offers").alias("offers"),
        expr(
            "IF(grouping(distributor) = 1, sum(first_offers), sum(offers)) AS products"
        ),
        F.sum("units").alias("units"),
        F.sum("stock_value").alias("stock_value"),
    )
    return cube.select(
        "rolled_up", *dimensions, "offers", "products", "units", "stock_value"
    )


def find_outlier_offers(
    price_history: DataFrame, factor: float = 2.0, min_offers: int = 3
) -> DataFrame:
    """Return the offers priced at least `factor` times higher or lower than their product's median."""
    offers = get_current_offers(filter_complete_product_keys(price_history)).filter(
        usable_price()
    )
    product_window = Window.partitionBy(*PRODUCT_KEY)
    stats = {
        "median_price": F.median("price").over(product_window),
        "offers": count("*").over(product_window),
    }
    price = col("price")
    median = col("median_price")
    direction = when(price >= median * factor, "high").when(
        price <= median / factor, "low"
    )
    return (
        offers.withColumns(stats)
        .filter(col("offers") >= min_offers)
        .select(
            *OFFER_KEY, "price", "median_price", "offers", direction.alias("direction")
        )
        .filter(isnotnull("direction"))
    )


def find_pack_priced_offers(
    product_history: DataFrame, price_history: DataFrame, tolerance: float = 0.3
) -> DataFrame:
    """Return the high outliers whose price divided by pack size is within `tolerance` of the median."""
    pack_units = try_variant_get(parse_json("details"), "$.package.units", "bigint")
    products = get_current_products(
        filter_complete_product_keys(product_history)
    ).select(*PRODUCT_KEY, "details")
    return (
        null_safe_join(
            find_outlier_offers(price_history).filter("direction = 'high'"),
            products,
            PRODUCT_KEY,
        )
        .withColumn("pack_units", pack_units)
        .withColumn("unit_price", try_divide("price", "pack_units"))
        .filter(F.abs(col("unit_price") / col("median_price") - 1) <= tolerance)
        .select(*OFFER_KEY, "price", "pack_units", "unit_price", "median_price")
    )


def _read_histories(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "product_history"), read_table(
        spark, data_dir, "price_history"
    )


def best_offer_catalog(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the current catalog with each product's cheapest in-stock offer and its stock."""
    catalog = get_best_offers(*_read_histories(spark, data_dir))
    return Warehouse(spark, location).save("best_offer_catalog", catalog)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each manufacturer's products with and without offers, and its SKUs missing from the catalog."""
    return compute_manufacturer_coverage(*_read_histories(spark, data_dir))


def stock_value_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current stock and its value by category, manufacturer and distributor."""
    return build_stock_cube(*_read_histories(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the current offers that are priced far from their product's median."""
    return find_outlier_offers(read_table(spark, data_dir, "price_history"))


def pack_priced_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offers priced per pack instead of per unit, and compute their unit price."""
    return find_pack_priced_offers(*_read_histories(spark, data_dir))
