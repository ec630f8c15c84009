"""Compare distributors on the products that they have in common."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, count, exp, expr, lit, ln

from shelfmark.functions.values import usable_price
from shelfmark.operators.skew import broadcast_if_small
from shelfmark.operators.slots import Slots
from shelfmark.operators.versions import (
    get_current_offers,
    filter_complete_product_keys,
)
from shelfmark.schemas import OFFER_KEY, PRODUCT_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import read_table


def _get_priced_offers(price_history: DataFrame) -> DataFrame:
    return (
        get_current_offers(filter_complete_product_keys(price_history))
        .filter(usable_price())
        .select(*OFFER_KEY, "price")
    )


def compare_distributors(price_history: DataFrame) -> DataFrame:
    """Compute product overlap and relative prices for each pair of distributors with shared products.

    To avoid a pairwise self-join of offers, each product's prices are pivoted to one column per
    distributor. Offers are joined to the pivoted rows and aggregated by distributor against each column.
    """
    offers = _get_priced_offers(price_history)
    slots = Slots.of(price_history.filter("is_current"), "distributor")
    slot_indices = range(slots.width)
    pivoted_prices = (
        slots.assign(offers)
        .groupBy(*PRODUCT_KEY, "tile")
        .agg(
            *(
                expr(f"max(IF(slot = {n}, price, NULL)) AS price_{n}")
                for n in slot_indices
            )
        )
    )
    stats_sql = ", ".join(f"""struct(
            count(price_{n}) AS shared,
            count_if(price < price_{n}) AS cheaper,
            sum(IF(price_{n} IS NULL, 0, log_price)) AS log_prices
        )""" for n in slot_indices)
    pair_stats = (
        offers.withColumn("log_price", ln("price"))
        .join(pivoted_prices, list(PRODUCT_KEY))
        .groupBy("distributor", "tile")
        .agg(expr(f"array({stats_sql}) AS tallies"))
        .selectExpr("distributor", "tile", "posexplode(tallies) AS (slot, tally)")
        .filter("tally.shared > 0")
        .join(slots.places.withColumnRenamed("distributor", "rival"), ["tile", "slot"])
    )
    return _join_reverse_pairs(
        materialize(pair_stats.select("distributor", "rival", "tally"), "tallies")
    )


def _join_reverse_pairs(pair_stats: DataFrame) -> DataFrame:
    """Join the stats for (A, B) to those for (B, A). The self-pair (A, A) gives A's product count."""
    product_counts = pair_stats.filter("distributor = rival").selectExpr(
        "distributor", "tally.shared AS range"
    )
    pairs = pair_stats.join(product_counts, "distributor").selectExpr(
        "distributor", "rival", "struct(tally.*, range) AS side"
    )
    forward_pairs = pairs.selectExpr(
        "distributor AS distributor_a", "rival AS distributor_b", "side AS a"
    )
    reverse_pairs = pairs.selectExpr(
        "rival AS distributor_a", "distributor AS distributor_b", "side AS b"
    )
    return (
        forward_pairs.filter("distributor_a < distributor_b")
        .join(reverse_pairs, ["distributor_a", "distributor_b"])
        .selectExpr(
            "distributor_a",
            "distributor_b",
            "a.shared AS shared_products",
            "a.cheaper AS a_cheaper",
            "b.cheaper AS b_cheaper",
            "a.shared / (a.range + b.range - a.shared) AS overlap",
            "exp((a.log_prices - b.log_prices) / a.shared) AS price_ratio",
        )
    )


def estimate_price_levels(price_history: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each distributor's price level from log price = product effect + distributor effect.

    The two fixed effects are fitted by alternating means. Offers are partitioned by product once and
    cached, so each iteration is a local pass that shuffles only one sum per distributor and task.
    """
    product_window = Window.partitionBy(*PRODUCT_KEY)
    offers = (
        _get_priced_offers(price_history)
        .select(
            *OFFER_KEY,
            ln("price").alias("y"),
            count("*").over(product_window).alias("rivals"),
        )
        .filter("rivals >= 2")
        .drop("rivals")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        offers_with_effects = offers.withColumn("effect", lit(0.0))
        for _ in range(iterations):
            effects = materialize(
                offers_with_effects.withColumn(
                    "product_effect", avg(expr("y - effect")).over(product_window)
                )
                .groupBy("distributor")
                .agg(
                    count("*").alias("offers"),
                    expr("avg(y - product_effect) AS effect"),
                ),
                "effects",
            )
            offers_with_effects = offers.join(
                broadcast_if_small(effects.drop("offers")), "distributor", "left"
            )
    finally:
        offers.unpersist()
    mean_effect = effects.agg(avg("effect")).scalar()
    return effects.select(
        "distributor", "offers", exp(col("effect") - mean_effect).alias("price_level")
    )


def distributor_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of distributors by product overlap and price."""
    return compare_distributors(read_table(spark, data_dir, "price_history"))


def distributor_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each distributor's relative price level, controlling for product mix."""
    return estimate_price_levels(read_table(spark, data_dir, "price_history"))
