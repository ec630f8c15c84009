"""Category and price models, trained on the established catalog to fill in missing values."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    isnotnull,
    lit,
    ln,
    lower,
    map_entries,
    median,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
)

from shelfmark.functions.json_values import to_canonical_json, json_members, parse_json
from shelfmark.functions.text import fold, words
from shelfmark.functions.times import instant
from shelfmark.functions.values import is_true, usable_price
from shelfmark.operators.versions import (
    PRODUCT_RANK,
    get_current_offers,
    filter_complete_product_keys,
)
from shelfmark.plans.models import token_weights
from shelfmark.schemas import PRODUCT_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import Warehouse, read_table

DEFAULT_NEW_SINCE = datetime(2024, 3, 1)

# Ridge penalty: shrinks a token's weight as if this many extra products had shown no price effect.
PRICE_PRIOR_PRODUCTS = 5


def product_tokens() -> Column:
    """Build the distinct feature tokens from a product's title, attributes and manufacturer."""
    title_tokens = coalesce(words("title"), array())
    word_shapes = transform(
        title_tokens, lambda word: regexp_replace(word, r"\d+", "#")
    )
    entries = map_entries(json_members(parse_json("details")))
    attributes = transform(
        entries,
        lambda entry: array(
            concat(entry["key"], lit(":")),
            concat(entry["key"], lit(":"), to_canonical_json(entry["value"])),
        ),
    )
    manufacturer = array(concat(lit("by "), fold("manufacturer")))
    return array_distinct(
        concat(
            title_tokens,
            word_shapes,
            coalesce(flatten(attributes), array()),
            manufacturer,
        )
    )


def build_product_features(
    product_history: DataFrame, new_since: datetime
) -> DataFrame:
    """Return current products with `category`, `tokens` and `is_new` (first loaded since `new_since`)."""
    products = (
        filter_complete_product_keys(product_history)
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.max(when(col("is_current"), struct(*PRODUCT_RANK))).alias("current"),
            (F.min("valid_from") >= instant(new_since)).alias("is_new"),
        )
        .filter(isnotnull("current"))
        .select(*PRODUCT_KEY, "is_new", "current.*")
    )
    return products.select(
        *PRODUCT_KEY, "is_new", "category", product_tokens().alias("tokens")
    )


def predict_categories(products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train naive Bayes on labelled, established products and predict categories for the rest.

    The model is saved to the `category_model` table. Predictions are null if there are no training labels.
    """
    products = _with_example_id(products)
    is_training = ~col("is_new") & is_true(col("category") != "")
    training_df = products.filter(is_training).withColumnRenamed("category", "label")
    scoring_df = products.filter(~is_training)
    model = warehouse.save("category_model", token_weights.fit_naive_bayes(training_df))
    return scoring_df.join(
        token_weights.classify(scoring_df, model), "example", "left"
    ).select(
        *PRODUCT_KEY, "category", col("label").alias("predicted_category"), "confidence"
    )


def compute_market_prices(price_history: DataFrame) -> DataFrame:
    """Compute the median of each product's usable current prices (one per distributor)."""
    offers = get_current_offers(filter_complete_product_keys(price_history)).filter(
        usable_price()
    )
    return offers.groupBy(*PRODUCT_KEY).agg(median("price").alias("market_price"))


def estimate_prices(
    products: DataFrame, prices: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Fit a log-price ridge regression on priced, established products and estimate prices for the rest.

    The model is saved to the `price_model` table. Estimates are null if there are no training prices.
    """
    category_token = concat_ws(" ", lit("in"), lower(trim("category")))
    products = products.join(prices, list(PRODUCT_KEY), "left")
    products = _with_example_id(
        products.withColumn("tokens", array_union("tokens", array(category_token)))
    )
    is_training = ~col("is_new") & isnotnull("market_price")
    training_df = products.filter(is_training).withColumn("label", ln("market_price"))
    scoring_df = products.filter(~is_training)
    model = warehouse.save(
        "price_model", token_weights.fit_ridge(training_df, PRICE_PRIOR_PRODUCTS)
    )
    estimated_price = expr(
        "IF(estimate IS NULL, NULL, exp(least(greatest(estimate, -700), 700)))"
    )
    return scoring_df.join(
        token_weights.estimate(scoring_df, model), "example", "left"
    ).select(*PRODUCT_KEY, "market_price", estimated_price.alias("estimated_price"))


def _with_example_id(products: DataFrame) -> DataFrame:
    return materialize(
        products.withColumn("example", monotonically_increasing_id()), "products"
    )


def category_prediction(
    spark: SparkSession,
    data_dir: str,
    new_since: datetime = DEFAULT_NEW_SINCE,
    location: str | None = None,
) -> DataFrame:
    """Train on the established catalog and predict categories for new and unlabelled products."""
    products = build_product_features(
        read_table(spark, data_dir, "product_history"), new_since
    )
    return predict_categories(products, Warehouse(spark, location))


def price_estimation(
    spark: SparkSession,
    data_dir: str,
    new_since: datetime = DEFAULT_NEW_SINCE,
    location: str | None = None,
) -> DataFrame:
    """Estimate a market price from catalog data alone, for new and unpriced products."""
    return estimate_prices(
        build_product_features(
            read_table(spark, data_dir, "product_history"), new_since
        ),
        compute_market_prices(read_table(spark, data_dir, "price_history")),
        Warehouse(spark, location),
    )
