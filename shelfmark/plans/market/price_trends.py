"""Price trend analytics. A version is valid until the offer's next version; its stored end is ignored."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from shelfmark.functions.times import (
    SECONDS_PER_DAY,
    instant,
    month_range,
    month_start,
    seconds_between,
    shift_month,
)
from shelfmark.functions.values import is_buyable, differs, usable_price
from shelfmark.operators.keyed import null_safe_join
from shelfmark.operators.slots import Slots
from shelfmark.operators.timeline import Timeline, next_value, previous_non_null
from shelfmark.operators.versions import (
    OFFER_VALUES,
    chain_versions,
    get_current_categories,
    filter_complete_product_keys,
    get_offer_versions,
)
from shelfmark.schemas import OFFER_KEY, PRODUCT_KEY
from shelfmark.session import materialize
from shelfmark.sources.warehouse import read_table


def aggregate_monthly_prices(
    price_history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the days with a usable price, time-weighted average and price range per offer and month."""
    range_start = instant(shift_month(first_month, 0))
    range_end = instant(shift_month(last_month, 1))
    intervals = (
        chain_versions(*get_offer_versions(price_history))
        .withColumns(
            {
                "start": greatest("valid_from", range_start),
                "end": least("valid_to", range_end),
            }
        )
        .filter(usable_price() & expr("start < end"))
    )
    months = sequence(
        month_start("start"), month_start("end"), expr("INTERVAL 1 MONTH")
    )
    overlap_seconds = seconds_between(
        greatest("start", col("month_start").cast("timestamp_ntz")),
        least("end", add_months("month_start", 1).cast("timestamp_ntz")),
    )
    return (
        intervals.withColumn("month_start", explode(months))
        .withColumn("days", overlap_seconds.cast("double") / SECONDS_PER_DAY)
        .filter("days > 0")
        .groupBy(*OFFER_KEY, "month_start")
        .agg(
            F.sum("days").alias("priced_days"),
            expr("sum(price * days) / sum(days) AS avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def _get_categorised_prices_before(
    price_history: DataFrame, product_history: DataFrame, cutoff_dates: Sequence[date]
) -> DataFrame:
    """Return each offer of a current product with its `category` and latest `prices` before each cutoff."""
    version = struct("valid_from", "price")
    latest_prices = (
        F.max(when(col("valid_from") < instant(day), version))["price"]
        for day in cutoff_dates
    )
    offers = (
        filter_complete_product_keys(price_history)
        .filter(col("valid_from") < instant(max(cutoff_dates)))
        .groupBy(*OFFER_KEY)
        .agg(array(*latest_prices).alias("prices"))
    )
    return null_safe_join(offers, get_current_categories(product_history), PRODUCT_KEY)


def _with_price_ratio(price_changes: DataFrame) -> DataFrame:
    comparable = price_changes.filter(
        usable_price("old_price") & usable_price("new_price")
    )
    return comparable.withColumn("price_ratio", try_divide("new_price", "old_price"))


def compute_chained_index(
    price_history: DataFrame,
    product_history: DataFrame,
    base_month: date,
    last_month: date,
    max_factor: float = 4.0,
) -> DataFrame:
    """Compute a monthly chained Jevons index per category, with the base month set to 100.

    Price changes by a factor of more than `max_factor` are treated as unit errors and excluded.
    """
    months = month_range(shift_month(base_month, 1), last_month)
    offers = _get_categorised_prices_before(
        price_history, product_history, [*months, shift_month(last_month, 1)]
    )
    price_changes = offers.select(
        "*", posexplode(lit(months)).alias("month", "month_start")
    ).selectExpr(
        "category",
        "month_start",
        "prices[month] AS old_price",
        "prices[month + 1] AS new_price",
    )
    monthly_ratios = (
        _with_price_ratio(price_changes)
        .filter(col("price_ratio").between(1 / max_factor, max_factor))
        .groupBy("category", "month_start")
        .agg(
            count("*").alias("matched_offers"),
            avg(ln("price_ratio")).alias("log_ratio"),
        )
    )
    cumulative_log_ratio = F.sum("log_ratio").over(
        Window.partitionBy("category").orderBy("month_start")
    )
    return monthly_ratios.withColumns(
        {
            "monthly_ratio": exp("log_ratio"),
            "price_index": 100 * exp(cumulative_log_ratio),
        }
    ).drop("log_ratio")


def get_top_price_changes(
    price_history: DataFrame, product_history: DataFrame, month: date, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` relative price cuts and rises per category from the start to the end of a month."""
    offers = _get_categorised_prices_before(
        price_history, product_history, [shift_month(month, 0), shift_month(month, 1)]
    )
    price_changes = (
        _with_price_ratio(
            offers.selectExpr("*", "prices[0] AS old_price", "prices[1] AS new_price")
        )
        .filter("price_ratio <> 1")
        .withColumn("direction", expr("IF(price_ratio < 1, 'cut', 'rise')"))
    )
    # Each task keeps only its local top N rows before the shuffle, so large categories do not cause skew.
    rank_window = Window.partitionBy("category", "direction").orderBy(
        expr("IF(price_ratio < 1, price_ratio, -price_ratio)"), *OFFER_KEY
    )
    return (
        price_changes.withColumn("move_rank", row_number().over(rank_window))
        .filter(col("move_rank") <= top_n)
        .select(
            "category",
            "direction",
            "move_rank",
            *OFFER_KEY,
            "old_price",
            "new_price",
            "price_ratio",
        )
    )


def get_best_price_periods(price_history: DataFrame) -> DataFrame:
    """Return the maximal intervals in which a product's lowest buyable price is constant.

    Each distributor's ask price (infinity while not buyable) is forward-filled in a separate column,
    and the best price is the minimum across those columns. If the distributors span multiple tiles,
    the next pass treats each tile as a single seller offering that tile's best price.
    """
    offers = filter_complete_product_keys(price_history).withColumnRenamed(
        "distributor", "seller"
    )
    ask = when(is_buyable(), col("price")).otherwise(math.inf)
    asks = offers.withColumn("ask", ask)
    rank_cols = [*OFFER_VALUES, "ask"]
    while True:
        slots = Slots.of(asks, "seller")
        slotted_asks = slots.assign(asks)
        timeline = Timeline(slotted_asks, [*PRODUCT_KEY, "tile"], "valid_from")
        changes = _get_lowest_ask_changes(
            timeline.greatest(slotted_asks, rank_cols, "slot"), slots.width, timeline
        )
        if slots.single_tile:
            periods = chain_versions(changes, timeline).filter(col("ask") < math.inf)
            return periods.selectExpr(
                *PRODUCT_KEY, "valid_from", "valid_to", "ask AS best_price"
            )
        asks = materialize(changes.withColumnRenamed("tile", "seller"), "tile-prices")
        rank_cols = ["ask"]


def _get_lowest_ask_changes(
    asks: DataFrame, num_slots: int, timeline: Timeline
) -> DataFrame:
    """Return one row for each change in the lowest ask price per product and tile."""
    forward_fills = {
        f"ask_{n}": previous_non_null(expr(f"IF(slot = {n}, ask, NULL)"))
        for n in range(num_slots)
    }
    other_asks_sql = ", ".join(
        f"IF(slot = {n}, NULL, ask_{n})" for n in range(num_slots)
    )
    lowest_asks = (
        timeline.scan(
            asks, "slot", next_change=next_value("valid_from"), **forward_fills
        )
        .filter(differs("next_change", "valid_from"))
        .selectExpr(
            *PRODUCT_KEY, "tile", "valid_from", f"least(ask, {other_asks_sql}) AS ask"
        )
    )
    return (
        timeline.scan(lowest_asks, before=previous_non_null("ask"))
        .filter(differs("ask", "before"))
        .drop("before")
    )


def monthly_time_weighted_price(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Compute each offer's monthly average price, weighted by how long each price was in effect."""
    return aggregate_monthly_prices(
        read_table(spark, data_dir, "price_history"), first_month, last_month
    )


def category_price_index(
    spark: SparkSession,
    data_dir: str,
    base_month: date = date(2024, 1, 1),
    last_month: date = date(2024, 6, 1),
) -> DataFrame:
    """Track price inflation per category with a chained index over like-for-like offers."""
    return compute_chained_index(
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "product_history"),
        base_month,
        last_month,
    )


def top_price_moves(
    spark: SparkSession, data_dir: str, month: date = date(2024, 6, 1)
) -> DataFrame:
    """Rank a month's ten largest relative price cuts and rises in each category."""
    return get_top_price_changes(
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "product_history"),
        month,
    )


def best_price_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's lowest in-stock price across all distributors over time."""
    return get_best_price_periods(read_table(spark, data_dir, "price_history"))
