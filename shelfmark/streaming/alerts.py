"""Streaming alerts for sudden price changes and unpriced products."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, greatest, isnotnull, when

from shelfmark.functions.times import instant, week_start
from shelfmark.functions.values import usable_price
from shelfmark.operators.keyed import union_by_name
from shelfmark.operators.skew import broadcast_or_skew_join, skew_join
from shelfmark.operators.versions import (
    get_current_offers,
    filter_complete_product_keys,
)
from shelfmark.schemas import (
    DATE,
    DOUBLE,
    LONG,
    OFFER_KEY,
    PRODUCT_KEY,
    TEXT,
    TIMESTAMP,
    columns,
)
from shelfmark.session import materialize
from shelfmark.sources.tables import Table
from shelfmark.sources.warehouse import read_table
from shelfmark.streaming.job import StreamJob, replace_rows, has_batch
from shelfmark.streaming.repeats import build_time_range_filter, find_new_rows
from shelfmark.streaming.replay import replay

ALERTS_SCHEMA = columns(
    manufacturer=TEXT,
    sku=TEXT,
    distributor=TEXT,
    updated_on=TIMESTAMP,
    alert=TEXT,
    old_price=DOUBLE,
    new_price=DOUBLE,
    old_quantity=LONG,
    new_quantity=LONG,
)

UNPRICED_SCHEMA = columns(
    manufacturer=TEXT, sku=TEXT, updated_on=TIMESTAMP, deadline=TIMESTAMP
)
PRICED_WEEKS_SCHEMA = columns(
    manufacturer=TEXT, sku=TEXT, week=DATE, first=TIMESTAMP, last=TIMESTAMP
)


def price_alerts(prices: DataFrame, offers: DataFrame) -> DataFrame:
    """Return alerts for rows where an offer's price at least doubles or halves, or its stock runs out."""
    new_prices = prices.withColumnsRenamed(
        {"price": "new_price", "quantity": "new_quantity"}
    )
    old_prices = offers.selectExpr(
        *OFFER_KEY, "price AS old_price", "quantity AS old_quantity"
    )
    is_comparable = usable_price("old_price") & usable_price("new_price")
    alerts = array(
        when(is_comparable & expr("new_price >= 2 * old_price"), "price_jump"),
        when(is_comparable & expr("new_price <= old_price / 2"), "price_drop"),
        when(expr("old_quantity > 0 AND new_quantity <= 0"), "sold_out"),
    )
    return (
        skew_join(new_prices, old_prices, OFFER_KEY, "inner")
        .withColumn("alert", explode(alerts))
        .filter(isnotnull("alert"))
        .select(*ALERTS_SCHEMA.names)
    )


class PriceAlerts(StreamJob):
    """Compares incoming prices with the static current `offers` and appends deduplicated alerts.

    The alerts table is the only state; nothing is kept for the far more numerous rows that raise no alert.
    """

    def __init__(self, spark: SparkSession, location: str, offers: DataFrame):
        super().__init__(spark, location)
        self.offers = offers
        self.alerts = Table(spark, f"{location}/price_alerts", ALERTS_SCHEMA)

    def transform(self, prices: DataFrame) -> DataFrame:
        return prices

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if not has_batch(self.alerts, batch_id):
            new_alerts = find_new_rows(
                price_alerts(batch, self.offers),
                self.alerts,
                build_time_range_filter(batch),
            )
            self.alerts.append(new_alerts, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def priced_weeks(prices: DataFrame) -> DataFrame:
    """Return the first and last `priced_at` for each product and calendar week."""
    return prices.groupBy(*PRODUCT_KEY, week_start("priced_at").alias("week")).agg(
        F.min("priced_at").alias("first"), F.max("priced_at").alias("last")
    )


def find_updates_priced_by_deadline(
    updates: DataFrame, weekly_bounds: DataFrame
) -> DataFrame:
    """Return the updates priced in the seven days up to their `deadline`. An update may appear twice.

    That window covers the end of one calendar week and the start of the next, so each week's first and
    last price timestamps suffice. An update joins to at most two rows, however often it is priced.
    """
    weekly_bounds = weekly_bounds.groupBy(*PRODUCT_KEY, "week").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    window_start = expr("deadline - INTERVAL 7 DAYS")
    updates_by_week = updates.withColumn(
        "week", explode(array(week_start(window_start), week_start("deadline")))
    )
    in_window = (col("first") <= col("deadline")) & (col("last") >= window_start)
    return (
        broadcast_or_skew_join(
            updates_by_week, weekly_bounds, [*PRODUCT_KEY, "week"], "inner"
        )
        .filter(in_window)
        .select(*UNPRICED_SCHEMA.names)
    )


def _with_adjacent_weeks(weeks: Iterable[str], offset: int) -> set[str]:
    """Return the given weeks (ISO dates) together with each one shifted by `offset` weeks."""
    return {
        str(date.fromisoformat(week) + timedelta(weeks=n))
        for week in weeks
        for n in (0, offset)
    }


class UnpricedProducts(StreamJob):
    """Flags product updates that no distributor prices within seven days.

    An update is flagged on arrival and cleared once a price within its window arrives, however late.
    For updates before `prices_began`, the window starts at `prices_began`. Both tables are partitioned
    by week. A batch reads its own and adjacent weeks, and rewrites only partitions with cleared flags.
    """

    def __init__(self, spark: SparkSession, location: str, prices_began: datetime):
        super().__init__(spark, location)
        self.prices_began = prices_began
        week = col("week").cast("string")
        deadline_week = week_start("deadline").cast("string")
        self.priced = Table(
            spark, f"{location}/priced_weeks", PRICED_WEEKS_SCHEMA, week
        )
        self.flagged = Table(
            spark, f"{location}/unpriced_updates", UNPRICED_SCHEMA, deadline_week
        )

    def transform(self, products: DataFrame, prices: DataFrame) -> DataFrame:
        deadline = greatest("updated_on", instant(self.prices_began)) + expr(
            "INTERVAL 7 DAYS"
        )
        updates = products.select(
            *PRODUCT_KEY, "updated_on", deadline.alias("deadline")
        )
        observations = prices.filter(usable_price()).selectExpr(
            *PRODUCT_KEY, "updated_on AS priced_at"
        )
        return filter_complete_product_keys(union_by_name(updates, observations))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.flagged, batch_id):
            return
        if not has_batch(self.priced, batch_id):
            self.priced.append(
                priced_weeks(batch.filter(isnotnull("priced_at"))), batch_id
            )
        batch_partitions = self.priced.marker().added
        pending_flags = self.flagged.read(_with_adjacent_weeks(batch_partitions, 1))
        cleared_flags = materialize(
            find_updates_priced_by_deadline(
                pending_flags, self.priced.scan(batch_partitions)
            ),
            "cleared",
        )
        updates = (
            batch.filter(isnotnull("updated_on"))
            .select(*UNPRICED_SCHEMA.names)
            .distinct()
        )
        new_flags = self._new_flags(materialize(updates, "updates"))
        replace_rows(
            self.flagged, cleared_flags, new_flags, UNPRICED_SCHEMA.names, batch_id
        )

    def _new_flags(self, updates: DataFrame) -> DataFrame:
        """Return the updates that are not already flagged and have no matching price so far."""
        deadline_weeks = [
            row[0]
            for row in updates.select(self.flagged.partition).distinct().collect()
        ]
        product_keys = updates.select(*PRODUCT_KEY).distinct()
        weekly_bounds = broadcast_or_skew_join(
            self.priced.read(_with_adjacent_weeks(deadline_weeks, -1)),
            product_keys,
            PRODUCT_KEY,
            "left_semi",
        )
        existing_flags = broadcast_or_skew_join(
            self.flagged.read(deadline_weeks),
            updates,
            UNPRICED_SCHEMA.names,
            "left_semi",
        )
        return updates.join(
            union_by_name(
                find_updates_priced_by_deadline(updates, weekly_bounds), existing_flags
            ),
            UNPRICED_SCHEMA.names,
            "left_anti",
        )

    def result(self) -> DataFrame:
        return self.flagged.read()


def stream_price_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the staged prices through `PriceAlerts` and return the alerts."""
    offers = materialize(
        get_current_offers(read_table(spark, data_dir, "price_history")), "offers"
    )
    prices = read_table(spark, data_dir, "stg_prices")
    return replay(partial(PriceAlerts, offers=offers), prices, location=location)


def stream_unpriced_products(
    spark: SparkSession,
    data_dir: str,
    prices_began: datetime = datetime(2024, 4, 1),
    location: str | None = None,
) -> DataFrame:
    """Stream both raw tables through `UnpricedProducts` and return the updates that remain flagged."""
    tables = (
        read_table(spark, data_dir, name) for name in ("raw_products", "raw_prices")
    )
    return replay(
        partial(UnpricedProducts, prices_began=prices_began), *tables, location=location
    )
