"""Export the price and product histories as a star schema for reporting tools."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    year,
)

from shelfmark import settings
from shelfmark.functions.times import as_utc, instant
from shelfmark.operators.intervals import as_of_join
from shelfmark.operators.keyed import max_per_key, union_by_name
from shelfmark.operators.skew import broadcast_or_skew_join, key_hash, skew_join
from shelfmark.operators.versions import (
    OFFER_VALUES,
    PRODUCT_VALUES,
    filter_complete_product_keys,
    was_valid,
)
from shelfmark.schemas import (
    DOUBLE,
    LONG,
    OFFER_KEY,
    PRODUCT_KEY,
    PRODUCTS_SCHEMA,
    TEXT,
    TIMESTAMP,
    columns,
)
from shelfmark.session import materialize
from shelfmark.sources.tables import Table
from shelfmark.sources.warehouse import Warehouse, read_table

DIM_PRODUCT_SCHEMA = columns(
    columns(product_key=LONG), PRODUCTS_SCHEMA, valid_from=TIMESTAMP
)
DIM_DISTRIBUTOR_SCHEMA = columns(distributor_key=LONG, distributor=TEXT)
FACT_PRICE_SCHEMA = columns(
    product_key=LONG,
    distributor_key=LONG,
    valid_from=TIMESTAMP,
    price=DOUBLE,
    quantity=LONG,
)

_MEMBER_KEY = (*PRODUCT_KEY, "valid_from")


class PriceStarSchema:
    """Manages the `fact_price`, `dim_product` and `dim_distributor` tables under one location.

    The fact table has one row per offer version. Each fact references the latest product version as of
    its `valid_from`, falling back to an inferred member that has only a manufacturer and a SKU. Rows that
    are missing either of those columns, or were never valid, are excluded.

    Surrogate keys are stable and dimension members are never deleted. Dimensions are published before
    facts, which preserves referential integrity even if a refresh is interrupted.
    """

    def __init__(self, spark: SparkSession, location: str):
        month = year("valid_from") * 100 + F.month("valid_from")
        self.facts = Table(spark, f"{location}/fact_price", FACT_PRICE_SCHEMA, month)
        self.products = Table(spark, f"{location}/dim_product", DIM_PRODUCT_SCHEMA)
        self.distributors = Table(
            spark, f"{location}/dim_distributor", DIM_DISTRIBUTOR_SCHEMA
        )

    def refresh(
        self,
        product_history: DataFrame,
        price_history: DataFrame,
        since: datetime | None = None,
    ) -> None:
        """Refresh the fact and dimension tables from the history tables.

        Pass `since` if the histories have changed only from that time on, to skip earlier monthly fact partitions.
        """
        products, prices = (
            filter_complete_product_keys(df).filter(was_valid())
            for df in (product_history, price_history)
        )
        months = self.facts.partitions()
        if since is not None and self.facts.exists():
            month_start = as_utc(since).date().replace(day=1)
            prices = prices.filter(col("valid_from") >= instant(month_start))
            months = [
                month
                for month in months
                if int(month) >= month_start.year * 100 + month_start.month
            ]
        facts = materialize(
            max_per_key(prices, [*OFFER_KEY, "valid_from"], OFFER_VALUES), "facts"
        )

        dim_product = _upsert_dimension(
            self.products, _build_product_members(products, facts), _MEMBER_KEY
        )
        dim_distributor = _upsert_dimension(
            self.distributors, facts.select("distributor").distinct(), ["distributor"]
        )
        product_lookup = dim_product.filter(isnotnull("applies_from")).select(
            *PRODUCT_KEY, "product_key", "applies_from"
        )
        keyed_facts = as_of_join(
            facts, product_lookup, PRODUCT_KEY, at="valid_from", since="applies_from"
        )
        keyed_facts = broadcast_or_skew_join(
            keyed_facts, dim_distributor, ["distributor"]
        )
        self.facts.publish(self.facts.write(self.facts.conform(keyed_facts)), months)

    def read(self) -> DataFrame:
        """Return the stored facts joined to their product and distributor attributes."""
        dim_product = self.products.read().selectExpr(
            "product_key",
            *PRODUCT_KEY,
            "category",
            "title",
            "valid_from AS product_valid_from",
        )
        enriched_facts = skew_join(
            self.facts.read(), dim_product, ["product_key"], "inner"
        )
        return broadcast_or_skew_join(
            enriched_facts, self.distributors.read(), ["distributor_key"], "inner"
        ).select(
            *OFFER_KEY,
            "valid_from",
            *OFFER_VALUES,
            "product_key",
            "distributor_key",
            "category",
            "title",
            "product_valid_from",
        )


def _build_product_members(products: DataFrame, facts: DataFrame) -> DataFrame:
    """Return product versions plus inferred members for early-arriving facts, each with `applies_from`."""
    versions = max_per_key(products, _MEMBER_KEY, ("updated_on", *PRODUCT_VALUES))
    start_times = union_by_name(
        facts.selectExpr(*PRODUCT_KEY, "valid_from AS priced"),
        products.selectExpr(*PRODUCT_KEY, "valid_from AS described"),
    )
    inferred_members = (
        start_times.groupBy(*PRODUCT_KEY)
        .agg(
            F.min("priced").alias("applies_from"), F.min("described").alias("described")
        )
        .filter("described IS NULL OR applies_from < described")
    )
    return union_by_name(
        versions.withColumn("applies_from", col("valid_from")),
        inferred_members.drop("described"),
    )


def _upsert_dimension(
    dimension: Table, members: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `members`, which must be unique by `keys`, and return the full dimension with their extra columns.

    The surrogate key is the dimension's first column. New members are hashed into buckets that are numbered
    in parallel with interleaved keys. This avoids a single-partition window and is deterministic on task retry.
    """
    existing = dimension.read()
    surrogate_col = dimension.schema.names[0]
    next_key = (existing.agg(F.max(surrogate_col)).first()[0] or 0) + 1
    num_buckets = 8 * settings.get_shuffle_partitions(dimension.spark)
    value_cols = members.drop(*keys).columns
    merged = (
        union_by_name(
            existing.withColumn("is_fresh", lit(False)),
            members.withColumn("is_fresh", lit(True)),
        )
        .withColumn("lane", pmod(key_hash(keys), num_buckets))
        .repartition("lane")
        .groupBy("lane", *keys)
        .agg(
            F.max(surrogate_col).alias("given"),
            F.max(struct("is_fresh", *value_cols)).alias("latest"),
        )
    )
    row_num = (
        row_number()
        .over(Window.partitionBy("lane").orderBy(isnotnull("given"), *keys))
        .cast("long")
    )
    surrogate_key = coalesce(
        "given", next_key + (row_num - 1) * num_buckets + col("lane")
    )
    upserted = merged.select(
        surrogate_key.alias(surrogate_col),
        *keys,
        *(f"latest.{name}" for name in value_cols),
    )
    written_folders = dimension.write(upserted)
    dimension.publish(written_folders, dimension.partitions())
    return dimension.scan(written_folders, upserted.schema)


def price_star_schema(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 6, 1),
    location: str | None = None,
) -> DataFrame:
    """Build the star schema up to `cutoff`, refresh it incrementally with the remaining history and read it back."""
    histories = [
        read_table(spark, data_dir, name)
        for name in ("product_history", "price_history")
    ]
    star = PriceStarSchema(spark, Warehouse(spark, location).location)
    star.refresh(
        *(history.filter(col("valid_from") < instant(cutoff)) for history in histories)
    )
    star.refresh(*histories, since=cutoff)
    return star.read()
