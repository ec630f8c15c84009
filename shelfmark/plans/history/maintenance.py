"""Atomic maintenance operations on the price history: repair, rollback, expiry and archiving."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from shelfmark.functions.times import instant, month_start
from shelfmark.functions.values import is_true
from shelfmark.operators.keyed import union_by_name
from shelfmark.operators.skew import skew_join
from shelfmark.operators.versions import (
    chain_versions,
    detect_offer_changes,
    get_offer_versions,
)
from shelfmark.plans.history.checks import unlisted_offers
from shelfmark.schemas import DATE, OFFER_KEY, TEXT, columns
from shelfmark.session import create_local_df
from shelfmark.sources.files import Files, escape_glob_path
from shelfmark.sources.tables import HistoryTable
from shelfmark.sources.warehouse import Warehouse, read_table

MOVE_SCHEMA = columns(move=TEXT)


def rebuild_version_chains(history: DataFrame) -> DataFrame:
    """Rebuild contiguous versions per offer, dropping unchanged ones. Stored end times and flags are ignored."""
    rank_cols = ("updated_on", "price", "quantity", "ingestion_timestamp")
    versions, timeline = get_offer_versions(history, rank_cols)
    return chain_versions(detect_offer_changes(versions, timeline), timeline).select(
        *history.columns
    )


def roll_back_to_timestamp(history: DataFrame, moment: datetime) -> DataFrame:
    """Drop the versions that start after `moment` and reopen those closed after it."""
    should_reopen = is_true(col("valid_to") > instant(moment))
    return history.filter(col("valid_from") <= instant(moment)).withColumns(
        {
            "valid_to": when(~should_reopen, col("valid_to")),
            "is_current": should_reopen | col("is_current"),
        }
    )


def expire_unlisted(
    history: HistoryTable,
    raw_prices: DataFrame,
    moment: datetime,
    min_missed_loads: int = 2,
) -> None:
    """Expire, as of `moment`, the offers missing from at least the last `min_missed_loads` price lists.

    Merges never expire missing offers. An offer that is relisted later is inserted as a new key.
    """
    current_offers = history.current()
    prices_as_of = raw_prices.filter(col("updated_on") <= instant(moment))
    expired_offers = unlisted_offers(
        current_offers, prices_as_of, min_missed_loads
    ).select(*OFFER_KEY, instant(moment).alias("expired_at"))
    updated_offers = skew_join(current_offers, expired_offers, OFFER_KEY).withColumns(
        {
            "valid_to": coalesce("expired_at", "valid_to"),
            "is_current": isnull("expired_at"),
        }
    )
    history.publish(*history.write_merge(updated_offers.drop("expired_at")))


class HistoryArchive:
    """Archive of a history table's old closed versions, partitioned by the month they were closed.

    Each move writes under `closed_month=<month>/move=<id>`. It becomes visible only once its ID is in
    the history's ledger, through the same commit marker that removes the rows from the history. Readers
    ignore the files of an uncommitted move, so a retry neither loses nor duplicates rows.
    """

    def __init__(self, history: HistoryTable, location: str):
        self.history = history
        self.location = location

    def move_closed_before(self, moment: datetime) -> None:
        should_archive = (
            ~col("is_current")
            & isnotnull("valid_to")
            & (col("valid_to") < instant(moment))
        )
        to_archive = self.history.closed().filter(should_archive)
        if to_archive.isEmpty():
            return
        move_id = uuid.uuid4().hex
        to_archive.withColumns(
            {"closed_month": month_start("valid_to"), "move": lit(move_id)}
        ).write.parquet(
            self.location, mode="append", partitionBy=["closed_month", "move"]
        )
        retained_folders = self.history.write(
            self.history.read().filter(~should_archive)
        )
        self.history.publish(
            retained_folders | self.history.write_few([{"move": move_id}], MOVE_SCHEMA),
            self.history.partitions(),
        )

    def read(self) -> DataFrame:
        """Return the archived rows with their `closed_month`."""
        spark = self.history.spark
        committed_moves = self.history.ledger(MOVE_SCHEMA)
        schema = columns(self.history.schema, closed_month=DATE)
        if not Files(spark).exists(self.location):
            return create_local_df(spark, [], schema)
        archived = spark.read.schema(columns(schema, MOVE_SCHEMA)).parquet(
            escape_glob_path(self.location)
        )
        return archived.join(committed_moves, "move", "left_semi").drop("move")

    def inventory(self) -> DataFrame:
        """Return row counts and `valid_from` ranges by storage tier, closed month and distributor."""
        all_tiers = union_by_name(
            self.read().withColumn("tier", lit("archive")),
            self.history.read().withColumn("tier", lit("live")),
        )
        return all_tiers.groupBy("tier", "closed_month", "distributor").agg(
            count("*").alias("row_count"),
            F.min("valid_from").alias("first_valid_from"),
            F.max("valid_from").alias("last_valid_from"),
        )


def price_history_repair(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Repair the version chains of an inconsistent price history and return the updated table."""
    history = Warehouse(spark, location, seed=data_dir).table("price_history")
    history.replace(rebuild_version_chains(history.read()))
    return history.read()


def price_history_rollback(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2024, 6, 1),
    location: str | None = None,
) -> DataFrame:
    """Roll back all price loads after `moment` and return the updated history."""
    history = Warehouse(spark, location, seed=data_dir).table("price_history")
    history.replace(roll_back_to_timestamp(history.read(), moment))
    return history.read()


def expire_stale_offers(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2024, 7, 1),
    location: str | None = None,
) -> DataFrame:
    """Expire the offers that their distributors no longer list and return the updated history."""
    history = Warehouse(spark, location, seed=data_dir).table("price_history")
    expire_unlisted(history, read_table(spark, data_dir, "raw_prices"), moment)
    return history.read()


def price_history_archive(
    spark: SparkSession,
    data_dir: str,
    closed_before: datetime = datetime(2024, 4, 1),
    location: str | None = None,
) -> DataFrame:
    """Archive old closed price versions into monthly partitions and return a storage inventory."""
    warehouse = Warehouse(spark, location, seed=data_dir)
    archive = HistoryArchive(
        warehouse.table("price_history"), f"{warehouse.location}/price_archive"
    )
    archive.move_closed_before(closed_before)
    return archive.inventory()
