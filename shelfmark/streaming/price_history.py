"""An SCD Type 2 price history ordered by event time, with support for arbitrarily late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    equal_null,
    explode,
    expr,
    isnull,
    lit,
    sha1,
    struct,
    when,
)

from shelfmark.functions.times import instant, week_start
from shelfmark.functions.values import differs
from shelfmark.operators.keyed import union_by_name
from shelfmark.operators.skew import broadcast_or_skew_join
from shelfmark.operators.timeline import Timeline, next_value, previous_non_null
from shelfmark.operators.versions import OFFER_VALUES, get_offer_versions
from shelfmark.schemas import (
    DOUBLE,
    BOOLEAN,
    LONG,
    PRICES_SCHEMA,
    TEXT,
    TIMESTAMP,
    columns,
)
from shelfmark.session import materialize
from shelfmark.sources.tables import Table
from shelfmark.sources.warehouse import read_table
from shelfmark.streaming.job import StreamJob, replace_rows, has_batch
from shelfmark.streaming.replay import replay

CONFIRMED_HISTORY_SCHEMA = columns(
    manufacturer=TEXT,
    sku=TEXT,
    distributor=TEXT,
    price=DOUBLE,
    quantity=LONG,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    last_confirmed=TIMESTAMP,
    is_current=BOOLEAN,
)

_CLOSED_PREFIX = "closed."

# The offer key. Sorts are fastest with a high-cardinality column first.
_KEY = ("sku", "manufacturer", "distributor")


def confirmed_versions(sightings: DataFrame) -> DataFrame:
    """Collapse each run of an offer's equal observations into one version with its first and last timestamps."""
    deduplicated, timeline = get_offer_versions(
        sightings.withColumnRenamed("updated_on", "valid_from"), keys=_KEY
    )
    values = struct(*OFFER_VALUES)
    with_neighbors = timeline.scan(
        deduplicated,
        before=previous_non_null(values),
        after=next_value(values),
        valid_to=next_value("valid_from"),
    )
    boundaries = with_neighbors.filter(
        differs("before", values) | differs("after", values)
    )
    run_start = when(~equal_null("before", values), col("valid_from"))
    return (
        timeline.scan(boundaries, earlier_start=previous_non_null(run_start))
        .filter(~equal_null("after", values))
        .withColumns(
            {
                "last_confirmed": col("valid_from"),
                "valid_from": coalesce(run_start, "earlier_start"),
                "is_current": isnull("valid_to"),
            }
        )
        .select(*CONFIRMED_HISTORY_SCHEMA.names)
    )


def find_conflicting_periods(versions: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return, per offer, the `start` and `end` of the versions that span a new observation with different values.

    Versions observed at a single timestamp are skipped because they have no intermediate observations.
    """
    events = union_by_name(
        versions.filter("valid_from < last_confirmed").withColumn("is_new", lit(False)),
        sightings.withColumnRenamed("updated_on", "valid_from").withColumn(
            "is_new", lit(True)
        ),
    )
    timeline = Timeline(events, _KEY, "valid_from")
    values = struct(*OFFER_VALUES)
    deduplicated = timeline.greatest(
        events, [*OFFER_VALUES, "last_confirmed"], "is_new"
    )
    stored_version = when(
        ~col("is_new"), struct("valid_from", "last_confirmed", values.alias("values"))
    )
    return (
        timeline.scan(deduplicated, "is_new", stored=previous_non_null(stored_version))
        .filter(
            expr("is_new AND valid_from <= stored.last_confirmed")
            & differs("stored.values", values)
        )
        .groupBy(*_KEY)
        .agg(
            F.min("stored.valid_from").alias("start"),
            F.max("stored.last_confirmed").alias("end"),
        )
    )


class LivePriceHistory(StreamJob):
    """Maintains the price history and retains every observation, since a late row may split any version.

    In-order rows extend an offer's history from its current version. A late row triggers a recomputation
    of the offer, starting at the preceding version. Each version is represented by its first and last
    observations, unless a conflicting late row falls between them. Observations and current versions are
    partitioned by distributor and closed versions by week. Only changed partitions are rewritten.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        distributor_hash = coalesce(sha1("distributor"), lit("null"))
        closing_week = concat(
            lit(_CLOSED_PREFIX), week_start("valid_to").cast("string")
        )
        self.sightings = Table(
            spark, f"{location}/sightings", PRICES_SCHEMA, distributor_hash
        )
        self.history = Table(
            spark,
            f"{location}/live_price_history",
            CONFIRMED_HISTORY_SCHEMA,
            coalesce(closing_week, distributor_hash),
        )

    def transform(self, prices: DataFrame) -> DataFrame:
        return prices

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if has_batch(self.history, batch_id):
            return
        if not has_batch(self.sightings, batch_id):
            self.sightings.append(batch, batch_id)
        batch_partitions = self.sightings.marker().added
        new_rows = self.sightings.scan(batch_partitions)
        if not self.history.folders(batch_partitions):
            self.history.append(confirmed_versions(new_rows), batch_id)
            return

        offers = new_rows.groupBy(*_KEY).agg(F.min("updated_on").alias("since"))
        current_versions = materialize(
            broadcast_or_skew_join(
                self.history.read(batch_partitions), offers, _KEY, "inner"
            ),
            "current",
        )
        closed_versions, prior_observations = self._past_of(
            current_versions.filter("since <= last_confirmed"), new_rows
        )

        stored_versions = union_by_name(current_versions, closed_versions)
        endpoints = explode(
            array_distinct(array("valid_from", "last_confirmed"))
        ).alias("updated_on")
        new_versions = confirmed_versions(
            union_by_name(
                new_rows,
                stored_versions.select(*_KEY, *OFFER_VALUES, endpoints),
                prior_observations,
            )
        )
        signed_versions = union_by_name(
            new_versions.withColumn("sign", lit(1)),
            stored_versions.withColumn("sign", lit(-1)),
        )
        net_counts = signed_versions.groupBy(*CONFIRMED_HISTORY_SCHEMA.names).agg(
            F.sum("sign").alias("sign")
        )
        changes = materialize(net_counts.filter("sign <> 0"), "changes")
        deletes = changes.filter("sign < 0")
        inserts = changes.filter("sign > 0")
        replace_rows(self.history, deletes, inserts, [*_KEY, "valid_from"], batch_id)

    def result(self) -> DataFrame:
        return self.history.read()

    def _past_of(
        self, late_offers: DataFrame, new_rows: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the closed versions that rows from `since` onward may change, and the observations needed for splits."""
        since, until, distributor_partitions = late_offers.agg(
            F.min("since"),
            F.max("last_confirmed"),
            collect_set(self.sightings.partition),
        ).first()
        if since is None:
            return self.history.read([]), self.sightings.read([])
        first_week = f"{_CLOSED_PREFIX}{since.date() - timedelta(days=since.weekday())}"
        week_partitions = [
            name
            for name in self.history.partitions()
            if name.startswith(_CLOSED_PREFIX) and name >= first_week
        ]
        closed_versions = broadcast_or_skew_join(
            self.history.read(week_partitions),
            late_offers.select(*_KEY, "since"),
            _KEY,
            "inner",
        )
        closed_versions = materialize(
            closed_versions.filter("valid_to >= since"), "closed"
        )

        late_rows = new_rows.filter(col("updated_on") <= instant(until))
        periods = materialize(
            find_conflicting_periods(
                union_by_name(late_offers, closed_versions), late_rows
            ),
            "contradicted",
        )
        min_start, max_end = periods.agg(F.min("start"), F.max("end")).first()
        if min_start is None:
            return closed_versions, self.sightings.read([])
        observations = self.sightings.read(distributor_partitions).filter(
            col("updated_on").between(instant(min_start), instant(max_end))
        )
        period_observations = broadcast_or_skew_join(
            observations, periods, _KEY, "inner"
        ).filter("updated_on BETWEEN start AND end")
        return closed_versions, materialize(
            period_observations.select(*PRICES_SCHEMA.names), "earlier"
        )


def stream_price_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the raw prices through `LivePriceHistory` and return the history."""
    return replay(
        LivePriceHistory, read_table(spark, data_dir, "raw_prices"), location=location
    )
