"""Base class and helpers for streaming jobs: checkpointing and exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfmark.operators.keyed import union_by_name
from shelfmark.operators.skew import broadcast_or_skew_join
from shelfmark.sources.tables import Table

# State can outgrow the heap, so use RocksDB unless the session configures another state store.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query whose checkpoint and output tables share one location.

    Spark may reprocess the last batch after a restart. To keep writes idempotent, each table records the
    batch ID in its commit marker, and `store` skips tables that have already committed the batch.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `store`."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. Without a `trigger`, it processes all available data and stops."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.store)
        )
        with _use_default_settings(self.spark, STATE_SETTINGS):
            return writer.start()


def has_batch(table: Table, batch_id: int) -> bool:
    return table.marker().batch >= batch_id


def replace_rows(
    table: Table,
    deletes: DataFrame,
    inserts: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> None:
    """Delete the rows of a partitioned table that match `deletes` on `keys`, and add `inserts`.

    Only the partitions that appear in `deletes` are rewritten. `deletes` is evaluated twice.
    """
    affected_partitions = [
        row[0] for row in deletes.select(table.partition).distinct().collect()
    ]
    if table.folders(affected_partitions):
        inserts = union_by_name(
            broadcast_or_skew_join(
                table.read(affected_partitions),
                deletes.select(*keys),
                keys,
                "left_anti",
            ),
            inserts,
        )
    table.publish(table.write(table.conform(inserts)), affected_partitions, batch_id)


def drain_batch(batch: DataFrame) -> None:
    """Write an already stored batch to the noop sink. A stateful query must evaluate it to commit state."""
    batch.write.format("noop").mode("append").save()


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session options. A query keeps the settings it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
