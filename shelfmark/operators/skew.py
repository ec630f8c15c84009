"""Hot key detection and skew-aware joins that avoid shuffling a hot key into a single task."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfmark import settings
from shelfmark.operators.keyed import gather, null_safe_join, union_by_name
from shelfmark.session import materialize
from shelfmark.sources.files import Files

# A key is hot if its row count reaches this fraction of an average shuffle partition.
HOT_SHARE_OF_PARTITION = 0.25

# Expected samples for a key at the hot key threshold, and a bound on the total sample
# collected to the driver, regardless of table size.
SAMPLES_PER_HOT_KEY = 20
MAX_SAMPLES = 400_000

# Per-row overhead in a hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 48

# Inputs smaller than `HOT_KEY_ROWS` times this many bytes can be read and processed by one task.
_BYTES_PER_ROW = 24


def key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys)


def has_key_hash(keys: Sequence[str], hashes: Iterable[int]) -> Column:
    quoted_keys = ", ".join(f"`{key}`" for key in keys)
    return expr(
        f"xxhash64({quoted_keys}) IN ({', '.join(f'{value}L' for value in hashes)})"
    )


class HotKeys:
    """Keys with too many rows for a single task, detected by random sampling.

    The sample only selects the execution plan, so a wrong estimate affects runtime but not results.
    `probes` maps each hot key's hash to its sampled `column` values, most frequent key first.
    `limit` is the approximate row count at which a key becomes hot. The input is scanned twice, so
    it should be materialized.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], column: str | None = None):
        spark = df.sparkSession
        self._keys = keys
        self.limit = settings.HOT_KEY_ROWS.of(spark)
        self.probes: dict[int, list] = {}
        self._total = row_count = (
            0 if _is_file_size_below(df, self.limit * _BYTES_PER_ROW) else df.count()
        )
        if row_count <= self.limit:
            return
        rows_per_partition = row_count / settings.get_shuffle_partitions(spark)
        self.limit = max(
            self.limit,
            rows_per_partition * HOT_SHARE_OF_PARTITION,
            row_count * SAMPLES_PER_HOT_KEY / MAX_SAMPLES,
        )
        fraction = min(SAMPLES_PER_HOT_KEY / self.limit, 1.0)
        sample_df = df.select(key_hash(keys), column or lit(None)).sample(
            fraction, seed=0
        )
        samples_by_key = defaultdict(list)
        for key, value in sample_df.collect():
            samples_by_key[key].append(value)
        sorted_samples = sorted(samples_by_key.items(), key=lambda item: -len(item[1]))
        self.probes = {
            key: values
            for key, values in sorted_samples
            if len(values) >= fraction * self.limit
        }

    def condition(self) -> Column:
        """Return a predicate matching rows with a hot key. Requires at least one hot key."""
        return has_key_hash(self._keys, self.probes)

    def gather(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition by the keys and `extra_keys`, scaling the partition count to the table size."""
        return gather(rows, [*self._keys, *extra_keys], self._total)

    def group(
        self, rows: DataFrame, extra_keys: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Aggregate by the keys and `extra_keys`, assuming most groups have only one or two rows.

        Only hot keys are pre-aggregated before the shuffle. For other keys, map-side aggregation would
        load a task's entire input into a hash table while barely reducing the row count.
        """
        if not self.probes:
            subsets = [self.gather(rows)]
        else:
            subsets = [
                self.gather(rows.filter(~self.condition())),
                rows.filter(self.condition()),
            ]
        return union_by_name(
            *(df.groupBy(*self._keys, *extra_keys).agg(*aggregates) for df in subsets)
        )

    def tasks(self) -> Column:
        """Return the number of salt buckets for each row's key, as a power of two."""
        hashes_by_buckets = defaultdict(list)
        for key, values in self.probes.items():
            hashes_by_buckets[
                2 << (len(values) // SAMPLES_PER_HOT_KEY).bit_length()
            ].append(key)
        cases = (
            when(has_key_hash(self._keys, hashes), buckets)
            for buckets, hashes in hashes_by_buckets.items()
        )
        return coalesce(*cases, lit(1))

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        how: str,
        condition: Column | None = None,
    ) -> DataFrame:
        """Join hot key rows to a lookup with few rows per key, keeping each key spread across tasks.

        The lookup is broadcast if it is small enough. Otherwise the rows are salted by their input
        partition ID and the lookup is replicated for each salt value.
        """
        lookup_df = materialize(lookup_df, "partners")
        if fits_broadcast(lookup_df):
            return null_safe_join(
                rows, broadcast(lookup_df), self._keys, how, condition
            )
        salted_df = rows.withColumn("_hot_salt", spark_partition_id() % self.tasks())
        replicated_df = lookup_df.withColumn(
            "_hot_salt", explode(sequence(lit(0), self.tasks() - 1))
        )
        return null_safe_join(
            salted_df, replicated_df, [*self._keys, "_hot_salt"], how, condition
        ).drop("_hot_salt")


def _is_file_size_below(df: DataFrame, limit_bytes: int) -> bool:
    """Check whether the input is a few files totaling less than `limit_bytes`. Triggers no Spark job."""
    paths = df.inputFiles()
    files = Files(df.sparkSession)
    return (
        0 < len(paths) <= 32
        and sum(files.size(unquote(path)) for path in paths) < limit_bytes
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame is small enough to broadcast. Scans the data to estimate its size."""
    column_sizes = (
        coalesce(octet_length(df[name].cast("string")), lit(0)) for name in df.columns
    )
    total_bytes = df.agg(
        F.sum(sum(column_sizes, lit(_ROW_OVERHEAD_BYTES).cast("long")))
    ).first()[0]
    return (total_bytes or 0) <= settings.BROADCAST_BYTES.of(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    return broadcast(df) if fits_broadcast(df) else df


def skew_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Run a skew-aware `null_safe_join` of materialized rows and a lookup with few rows per key."""
    hot_keys = HotKeys(rows, keys)
    if not hot_keys.probes:
        return null_safe_join(rows, lookup_df, keys, how, condition)
    is_hot = hot_keys.condition()
    return union_by_name(
        null_safe_join(rows.filter(~is_hot), lookup_df, keys, how, condition),
        hot_keys.join(rows.filter(is_hot), lookup_df.filter(is_hot), how, condition),
    )


def broadcast_or_skew_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast the lookup to avoid a shuffle if it is small enough, otherwise use `skew_join`."""
    lookup_df = materialize(lookup_df, "attached")
    if fits_broadcast(lookup_df):
        return null_safe_join(rows, broadcast(lookup_df), keys, how)
    return skew_join(rows, lookup_df, keys, how)
