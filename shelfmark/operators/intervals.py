"""Temporal joins that avoid quadratic comparisons on keys with many intervals.

An equi-join with a range predicate is the best plan when a key has few intervals. Each join
here uses that plan for such keys and a near-linear plan for skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    rand,
    struct,
)

from shelfmark import settings
from shelfmark.functions.times import epoch_micros
from shelfmark.operators.keyed import null_safe_join, union_by_name
from shelfmark.operators.skew import key_hash, skew_join
from shelfmark.operators.timeline import Timeline, previous_non_null
from shelfmark.session import materialize

POINTS_PER_GROUP = 500

_UNBOUNDED_END = 2**61


class SkewedIntervalKeys:
    """Keys with too many intervals for pairwise comparison in a join. Falsy if there are none."""

    def __init__(self, intervals: DataFrame, keys: Sequence[str]):
        threshold = settings.PERIODS_PER_KEY.of(intervals.sparkSession)
        self._hash = key_hash(keys)
        counts = intervals.groupBy(self._hash.alias("_crowded")).count()
        self._hashes = counts.filter(col("count") > threshold).select("_crowded")
        self._exist = not self._hashes.isEmpty()

    def __bool__(self) -> bool:
        return self._exist

    def split(self, *dfs: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
        """Split each DataFrame by key and return the non-skewed parts and the skewed parts."""
        hashes = materialize(self._hashes, "crowded-keys")
        non_skewed, skewed = (
            [df.join(hashes, self._hash == col("_crowded"), how) for df in dfs]
            for how in ("left_anti", "left_semi")
        )
        return non_skewed, skewed


def as_of_join(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str
) -> DataFrame:
    """Join each row to the latest version of its key that took effect at or before `at`.

    Versions must be unique by key and `since`. Unmatched rows get nulls.
    """
    version = struct(*(name for name in versions.columns if name not in keys)).alias(
        "_version"
    )
    versions = versions.select(*keys, col(since).alias("_since"), version)
    parts = []
    if skewed_keys := SkewedIntervalKeys(versions, keys):
        (rows, versions), (skewed_rows, skewed_versions) = skewed_keys.split(
            rows, versions
        )
        matched = _sweep_line_join(
            skewed_rows.select(*keys, at).distinct(), skewed_versions, keys, at
        )
        parts.append(
            skew_join(skewed_rows, materialize(matched, "as-of-versions"), [*keys, at])
        )

    until = lead("_since").over(Window.partitionBy(*keys).orderBy("_since"))
    is_effective = expr(f"_since <= `{at}` AND (_until IS NULL OR `{at}` < _until)")
    parts.append(
        skew_join(
            rows, versions.withColumn("_until", until), keys, condition=is_effective
        )
    )
    return union_by_name(*parts).select(*rows.columns, "_version.*")


def _sweep_line_join(
    points: DataFrame, versions: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    """Find each point's version by forward-filling over points and versions in time order."""
    events = union_by_name(
        versions.withColumnRenamed("_since", at).withColumn("_is_point", lit(False)),
        points.withColumn("_is_point", lit(True)),
    )
    events = materialize(events, "as-of-events")
    filled = Timeline(events, keys, at).scan(
        events, "_is_point", _found=previous_non_null("_version")
    )
    return filled.filter("_is_point").select(*keys, at, col("_found").alias("_version"))


def overlap_join(small: DataFrame, large: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join rows with equal keys and overlapping intervals, returning the bounds of each intersection.

    Intervals are non-empty and half-open, `[valid_from, valid_to)`; a null `valid_to` is unbounded. `small`
    is the side that usually has fewer intervals per key. The sides' other column names must be disjoint.
    """
    payload_cols = [
        c
        for side in (small, large)
        for c in side.drop(*keys, "valid_from", "valid_to").columns
    ]
    small = small.withColumnsRenamed({"valid_from": "_few_from", "valid_to": "_few_to"})
    parts = []
    if skewed_keys := SkewedIntervalKeys(small, keys):
        (small, large), (skewed_small, skewed_large) = skewed_keys.split(small, large)
        # Two intervals overlap if one starts within the other; the first join handles equal starts.
        large_from = epoch_micros("valid_from")
        small_from = epoch_micros("_few_from")
        large_to = epoch_micros("valid_to")
        small_to = epoch_micros("_few_to")
        parts += [
            range_join(
                skewed_large,
                skewed_small,
                keys,
                large_from,
                small_from,
                small_to - 1,
                salted=True,
            ),
            range_join(
                skewed_small,
                skewed_large,
                keys,
                small_from,
                large_from + 1,
                large_to - 1,
                salted=True,
            ),
        ]

    start = greatest("valid_from", "_few_from")
    end = least("valid_to", "_few_to")
    parts.append(skew_join(large, small, keys, "inner", end.isNull() | (start < end)))
    return union_by_name(*parts).select(
        *keys, *payload_cols, start.alias("valid_from"), end.alias("valid_to")
    )


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: Column,
    first: Column,
    last: Column,
    salted: bool = False,
) -> DataFrame:
    """Join each point to its key's intervals where `first <= at <= last`; a null `last` is unbounded.

    All three are integers. Each interval is binned on the finest of several grids where it covers at
    most two cells, and each point probes one cell per grid in use. Points are thus compared only with
    nearby intervals, regardless of interval length. Set `salted` if many points may share a position.
    """
    intervals = (
        intervals.withColumns(
            {"_first": first, "_last": coalesce(last, lit(_UNBOUNDED_END))}
        )
        .filter("_first <= _last")
        .withColumn("_grid", expr("least(4 * length(hex(_last - _first)), 62)"))
    )
    grids = sorted(row[0] for row in intervals.select("_grid").distinct().collect())
    intervals = intervals.selectExpr(
        "*",
        "explode(sequence(shiftright(_first, _grid), shiftright(_last, _grid))) AS _cell",
    )
    points = (
        points.withColumn("_at", at)
        .withColumn("_grid", explode(lit(grids).cast("array<int>")))
        .withColumn("_cell", expr("shiftright(_at, _grid)"))
    )
    join_keys = [*keys, "_grid", "_cell"]
    candidates = (
        _salted_join(points, intervals, join_keys)
        if salted
        else null_safe_join(points, intervals, join_keys)
    )
    matched = candidates.filter("_at BETWEEN _first AND _last")
    return matched.drop("_at", "_first", "_last", "_grid", "_cell")


def _salted_join(points: DataFrame, intervals: DataFrame, cell: list[str]) -> DataFrame:
    """Join on `cell`, salting points into buckets of bounded size and replicating intervals to each bucket."""
    # Materialize the random values so that task retries assign the same salts.
    points = materialize(points.withColumn("_ticket", rand()), "tickets")
    salt_counts = points.groupBy(*cell).agg(
        ceil(count("*") / POINTS_PER_GROUP).alias("_groups")
    )
    salt_counts = materialize(salt_counts, "groups")
    salted = skew_join(points, salt_counts, cell).withColumn(
        "_salt", expr("floor(_ticket * _groups)")
    )
    replicated = null_safe_join(intervals, salt_counts, cell).selectExpr(
        "*", "explode(sequence(0, _groups - 1)) AS _salt"
    )
    # An explicit partition count stops AQE from coalescing small partitions that produce a large output.
    num_partitions = settings.get_shuffle_partitions(points.sparkSession)
    salted_key = struct(*cell, "_salt")
    salted = (
        salted.drop("_ticket", "_groups")
        .withColumn("_group", salted_key)
        .repartition(num_partitions, "_group")
    )
    replicated = replicated.withColumn("_group", salted_key).drop(
        *cell, "_salt", "_groups"
    )
    return salted.join(replicated.hint("merge"), "_group").drop("_group", "_salt")
