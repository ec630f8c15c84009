"""SCD Type 2 merge: a change closes a key's current rows and adds a new version.

Multiple batches are merged in one pass, with the same result as merging them sequentially.
Each batch has one winner (top-ranked row) per key. A single shuffle co-locates staged and current rows
and matches each row to the winner that closes it. Hot keys in a feed are first deduplicated to their winners.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnull,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfmark.functions.times import instant
from shelfmark.functions.values import any_of, differs, is_true
from shelfmark.operators.keyed import (
    max_per_key,
    null_safe_join,
    repeat_rows,
    union_by_name,
)
from shelfmark.operators.skew import HotKeys, fits_broadcast, key_hash
from shelfmark.schemas import LONG, OFFER_KEY, PRODUCT_KEY, columns

# Extra merge output columns recording which batch closed a row, added it, or inserted it for a new key.
LINEAGE_SCHEMA = columns(closed_by=LONG, added_by=LONG, inserted_by=LONG)

# Sentinel batch numbers that sort before the first batch or after the last.
_STAND_IN, _STORED, _NEVER = -2, -1, 2**62


@dataclass(frozen=True)
class MergeRules:
    """Business keys and change detection rules for a merge.

    `newer_is_change` treats a later `updated_on` alone as a change. `keeps_older_rows` also stores
    a new key's lower-ranked rows, as versions that were never valid. Without `null_safe`, changes to or
    from null are ignored, as with SQL's `!=`. `partial_feeds` is only a performance hint: feeds
    usually contain few of the keys, so it is worth excluding unaffected rows from the shuffle.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    newer_is_change: bool = False
    keeps_older_rows: bool = False
    null_safe: bool = True
    partial_feeds: bool = False

    @property
    def rank(self) -> tuple[str, ...]:
        """Ordering columns for deduplicating a key's rows within a batch; the greatest row wins."""
        return ("updated_on", *self.tracked)

    def supersedes(self, new: Column, old: Column) -> Column:
        """Return whether a staged row closes a current one; both are structs with the `rank` columns."""
        not_equal = differs if self.null_safe else lambda left, right: left != right
        changes = [not_equal(new[name], old[name]) for name in self.tracked]
        if self.newer_is_change:
            changes.append(new["updated_on"] > old["updated_on"])
        return is_true(any_of(changes))


PRICE_RULES = MergeRules(OFFER_KEY, tracked=("price", "quantity"))
PRODUCT_RULES = MergeRules(
    PRODUCT_KEY,
    tracked=("details", "category", "title"),
    newer_is_change=True,
    keeps_older_rows=True,
    partial_feeds=True,
)


def open_versions(rows: DataFrame, since: Column) -> DataFrame:
    """Add the SCD Type 2 columns that mark rows as current, effective from `since`."""
    return rows.withColumns(
        {
            "valid_from": since,
            "valid_to": lit(None).cast("timestamp_ntz"),
            "is_current": lit(True),
            "ingestion_timestamp": since,
        }
    )


def merge_history(
    history: DataFrame, staged: DataFrame, rules: MergeRules, load_ts: datetime
) -> DataFrame:
    """Merge one batch at `load_ts` and return the full history."""
    merged = merge_batch(history.filter("is_current"), staged, rules, load_ts)
    return history.filter("NOT is_current").unionByName(merged)


def merge_batch(
    current: DataFrame, staged: DataFrame, rules: MergeRules, load_ts: datetime
) -> DataFrame:
    """Merge one batch at `load_ts` and return the rows that replace `current`."""
    batch = staged.withColumns(
        {"batch": lit(0).cast("long"), "load_ts": instant(load_ts)}
    )
    return merge_batches(current, batch, rules).drop(*LINEAGE_SCHEMA.names)


def merge_batches(
    current: DataFrame, staged: DataFrame, rules: MergeRules
) -> DataFrame:
    """Merge several batches in order and return the rows that replace `current`.

    Staged rows carry a zero-based `batch` number, which defines the order, and that batch's `load_ts`.
    The result also includes the `LINEAGE_SCHEMA` columns.
    """
    winners = max_per_key(staged, [*rules.keys, "batch", "load_ts"], rules.rank)
    arrivals, parts = winners, []
    if rules.keeps_older_rows:
        arrivals = staged.select(*winners.columns)
        if (staged_hot_keys := HotKeys(staged, rules.keys)).probes:
            arrivals = union_by_name(
                arrivals.filter(~staged_hot_keys.condition()),
                winners.filter(staged_hot_keys.condition()),
            )
            parts.append(
                _get_superseded_hot_key_inserts(
                    current, staged, winners, staged_hot_keys, rules
                )
            )

    affected = current
    if rules.partial_feeds and fits_broadcast(
        staged_hashes := staged.select(key_hash(rules.keys).alias("_named"))
    ):
        is_staged = key_hash(rules.keys) == col("_named")
        affected = current.join(broadcast(staged_hashes), is_staged, "left_semi")
        parts.append(current.join(broadcast(staged_hashes), is_staged, "left_anti"))

    stored = affected.withColumn("batch", lit(_STORED))
    if (current_hot_keys := HotKeys(current, rules.keys)).probes:
        hot_rows, placeholders = _close_hot_key_rows(
            stored, winners, current_hot_keys, rules
        )
        stored = union_by_name(
            stored.filter(~current_hot_keys.condition()), placeholders
        )
        parts.append(hot_rows)
    merged = _close_and_add(stored, arrivals, rules).filter(col("batch") != _STAND_IN)
    return union_by_name(merged, *parts).select(*current.columns, *LINEAGE_SCHEMA.names)


def _winner_rank(rules: MergeRules) -> Column:
    return when(col("batch") >= 0, struct("batch", "load_ts", *rules.rank))


def _close_superseded_rows(rows: DataFrame, rules: MergeRules) -> DataFrame:
    """Close each row at the first later batch whose entry in `winners` supersedes it."""
    row = struct(*rules.rank)
    superseding = F.filter(
        "winners", lambda w: (w["batch"] > col("batch")) & rules.supersedes(w, row)
    )
    return rows.withColumn("closer", get(superseding, 0)).withColumns(
        {
            "valid_to": coalesce("closer.load_ts", "valid_to"),
            "is_current": isnull("closer"),
            "closed_by": col("closer.batch"),
            "holds_until": coalesce("closer.batch", lit(_NEVER)),
        }
    )


def _close_and_add(
    stored: DataFrame, arrivals: DataFrame, rules: MergeRules
) -> DataFrame:
    """Close superseded rows and add new versions.

    Returns the stored rows, winners whose key has no current row left, and lower-ranked rows of new keys.
    """
    key_window = Window.partitionBy(*rules.keys)
    batch = col("batch")
    is_winner = lit(True)
    rows = union_by_name(stored, open_versions(arrivals, col("load_ts")))
    if rules.keeps_older_rows:
        rank_window = Window.partitionBy(*rules.keys, "batch").orderBy(
            struct(*rules.rank).desc()
        )
        rows = rows.repartition(*rules.keys).withColumn(
            "place", row_number().over(rank_window)
        )
        is_winner = col("place") == 1
    rows = rows.withColumn(
        "winners",
        sort_array(collect_list(when(is_winner, _winner_rank(rules))).over(key_window)),
    )
    last_close_batch = F.max(when(batch < 0, col("holds_until"))).over(key_window)
    rows = _close_superseded_rows(rows, rules).withColumn("free_from", last_close_batch)

    def advance_version(active: Column, winner: Column) -> Column:
        is_eligible = winner["batch"].between(zeroifnull("free_from"), batch)
        becomes_active = is_eligible & (
            active.isNull() | rules.supersedes(winner, active)
        )
        return when(becomes_active, winner).otherwise(active)

    typed_null = get("winners", -1)
    is_added = aggregate("winners", typed_null, advance_version)["batch"] == batch
    is_insert = isnull("free_from") & (batch == get("winners", 0)["batch"])
    was_valid = (batch < 0) | is_winner
    return rows.filter(
        (batch < 0) | when(is_winner, is_added).otherwise(is_insert)
    ).withColumns(
        {
            "added_by": when(batch >= 0, batch),
            "inserted_by": when(is_insert, batch),
            "is_current": was_valid & col("is_current"),
            **{name: when(was_valid, col(name)) for name in ("valid_to", "closed_by")},
        }
    )


def _close_hot_key_rows(
    stored: DataFrame, winners: DataFrame, hot_keys: HotKeys, rules: MergeRules
) -> tuple[DataFrame, DataFrame]:
    """Close superseded hot-key rows without shuffling them. A corrupt history may have many current rows per key.

    Also returns one placeholder per key for the main shuffle: a copy of the row that stays current longest.
    """
    sorted_winners = sort_array(collect_list(_winner_rank(rules))).alias("winners")
    winners_by_key = (
        winners.filter(hot_keys.condition()).groupBy(*rules.keys).agg(sorted_winners)
    )
    hot_rows = _close_superseded_rows(
        hot_keys.join(stored.filter(hot_keys.condition()), winners_by_key, "left"),
        rules,
    )
    last_to_close = hot_rows.groupBy(*rules.keys).agg(
        max_by(struct(*rules.rank), "holds_until").alias("row")
    )
    return hot_rows, last_to_close.select(
        *rules.keys, "row.*", lit(_STAND_IN).alias("batch")
    )


def _get_superseded_hot_key_inserts(
    current: DataFrame,
    staged: DataFrame,
    winners: DataFrame,
    hot_keys: HotKeys,
    rules: MergeRules,
) -> DataFrame:
    """Return all rows from each new hot key's first batch, excluding one copy of the winner."""
    is_hot_key = hot_keys.condition()
    existing_keys = current.filter(is_hot_key).select(*rules.keys).distinct()
    first_winners = (
        null_safe_join(
            winners.filter(is_hot_key), existing_keys, rules.keys, "left_anti"
        )
        .groupBy(*rules.keys)
        .agg(F.min(_winner_rank(rules)).alias("first"))
    )
    first_batch = hot_keys.join(
        staged.filter(is_hot_key),
        first_winners,
        "inner",
        col("batch") == col("first.batch"),
    )
    is_winner = (_winner_rank(rules) == col("first")).cast("long")
    copy_counts = first_batch.groupBy(*rules.keys, "batch", "load_ts", *rules.rank).agg(
        (count("*") - F.max(is_winner)).alias("copies")
    )
    return open_versions(
        repeat_rows(copy_counts, "copies"), col("load_ts")
    ).withColumns(
        {
            "is_current": lit(False),
            "added_by": col("batch"),
            "inserted_by": col("batch"),
        }
    )
