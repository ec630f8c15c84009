"""Mix sources to target weights with a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in random order and split into blocks with a fixed word count.
Each source gets an exact block quota. A binary tree allocates the quotas to shards, with each node
splitting its blocks as a global random permutation would. Each shard then takes its own range of every
source's permuted blocks and permutes them locally. This requires only the shard's path through the tree,
so all shards are computed in parallel and deterministically.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfmark.llm.ordering import with_offsets
from shelfmark.llm.rows import resample_packed_rows, pack_rows
from shelfmark.llm.tasks import map_batches
from shelfmark.llm.words import counts_to_offsets, counts_to_segment_ids, mix64
from shelfmark.operators.skew import broadcast_or_skew_join
from shelfmark.session import create_local_df, materialize

# NumPy's exact sampler requires fewer than a billion items, so very large mixtures use larger blocks.
MAX_BLOCKS = 500_000_000

# Weights by source name, or a function mapping the sorted source names (nulls last) to their weights.
Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]

_SOURCE_SCHEMA = "source STRING, source_number BIGINT, source_start BIGINT, source_size BIGINT, target DOUBLE"


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_repeats: float
) -> list[Fraction]:
    """Allocate `volume` times the total size by weight, redistributing any excess over `max_repeats`."""
    weights, caps = list(map(Fraction, weights)), [
        size * Fraction(max_repeats) for size in sizes
    ]
    remaining_budget = sum(sizes) * Fraction(volume)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    weighted_sources = [i for i, weight in enumerate(weights) if weight]
    for i in sorted(weighted_sources, key=lambda i: caps[i] / weights[i]):
        targets[i] = min(caps[i], remaining_budget * weights[i] / remaining_weight)
        remaining_budget = remaining_budget - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


@dataclass(frozen=True)
class SplittingTree:
    """Allocates blocks to shards, given the source `sizes` and the target `words` per source."""

    sizes: np.ndarray
    words: np.ndarray
    block_words: int
    blocks_per_shard: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        """The block count per source, covering every full epoch plus the remaining words."""
        full_epochs, remainder = np.divmod(self.words, np.maximum(self.sizes, 1))
        return full_epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def shards(self) -> int:
        return math.ceil(self.quotas.sum() / self.blocks_per_shard)

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts allocated to all preceding shards and to this shard."""
        counts, n_shards = self.quotas, self.shards
        offsets = np.zeros_like(counts)
        total_blocks = int(counts.sum())
        low = 0
        high = n_shards
        while high - low > 1:
            mid = (low + high) // 2
            left_capacity = (
                total_blocks * mid // n_shards - total_blocks * low // n_shards
            )
            left_counts = np.random.default_rng(
                [self.seed, low, high]
            ).multivariate_hypergeometric(counts, left_capacity)
            if shard < mid:
                counts, high = left_counts, mid
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = mid
        return offsets, counts

    def draw(self, shard: int) -> dict[str, np.ndarray]:
        """Sample a shard's blocks, returning each one's `slot`, source, `block` index and size in `words`."""
        offsets, counts = self.share(shard)
        source_idx = counts_to_segment_ids(counts)
        sizes = self.sizes[source_idx]
        sample_idx = (
            np.arange(len(source_idx))
            + (offsets - counts_to_offsets(counts)[:-1])[source_idx]
        )
        epochs, ranks = np.divmod(sample_idx, self._blocks(sizes))
        # Each epoch uses a new permutation of the full blocks and ends with the partial block.
        keys = mix64(
            mix64(source_idx.astype(np.uint64) + (self.seed << 32))
            + epochs.astype(np.uint64)
        )
        n_full_blocks = sizes // self.block_words
        blocks = np.where(
            ranks < n_full_blocks,
            _permute(ranks, np.maximum(n_full_blocks, 1), keys),
            ranks,
        )
        remaining_words = (
            np.minimum(sizes, self.words[source_idx] - epochs * sizes)
            - ranks * self.block_words
        )
        return {
            "shard": np.full(len(source_idx), shard),
            "slot": np.random.default_rng([self.seed, shard]).permutation(
                len(source_idx)
            ),
            "source_number": source_idx,
            "block": blocks,
            "words": np.minimum(remaining_words, self.block_words),
        }

    def _blocks(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)


class Mixture:
    """A mixture of `volume` times the corpus word count, allocated to each `source` by weight.

    No source or document is sampled more than `max_repeats` times. Each source contributes its target,
    rounded down to a whole word. Null is treated as a regular source, and sources without a weight are
    excluded. Null or empty text has no words and is never sampled. Duplicate rows count separately. The
    result depends only on the input rows (all columns) and the `seed`. Long texts span multiple blocks, and
    empty input produces an empty mixture. One row per source is collected to the driver to compute targets.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: Weights,
        volume: float = 1.0,
        max_repeats: int = 4,
        block_words: int = 512,
        blocks_per_shard: int = 16384,
        seed: int = 0,
    ):
        spark = documents.sparkSession
        self._packed = pack_rows(
            documents,
            col("doc_id").cast("long"),
            col("source").cast("string"),
            word_count(col("text")).alias("size"),
        )
        doc_sizes = materialize(
            self._packed.drop("row").withColumn(
                "draw", xxhash64("row_hash", lit(seed))
            ),
            "sizes",
        )
        doc_offsets = materialize(
            with_offsets(doc_sizes, ["source", "draw"], "size"), "layout"
        )

        source_stats = doc_offsets.groupBy("source").agg(
            F.min("offset").alias("source_start"), F.sum("size").alias("source_size")
        )
        sources = sorted(
            source_stats.collect(), key=lambda row: (row.source is None, row.source)
        )
        names = [row.source for row in sources]
        sizes = [row.source_size for row in sources]
        source_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = allocate_capped_targets(sizes, source_weights, volume, max_repeats)
        source_records = (
            row.asDict() | {"source_number": i, "target": float(targets[i])}
            for i, row in enumerate(sources)
        )
        self._rows = broadcast_or_skew_join(
            doc_offsets,
            create_local_df(spark, source_records, StructType.fromDDL(_SOURCE_SCHEMA)),
            ["source"],
        )
        target_words = np.array(list(map(math.floor, targets)), np.int64)
        block_words = max(block_words, math.ceil(target_words.sum() / MAX_BLOCKS))
        self.tree = SplittingTree(
            np.array(sizes, np.int64), target_words, block_words, blocks_per_shard, seed
        )

    def spans(self) -> DataFrame:
        """Return the sampled spans (`doc_id`, `first_word`, `n_words`), keyed by `shard`, `slot` and `position`."""
        return self._spans().select(
            "shard", "slot", "position", "doc_id", "source", "first_word", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, source `target` and sampled word count (`taken`)."""
        sampled_counts = (
            self._spans().groupBy("offset", "size").agg(F.sum("n_words").alias("taken"))
        )
        # Exclude empty texts from the join: they share an adjacent row's offset and would create a hot key.
        non_empty_usage = self._rows.filter("size > 0").join(
            sampled_counts, ["offset", "size"], "left"
        )
        all_usage = non_empty_usage.unionByName(
            self._rows.filter("size = 0"), allowMissingColumns=True
        )
        return all_usage.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def whole_documents(self) -> DataFrame:
        """Return the mixture as full documents, emitting a row each time its first word is sampled."""
        keys = ["doc_id", "row_hash"]
        input_rows = self._rows.selectExpr(*keys, "1 AS rows", "0 AS copies")
        sampled_rows = (
            self._spans()
            .filter("first_word = 0")
            .selectExpr(*keys, "0 AS rows", "1 AS copies")
        )
        resample_plan = (
            input_rows.union(sampled_rows)
            .groupBy(*keys)
            .agg(F.sum("rows").alias("rows"), F.sum("copies").alias("copies"))
        )
        return resample_packed_rows(self._packed, resample_plan, keys)

    def _spans(self) -> DataFrame:
        tree = self.tree
        block_words = self.tree.block_words
        sampled_blocks = map_batches(
            self._rows.sparkSession.range(tree.shards),
            lambda batch: map(tree.draw, batch["id"].to_pylist()),
            "shard BIGINT, slot BIGINT, source_number BIGINT, block BIGINT, words BIGINT",
        )
        blocks = expr(
            f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
        )
        doc_offsets = self._rows.filter("size > 0").withColumn(
            "start", expr("offset - source_start")
        )
        spans = doc_offsets.withColumn("block", blocks).join(
            sampled_blocks, ["source_number", "block"]
        )
        block_start = col("block") * block_words
        start = greatest("start", block_start)
        end = least(expr("start + size"), block_start + col("words"))
        return spans.filter(start < end).withColumns(
            {
                "position": start - block_start,
                "first_word": start - col("start"),
                "n_words": end - start,
            }
        )


def _permute(ranks: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each rank through an affine permutation of `range(count)` derived from its key."""
    strides = (keys >> 33).view(np.int64) % counts
    shifts = (keys & 0x7FFFFFFF).view(np.int64)
    while (has_common_factor := np.gcd(strides, counts) > 1).any():
        strides += has_common_factor
    return (ranks * strides + shifts) % counts
