"""An exact Jaccard self-join on word n-grams by vertical partitioning (based on Rong et al., 2017).

The global ordering of the n-grams (shingles) is partitioned into fragments. The overlap of two sets is
computed per fragment, and the partial counts are summed per pair. Candidate pairs are pruned by filters
that produce no false negatives:

1. Identical sets are deduplicated into one node.
2. Matching sets share several shingles in their prefixes (their rarest shingles). Nodes are bucketed by
   prefix shingle, and nodes with too few shared shingles are dropped.
3. Within a bucket, size and parity bitmap filters prune nearly all other pairs, in tiles of bounded size.
"""

import math
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    least,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from shelfmark.llm import tiles
from shelfmark.llm.bloom import BlockedBloomFilter
from shelfmark.llm.rows import resample_packed_rows, pack_rows
from shelfmark.llm.shingles import ShingleOrder
from shelfmark.llm.tasks import map_batches, slice_batch
from shelfmark.operators.graph import connected_components
from shelfmark.operators.skew import broadcast_or_skew_join, skew_join
from shelfmark.session import materialize, materialize_with_cleanup

# Prefixes are extended by one shingle per this many, which raises the required prefix overlap accordingly.
EXTRA_PREFIX_LENGTH = 25

# Buckets with more nodes than this outside their largest component get extra leader rounds before tiling.
CROWD_NODES = 1024


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingle set holds the distinct n-grams of
    `words` words, or the whole sequence if it is shorter. Null or blank text has an empty set and never
    matches, nor does a row with a null `doc_id`. Rows with the same ID are treated as one document with
    the union of their matches. Shingles are compared by 63-bit hash. Text is never truncated, other
    columns are ignored, and empty input produces empty results.

    `fragments` and `cell_bits` (the frequency table size) only affect performance. Increase `cell_bits`
    by a few bits for a corpus of many terabytes.
    """

    def __init__(
        self,
        documents: DataFrame,
        words: int = 5,
        threshold: float = 0.8,
        fragments: int = 8,
        cell_bits: int = 21,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        order = ShingleOrder.of(texts, words, fragments, cell_bits)
        self._profiles = materialize(
            _profiles(texts, order, self._threshold), "profiles"
        )
        self._linkable = self._profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        postings = materialize(
            _build_shared_postings(self._linkable, order.hot_from), "postings"
        )
        self._buckets = materialize(_build_distinct_buckets(postings), "buckets")
        nodes = self._linkable.select("node", "doc_id", "digest").join(
            self._buckets, "node", "left_semi"
        )
        self._sets = materialize(
            _load_shingle_sets(texts, materialize(nodes, "nodes"), order), "sets"
        )

    def copies(self) -> DataFrame:
        """Map each duplicate `doc_id` to its `representative`, the smallest ID with the same shingle set."""
        id_ranges = self._linkable.groupBy("digest").agg(
            F.min("doc_id").alias("representative"), F.max("doc_id").alias("last")
        )
        duplicates = broadcast_or_skew_join(
            self._linkable,
            id_ranges.filter("representative < last"),
            ["digest"],
            "inner",
        )
        return (
            duplicates.filter("doc_id <> representative")
            .select("doc_id", "representative")
            .distinct()
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives as `doc_id`, the larger `other_id` and `similarity`."""
        return self._cross_links(
            self._members(self._sets.withColumn("component", col("node")))
        )

    def components(self) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest ID).

        Each node is first compared with one of its bucket leaders, which merges large near-duplicate
        clusters at linear cost. Oversized buckets get new leaders for as long as that keeps shrinking them.
        After that, only cross-component pairs are compared.
        """
        roots = self.copies()
        leader_assignments = self._buckets
        previous_count = math.inf
        while True:
            roots = _merge_components(
                roots, self._verify(_pair_with_leaders(leader_assignments))
            )
            members = self._members(_with_component(self._sets, roots, "component"))
            oversized_buckets = members.filter(
                f"NOT united AND open_nodes > {CROWD_NODES}"
            )
            if not 0 < (count := oversized_buckets.count()) < 0.9 * previous_count:
                break
            leaders = oversized_buckets.groupBy("bucket").agg(
                expr(f"min_by(node, xxhash64(node, {count})) AS leader")
            )
            leader_assignments = broadcast_or_skew_join(
                oversized_buckets, leaders, ["bucket"]
            )
            previous_count = count
        roots = _merge_components(roots, self._cross_links(members))
        return _with_component(
            self._profiles.select("doc_id", "n_shingles"), roots, "component_id"
        )

    def _members(self, shingle_sets: DataFrame) -> DataFrame:
        node_attrs = shingle_sets.select("node", "size", "parity", "component")
        return tiles.with_bucket_stats(
            materialize(
                self._buckets.drop("leader").join(node_attrs, "node"), "members"
            )
        )

    def _cross_links(self, members: DataFrame) -> DataFrame:
        """Return matching pairs that share a bucket but differ in `component`."""
        return self._verify(tiles.find_candidate_pairs(members, self._threshold))

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep the pairs that meet the threshold."""
        pairs = materialize(pairs, "pairs")
        left_sets = broadcast_or_skew_join(self._sets, pairs, ["node"], "inner")
        right_sets = broadcast_or_skew_join(
            self._sets,
            pairs.selectExpr("other AS node").distinct(),
            ["node"],
            "left_semi",
        )
        left = _explode_segments(left_sets, "left", "node", "other")
        right = _explode_segments(
            right_sets.withColumnRenamed("node", "other"), "right", "other"
        )
        segment_pairs = skew_join(left, right, ["other", "fragment"], "inner")
        partial_overlap = size(array_intersect("left_segment", "right_segment"))
        overlaps = segment_pairs.groupBy("node", "other", "left", "right").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        overlap = col("overlap")
        union_size = expr("left.size + right.size - overlap")
        meets_threshold = (
            overlap * self._threshold.denominator
            >= union_size * self._threshold.numerator
        )
        return overlaps.filter(meets_threshold).select(
            least("left.doc_id", "right.doc_id").alias("doc_id"),
            greatest("left.doc_id", "right.doc_id").alias("other_id"),
            (overlap / union_size).alias("similarity"),
        )


def deduplicate(documents: DataFrame, **options) -> DataFrame:
    """Keep one full row per connected component, the one with the smallest ID, plus all rows with a null ID.

    `options` are passed to `JaccardJoin`. Only the deduplication plan stays materialized after the call.
    """

    def build_dedup_plan() -> DataFrame:
        components = (
            JaccardJoin(documents, **options).components().filter("doc_id IS NOT NULL")
        )
        keep_flag = expr("max(int(doc_id = component_id))")
        return components.groupBy("doc_id").agg(
            F.count("*").alias("rows"), keep_flag.alias("copies")
        )

    packed_rows = pack_rows(documents, col("doc_id").cast("long"))
    return resample_packed_rows(
        packed_rows, materialize_with_cleanup(build_dedup_plan, "survivors"), ["doc_id"]
    )


def _explode_segments(shingle_sets: DataFrame, side: str, *keys: str) -> DataFrame:
    """Explode each set into one row per non-empty `fragment`, naming columns after the join side."""
    exploded = shingle_sets.select(
        *keys, struct("doc_id", "size"), posexplode("segments")
    )
    return exploded.toDF(*keys, side, "fragment", f"{side}_segment").filter(
        f"size({side}_segment) > 0"
    )


def _merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    return connected_components(
        roots.union(edges.drop("similarity")).toDF("node", "other")
    )


def _with_component(rows: DataFrame, roots: DataFrame, name: str) -> DataFrame:
    joined = broadcast_or_skew_join(rows, roots.toDF("doc_id", "root"), ["doc_id"])
    return joined.select(*rows.columns, coalesce("root", "doc_id").alias(name))


def _profiles(texts: DataFrame, order: ShingleOrder, threshold: Fraction) -> DataFrame:
    """Assign each row a `node` ID and compute its shingle set's size, `digest` and `prefix`.

    At most `size - min_overlap` of a set's shingles are missing from a matching set, so their first n
    shared shingles fall within the first `size - min_overlap + n`. A matching set has at least
    `min_overlap` shingles, so the two prefixes share at least `needed` shingles.
    """

    def compute_profiles(batch):
        for chunk in slice_batch(batch):
            shingle_sets = list(order.sets(chunk["text"]))
            sizes = np.fromiter(map(len, shingle_sets), np.int64)
            min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
            prefix_lengths = sizes - min_overlaps - (-sizes // EXTRA_PREFIX_LENGTH)
            yield {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "needed": -(-min_overlaps // EXTRA_PREFIX_LENGTH),
                "prefix": [
                    shingles[:length]
                    for shingles, length in zip(shingle_sets, prefix_lengths)
                ],
            }

    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, needed BIGINT, prefix ARRAY<BIGINT>"
    return map_batches(texts, compute_profiles, schema).withColumn(
        "node", monotonically_increasing_id()
    )


def _build_shared_postings(profiles: DataFrame, min_hot_shingle: int) -> DataFrame:
    """Build postings for shared prefix shingles, keeping only sets with at least `needed` of them.

    Hot shingles are assumed to be shared without counting, to avoid shuffling a hot key into one task.
    """
    distinct_sets = profiles.groupBy("digest").agg(
        min_by("node", struct("doc_id", "node")).alias("node"),
        first("prefix").alias("prefix"),
    )
    postings = distinct_sets.select("node", explode("prefix").alias("shingle"))
    is_hot = col("shingle") >= min_hot_shingle
    node_count = F.count("*").over(
        Window.partitionBy("shingle", when(is_hot, col("node")))
    )
    shared_postings = postings.withColumn("holders", node_count).filter(
        is_hot | (col("holders") > 1)
    )
    return (
        shared_postings.groupBy("node")
        .agg(collect_list("shingle").alias("shingles"))
        .join(profiles.selectExpr("node", "needed", "size(prefix) AS length"), "node")
        .filter("size(shingles) >= needed")
        .selectExpr(
            "node",
            "needed",
            "length - size(shingles) AS unshared",
            "explode(shingles) AS shingle",
        )
    )


def _build_distinct_buckets(postings: DataFrame) -> DataFrame:
    """Return one row per `bucket` and `node`. Shingles with the same nodes are merged and counted in `weight`.

    The `leader` is the node with the fewest unshared shingles, as it is the most likely to match the rest.
    """
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("nodes"),
        F.min("node").alias("first_node"),
        bit_xor(xxhash64("node")).alias("signature"),
        min_by("node", struct("unshared", "node")).alias("leader"),
    )
    buckets = (
        shingle_stats.filter("nodes > 1")
        .groupBy("nodes", "first_node", "signature")
        .agg(
            F.min("shingle").alias("shingle"),
            F.min("leader").alias("leader"),
            F.count("*").alias("weight"),
        )
    )
    members = broadcast_or_skew_join(
        postings, buckets.select("shingle", "leader", "weight"), ["shingle"], "inner"
    )
    return members.selectExpr("shingle AS bucket", "node", "needed", "leader", "weight")


def _load_shingle_sets(
    texts: DataFrame, nodes: DataFrame, order: ShingleOrder
) -> DataFrame:
    """Compute `segments` and `parity` for the given nodes, prefiltering texts map-side with a Bloom filter."""
    bloom_filter = BlockedBloomFilter.of(nodes.select("doc_id"))

    def compute_shingle_sets(batch):
        for chunk in slice_batch(
            batch.filter(bloom_filter.might_contain(batch["doc_id"].to_numpy()))
        ):
            chunk_sets = list(order.sets(chunk["text"]))
            yield {
                "digest": list(map(xxhash.xxh3_128_digest, chunk_sets)),
                "size": list(map(len, chunk_sets)),
                "parity": list(map(tiles.parity_map, chunk_sets)),
                "segments": list(map(order.segments, chunk_sets)),
            }

    schema = "digest BINARY, size BIGINT, parity BINARY, segments ARRAY<ARRAY<BIGINT>>"
    shingle_sets = map_batches(
        texts.filter("doc_id IS NOT NULL"), compute_shingle_sets, schema
    )
    return shingle_sets.dropDuplicates(["digest"]).join(nodes, "digest").drop("digest")


def _pair_with_leaders(buckets: DataFrame) -> DataFrame:
    """Pair each node with the leader that has the largest prefix overlap, if it is at least `needed`."""
    prefix_overlaps = buckets.groupBy("node", "needed", "leader").agg(
        F.sum("weight").alias("votes")
    )
    candidates = prefix_overlaps.filter("node <> leader AND votes >= needed")
    return candidates.groupBy("node").agg(
        max_by("leader", struct("votes", "leader")).alias("other")
    )
