"""Tests for source mixing: hand-computed targets, exact quotas and the distribution of tree splits."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from shelfmark.llm.corpus import mixture_usage, build_training_mixture
from shelfmark.llm.mixing import Mixture, SplittingTree, allocate_capped_targets
from tests.llm.corpora import read_test_rows, with_clashing_columns
from tests.support import assert_rows, create_df, get_test_data_dir

SOURCE_DOCS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def make_source_docs():
    rng = random.Random(1)
    return [(n, "w " * rng.randrange(40), rng.choice("aaabc")) for n in range(900)]


def test_redistributes_excess_from_capped_sources():
    assert allocate_capped_targets([100, 10, 40], [1, 1, 1], 1.5, 2) == [125, 20, 80]
    assert allocate_capped_targets([100, 100, 0], [3, 1, 2], 1, 2) == [150, 50, 0]
    assert allocate_capped_targets([10, 1000], [1, 0], 1, 2) == [20, 0]


def test_tree_assigns_each_block_once_per_epoch():
    tree = SplittingTree(
        np.array([1005, 0, 300, 7]), np.array([2010, 0, 123, 10]), 10, 16, seed=1
    )
    word_counts = Counter()
    for shard in range(tree.shards):
        blocks = tree.draw(shard)
        assert sorted(blocks["slot"]) == list(range(len(blocks["slot"]))) and len(
            blocks["slot"]
        ) in (15, 16)
        for source, block, count in zip(
            blocks["source_number"], blocks["block"], blocks["words"]
        ):
            word_counts[source, block] += count
    assert [word_counts[0, block] for block in range(101)] == [20] * 100 + [10]
    assert (
        sorted(count for (source, _), count in word_counts.items() if source == 2)
        == [3] + [10] * 12
    )
    assert word_counts[3, 0] == 10


def test_shard_source_counts_match_full_shuffle_distribution():
    sizes = np.array([300, 700])
    counts = [
        SplittingTree(sizes, sizes, 1, 100, seed).share(6)[1][0] for seed in range(1500)
    ]
    assert np.mean(counts) == pytest.approx(30, rel=0.02)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.12)


def test_mixture_usage_meets_source_targets(spark):
    rows = mixture_usage(spark, get_test_data_dir("sf0.01")).collect()
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_test_rows("documents")
    }
    assert {row.doc_id: row.size for row in rows} == sizes
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert sum(row.taken for row in rows if row.source == source) == math.floor(
            target
        )


def test_spans_fill_blocks_and_are_deterministic(spark):
    rows = make_source_docs()
    options = {"weights": {"a": 1, "b": 2}, "block_words": 50, "blocks_per_shard": 40}
    spans = (
        Mixture(create_df(spark, SOURCE_DOCS_SCHEMA, rows), **options).spans().collect()
    )
    assert_rows(
        Mixture(
            create_df(spark, SOURCE_DOCS_SCHEMA, rows[::-1]).repartition(3), **options
        ).spans(),
        spans,
    )
    assert set(
        Mixture(create_df(spark, SOURCE_DOCS_SCHEMA, rows), seed=1, **options)
        .spans()
        .collect()
    ) != set(spans)
    block_sizes = Counter()
    for span in sorted(spans):
        assert (
            span.position == block_sizes[span.shard, span.slot] and span.source != "c"
        )
        assert span.first_word + span.n_words <= len(rows[span.doc_id][1].split())
        block_sizes[span.shard, span.slot] += span.n_words
    # Each epoch of a source ends with a partial block, and "b" is sampled for four epochs.
    assert sum(size != 50 for size in block_sizes.values()) == 1 + 4


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "w " * 300_000, "B"),
        (2, None, "a"),
        (None, "", "é"),
        *[(3, "x\ty\xa0z", None)] * 2,
    ]
    mixture = build_training_mixture(
        with_clashing_columns(create_df(spark, SOURCE_DOCS_SCHEMA, rows))
    )
    expected = [
        (1, 300_000, 300_000, 449_998.0, 449_998),
        (2, 0, 0, 0.0, 0),
        (None, 0, 0, 0.0, 0),
    ]
    assert_rows(mixture.usage().drop("source"), expected + [(3, 2, 4, 8.0, 4)] * 2)
    doc_counts = Counter(
        row.doc_id
        for row in mixture.whole_documents().filter("size = 'size'").collect()
    )
    assert (
        doc_counts.keys() == {1, 3} and doc_counts[1] in (1, 2) and doc_counts[3] == 4
    )


def test_whole_documents_approximate_source_weights(spark):
    docs_df = create_df(spark, SOURCE_DOCS_SCHEMA, make_source_docs())
    mixed_df = Mixture(docs_df, {"a": 1, "b": 1, "c": 2}).whole_documents()
    assert mixed_df.columns == docs_df.columns and set(mixed_df.collect()) <= set(
        docs_df.collect()
    )
    word_counts = Counter()
    for row in mixed_df.collect():
        word_counts[row.source] += len(row.text.split())
    assert [
        word_counts[source] / word_counts.total() for source in "abc"
    ] == pytest.approx([0.25, 0.25, 0.5], abs=0.01)


@pytest.mark.parametrize("rows", [[], [(1, "", "a")]])
def test_handles_empty_input(spark, rows):
    mixture = build_training_mixture(create_df(spark, SOURCE_DOCS_SCHEMA, rows))
    assert [row.taken for row in mixture.usage().collect()] == [0] * len(rows)
    assert mixture.whole_documents().isEmpty()
