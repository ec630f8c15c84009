"""Tests for the utilities shared by several corpus operators."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from shelfmark.llm import tasks
from shelfmark.llm.bloom import BlockedBloomFilter
from shelfmark.llm.ordering import range_partition_and_sort, with_offsets
from shelfmark.llm.training import SampleSize, sample_balanced_by_label
from shelfmark.llm.words import Words
from tests.support import create_df


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(-10_000, 10_000, numPartitions=20))
    assert bloom.might_contain(np.arange(-10_000, 10_000)).all()
    assert bloom.might_contain(np.arange(10_000, 110_000)).mean() < 0.002


def test_bloom_filter_respects_max_bytes(spark):
    bloom = BlockedBloomFilter.of(spark.range(5000), max_bytes=128)
    assert bloom.words.nbytes == 128 and bloom.might_contain(np.arange(5000)).all()
    assert not BlockedBloomFilter.of(spark.range(0)).might_contain(np.arange(100)).any()


def test_slices_cover_batch_without_splitting_texts():
    texts = [None, "", "x" * 3 * tasks.SLICE_BYTES, *["short"] * 10_000]
    parts = list(tasks.slice_batch(pa.record_batch({"text": texts})))
    assert [text for part in parts for text in part["text"].to_pylist()] == texts
    assert max(map(len, parts)) <= tasks.SLICE_ROWS


def test_normalized_words_ignore_case_and_punctuation():
    words = Words.normalized(pa.array(["«Über»—all, 3!", None, " ", "工房x"]))
    assert words.vocabulary.take(words.codes).to_pylist() == [
        "über",
        "all",
        "3",
        "工",
        "房",
        "x",
    ]
    assert words.counts.tolist() == [3, 0, 0, 3]


def test_ngrams_do_not_cross_text_boundaries():
    ngrams, counts = Words.between_spaces(
        pa.array(["a b c a b c", "", "a b", "c", "a b"])
    ).ngrams(3)
    assert counts.tolist() == [4, 0, 1, 1, 1]
    assert [ngrams.tolist().index(ngram) for ngram in ngrams] == [0, 1, 2, 0, 4, 5, 4]


def test_offsets_are_running_totals_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    weights = random.Random(1).choices(range(5), k=500)
    df = create_df(spark, "place INT, weight BIGINT", enumerate(weights)).repartition(5)
    offsets = [
        row.offset for row in sorted(with_offsets(df, ["place"], "weight").collect())
    ]
    assert offsets == list(accumulate(weights, initial=0))[:-1]
    assert all(row.offset == row.place for row in with_offsets(df, ["place"]).collect())


def test_range_partitioning_spreads_skewed_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = spark.range(8000, numPartitions=8).selectExpr("id DIV 8000 AS key")
    sizes_df = (
        range_partition_and_sort(skewed_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(row["count"] for row in sizes_df.collect()) <= 2000


def test_sample_is_bounded_balanced_and_deduplicated(spark):
    rows = (
        [(f"common {n}", "a") for n in range(900)]
        + [("copy", "a")] * 900
        + [(None, "a"), ("x", None)]
    )
    df = create_df(
        spark,
        "text STRING, label STRING",
        rows + [(f"rare {n}", "b") for n in range(7)],
    )
    sample = sample_balanced_by_label(df, SampleSize(rows=100))
    assert Counter(sample["label"].to_pylist()) == {"a": 50, "b": 7}
    assert "b" in sample["label"][:20].to_pylist()
    assert len(set(sample["text"].to_pylist())) == 57
    assert sample_balanced_by_label(df.repartition(3), SampleSize(rows=100)) == sample
    assert (
        0
        < len(
            "".join(
                sample_balanced_by_label(df, SampleSize(100, bytes=60))[
                    "text"
                ].to_pylist()
            )
        )
        <= 60
    )
