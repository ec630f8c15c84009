"""Tests for the Jaccard join against a brute-force pairwise comparison. The texts and edits are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from shelfmark import settings
from shelfmark.llm import jaccard, tiles
from shelfmark.llm.corpus import near_duplicate_components
from shelfmark.llm.jaccard import JaccardJoin, deduplicate
from tests.llm.corpora import (
    run_reference_sql,
    replace_random_words,
    generate_text,
    create_text_df,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, get_test_data_dir


def shingles(text, length):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[n : n + length])
        for n in range(max(len(words) - length + 1, 1))
        if words
    }


def brute_force_similar_pairs(shingle_sets, threshold):
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and Fraction(len(left & right), len(left | right)) >= Fraction(
            str(threshold)
        ):
            yield left_id, right_id, len(left & right) / len(left | right)


def brute_force_components(shingle_sets, threshold):
    labels = list(range(len(shingle_sets)))
    for left_id, right_id, _ in brute_force_similar_pairs(shingle_sets, threshold):
        low, high = sorted((labels[left_id], labels[right_id]))
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def make_overlapping_texts():
    """Generate a near-duplicate cluster, a chain of edits, prefixes of one text and texts sharing a passage."""
    rng = random.Random(1)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 90)]
    for _ in range(25):
        edit_chain.append(
            replace_random_words(rng, edit_chain[-1], rng.choice([1, 1, 1, 3]))
        )
    texts = [
        replace_random_words(rng, base_text, rng.randrange(5)) for _ in range(90)
    ] + edit_chain
    texts += [" ".join(base_text.split()[:length]) for length in range(1, 80, 2)]
    texts += [
        f"{passage} {generate_text(rng, rng.randrange(1, 25))}" for _ in range(50)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 30))) for _ in range(50)]
    texts += [None, "", " \n", "É b", "é b", "É\tB", "a\N{NO-BREAK SPACE}b"]
    return rng.sample(texts, len(texts))


def test_near_duplicate_components_match_reference_sql(spark):
    data_dir = get_test_data_dir("sf0.01")
    assert_rows(
        near_duplicate_components(spark, data_dir),
        run_reference_sql("near_duplicate_components", data_dir),
    )


@pytest.mark.parametrize("words, threshold", [(4, 0.85), (2, 0.4), (5, 1)])
def test_join_matches_brute_force(spark, words, threshold):
    texts = make_overlapping_texts()
    shingle_sets = [shingles(text, words) for text in texts]
    join = JaccardJoin(create_text_df(spark, texts), words, threshold)
    duplicates = {
        n: shingle_sets.index(s)
        for n, s in enumerate(shingle_sets)
        if s and shingle_sets.index(s) < n
    }
    assert_rows(join.components(), brute_force_components(shingle_sets, threshold))
    assert_rows(join.copies(), duplicates.items())
    assert_rows(
        join.links(),
        [
            edge
            for edge in brute_force_similar_pairs(shingle_sets, threshold)
            if not duplicates.keys() & edge[:2]
        ],
    )


def test_handles_hot_shingles_small_tiles_and_coarse_frequency_order(
    spark, tiny_thresholds, configure, monkeypatch
):
    configure({settings.BROADCAST_BYTES.key: 0, settings.HOT_KEY_ROWS.key: 30})
    monkeypatch.setattr(tiles, "BLOCK_NODES", 6)
    texts = make_overlapping_texts()
    components_df = JaccardJoin(
        create_text_df(spark, texts), fragments=3, cell_bits=6
    ).components()
    assert_rows(
        components_df,
        brute_force_components([shingles(text, 5) for text in texts], 0.8),
    )


def test_clusters_with_dissimilar_representative_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    pair_counts = []
    original_verify = JaccardJoin._verify
    prefix = generate_text(rng, 1400)
    suffix = generate_text(rng, 600)
    texts = [
        " ".join(prefix.split()[:900]),
        *(
            replace_random_words(rng, text, 1)
            for text in [prefix, f"{prefix} {suffix}"] * 150
        ),
    ]

    def verify_spy(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return original_verify(join, pairs_df)

    monkeypatch.setattr(jaccard, "CROWD_NODES", 20)
    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    components_df = JaccardJoin(create_text_df(spark, texts), cell_bits=6).components()
    assert_rows(
        components_df.groupBy("component_id").count(), [(0, 1), (1, 150), (2, 150)]
    )
    # An exhaustive comparison within the two clusters would verify 22,350 pairs.
    assert sum(pair_counts) < 5 * len(texts)


def test_threshold_is_inclusive_for_very_long_texts(spark):
    words = [f"w{n}" for n in range(200_003)]
    texts = [" ".join(words), " ".join(words[:170_003]), " ".join(words[30_001:])]
    components_df = JaccardJoin(
        create_text_df(spark, texts), words=4, threshold=0.85
    ).components()
    assert_rows(components_df, [(0, 200_000, 0), (1, 170_000, 0), (2, 169_999, 2)])


def test_deduplicate_keeps_one_row_per_group(spark):
    expected = [
        (-1, "a b"),
        (2, "same"),
        (5, None),
        (6, None),
        (7, ""),
        (None, "a b"),
        (None, "a b"),
    ]
    duplicates = [
        (1, "A B"),
        (2, "same"),
        (3, "a b"),
        (3, "bridge"),
        (4, "bridge"),
        (5, None),
    ]
    docs_df = with_clashing_columns(
        create_df(spark, "doc_id BIGINT, text STRING", expected + duplicates)
    )
    result_df = deduplicate(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows(result_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert JaccardJoin(create_text_df(spark, [])).components().isEmpty()
