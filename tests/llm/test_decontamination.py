"""Tests for decontamination, using synthetic documents that contain exact and edited benchmark items."""

import random

import numpy as np
import pytest

from shelfmark import settings
from shelfmark.llm import decontamination
from shelfmark.llm.corpus import contaminated_documents
from shelfmark.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    smith_waterman,
)
from tests.llm.corpora import (
    read_test_rows,
    generate_text,
    create_text_df,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, get_test_data_dir

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_alignment(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        substitution_score = (
            decontamination.MATCH if item[i] == passage[j] else decontamination.MISMATCH
        )
        gap_score = max(scores[i, j + 1], scores[i + 1, j]) + decontamination.GAP
        scores[i + 1, j + 1] = max(0, scores[i, j] + substitution_score, gap_score)
    return scores.max(), scores.max(axis=0).argmax()


def test_smith_waterman_matches_reference_implementation():
    rng = np.random.default_rng(1)
    for _ in range(200):
        item = rng.integers(5, size=rng.integers(12))
        passage = rng.integers(5, size=rng.integers(30))
        assert smith_waterman(item, passage) == reference_alignment(item, passage)


def test_alignment_score_never_exceeds_pruning_bound():
    rng = np.random.default_rng(2)
    for _ in range(500):
        item = rng.integers(9, size=rng.integers(12))
        passage = rng.integers(12, size=rng.integers(30))
        assert (
            decontamination._alignment_upper_bound(item, passage)
            >= smith_waterman(item, passage)[0]
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_flags_edited_copies_but_not_chance_overlaps(spark, configure, broadcast_bytes):
    configure({settings.BROADCAST_BYTES.key: broadcast_bytes})
    rng = random.Random(1)
    words = [f"w{n}" for n in range(40)]
    passage_scores = {
        " ".join(words): 1.0,
        ", ".join(words).upper(): 1.0,
        " ".join("other" if n % 5 == 2 else word for n, word in enumerate(words)): (
            2 * 32 - 8
        )
        / 80,
        " ".join(word for n, word in enumerate(words) if n % 8 != 4): (2 * 35 - 5) / 80,
        " ".join(
            f"{word} really" if n % 8 == 4 else word for n, word in enumerate(words)
        ): (80 - 5)
        / 80,
        " ".join(words[:22]): 22 / 40,
        " ".join(words[:7]): 0.0,
        " ".join(rng.sample(words, 40)): 0.0,
    }
    docs_df = create_text_df(
        spark,
        [
            f"{generate_text(rng, 300)} {text}. {generate_text(rng, 50)}"
            for text in passage_scores
        ],
    )
    benchmark_df = create_df(
        spark, ITEMS_SCHEMA, [(7, " ".join(words)), (8, generate_text(rng, 30))]
    )
    expected = [
        (n, score > 0, 7 if score else None, score)
        for n, score in enumerate(passage_scores.values())
    ]
    assert_rows(flag_contaminated(docs_df, benchmark_df), expected)


def test_locates_leak_at_end_of_very_long_text(spark):
    rng = random.Random(2)
    item = generate_text(rng, 30, "bb")
    text = f"{' '.join(item.split()[:6])} {generate_text(rng, 250_000)} {item}"
    leaks_df = find_leaks(
        create_text_df(spark, [text]), create_df(spark, ITEMS_SCHEMA, [(1, item)])
    )
    assert_rows(leaks_df.drop("text_hash"), [(0, 1, 1.0, 250_006, 250_036)])


def test_keeps_seeds_of_frequently_leaked_item(spark):
    rng = random.Random(3)
    item = generate_text(rng, 20, "bb")
    docs_df = create_text_df(
        spark, [f"{generate_text(rng, 20)} {item * (n % 3 == 0)}" for n in range(600)]
    )
    flagged_df = flag_contaminated(
        docs_df, create_df(spark, ITEMS_SCHEMA, [(2, item), (1, item), (1, item)])
    )
    assert_rows(
        flagged_df.select("doc_id", "item_id"),
        [(n, None if n % 3 else 1) for n in range(600)],
    )


@pytest.mark.parametrize("copies", [20, 200])
def test_flags_excerpt_regardless_of_document_frequency(spark, copies):
    rng = random.Random(4)
    first_item, second_item = ([f"{letter}{n}" for n in range(100)] for letter in "vw")
    excerpts = first_item[30:55], [
        "other" if n % 5 == 2 else word for n, word in enumerate(second_item[30:65])
    ]
    texts = [
        f"{generate_text(rng, 20)} {' '.join(words)} {generate_text(rng, 20)}"
        for words in excerpts * copies
    ]
    benchmark_df = create_df(
        spark, ITEMS_SCHEMA, [(0, " ".join(first_item)), (1, " ".join(second_item))]
    )
    scores = 2 * 25 / 200, (2 * 28 - 7) / 200
    expected = [(n, True, n % 2, scores[n % 2]) for n in range(len(texts))]
    assert_rows(flag_contaminated(create_text_df(spark, texts), benchmark_df), expected)


def test_finds_duplicate_items_and_shared_passage_in_many_documents(spark):
    rng = random.Random(5)
    duplicate_item, passage = (
        " ".join(f"{letter}{n}" for n in range(30)) for letter in "vw"
    )
    items = [
        (n, duplicate_item if n < 25 else f"{passage} {generate_text(rng, 10, 'bb')}")
        for n in range(50)
    ]
    excerpts = (
        [duplicate_item] * 25 + [passage] * 25 + [" ".join(passage.split()[:6])] * 25
    )
    docs_df = create_text_df(
        spark,
        [
            f"{generate_text(rng, 20)} {text} {generate_text(rng, 20)}"
            for text in excerpts
        ],
    )
    benchmark_df = create_df(spark, ITEMS_SCHEMA, items)
    group_scores = {range(25): 1.0, range(25, 50): 30 / 40}
    expected_leaks = [
        (n, item_id, score, 20, 50)
        for ids, score in group_scores.items()
        for n in ids
        for item_id in ids
    ]
    assert_rows(find_leaks(docs_df, benchmark_df).drop("text_hash"), expected_leaks)
    expected_flags = [
        (n, True, ids[0], score) for ids, score in group_scores.items() for n in ids
    ]
    assert_rows(
        flag_contaminated(docs_df, benchmark_df).filter("contaminated"), expected_flags
    )


def test_flags_excerpt_with_single_repeated_seed(spark):
    rng = random.Random(6)
    item = f"{generate_text(rng, 40, 'bb')} {'0 ' * 25}{generate_text(rng, 35, 'bb')}"
    docs_df = create_text_df(
        spark,
        [
            f"{generate_text(rng, 20)} {'0 ' * num_zeros}{generate_text(rng, 20)}"
            for num_zeros in (25, 6)
        ],
    )
    flagged_df = flag_contaminated(docs_df, create_df(spark, ITEMS_SCHEMA, [(1, item)]))
    assert_rows(flagged_df, [(0, True, 1, 25 / 100), (1, False, None, 0.0)])


def test_rows_with_null_or_duplicate_ids_are_filtered_by_text(spark):
    item = "one two three four five six"
    repetitive_item = "la la la la la la"
    benchmark_df = create_df(
        spark,
        ITEMS_SCHEMA,
        [(None, item), (2, None), (3, ""), (4, "the end"), (5, repetitive_item)],
    )
    clean_rows = [(1, "the end"), (None, "clean"), (2, None), (3, ""), (3, "")]
    docs_df = create_df(
        spark,
        "doc_id BIGINT, text STRING",
        [(1, item), (1, item), (None, item), (4, repetitive_item), *clean_rows],
    )
    clean_df = drop_contaminated(
        with_clashing_columns(docs_df), with_clashing_columns(benchmark_df)
    )
    assert clean_df.columns == with_clashing_columns(docs_df).columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_input(spark):
    docs_df = create_text_df(spark, ["a b c d e f"])
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(1, "a b c d e f")])
    assert_rows(
        flag_contaminated(docs_df, benchmark_df.limit(0)), [(0, False, None, 0.0)]
    )
    assert flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_contaminated_documents_match_substring_search(spark):
    def normalize(text):
        return "".join(filter(str.isalnum, text.lower()))

    items = [normalize(row["text"]) for row in read_test_rows("benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_test_rows("documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert_rows(
        contaminated_documents(spark, get_test_data_dir("sf0.01")).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
