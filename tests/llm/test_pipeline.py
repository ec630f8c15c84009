"""Tests for each stage of the corpus pipeline, using a synthetic corpus with known bad records."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from shelfmark.session import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df

BENCHMARK_ITEM = generate_text(random.Random(0), 30)


@pytest.fixture
def folder(spark, tmp_path):
    create_df(
        spark, "item_id BIGINT, text STRING", [(1, BENCHMARK_ITEM)]
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    rng = random.Random(1)
    languages = list(SYLLABLES) * 30
    rows = [
        (n, generate_text(rng, 150, lang), lang, rng.choice(["a", "b", None]))
        for n, lang in enumerate(languages)
    ]
    rows += [
        (90, generate_text(rng, 60_000), None, "b"),
        (None, generate_text(rng, 50), "aa", "a"),
    ]
    clean_ids = Counter(row[0] for row in rows)
    rows += [(100, None, "aa", "a"), (101, "", "aa", "a"), (102, "1 2 3", None, None)]
    rows += [
        rows[0],
        (200, *rows[1][1:]),
        (201, replace_random_words(rng, rows[2][1], 2), "cc", "a"),
    ]
    rows += [
        (
            300,
            f"{generate_text(rng, 200)} {replace_random_words(rng, BENCHMARK_ITEM, 3)}",
            "aa",
            "a",
        )
    ]
    docs_df = input_df = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = materialize(stage(spark, docs_df, folder), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )

    assert ids_by_stage["language_id"] == clean_ids + Counter([0, 200, 201, 300])
    assert ids_by_stage["near_duplicates"] == clean_ids + Counter([300])
    assert ids_by_stage["decontamination"] == clean_ids
    assert (
        ids_by_stage["mixing"] <= clean_ids + clean_ids
        and max(ids_by_stage["mixing"].values()) == 2
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert {row.shard for row in docs_df.select("shard").collect()} == set(range(8))


def test_language_filter_drops_only_texts_without_letters_when_unlabelled(
    spark, folder
):
    rows = [(1, "kalo", None, "a"), (2, "12", None, "a"), (3, None, None, "a")]
    assert_rows(
        corpus_pipeline.keep_known_languages(
            spark, create_df(spark, DOCUMENTS_SCHEMA, rows), folder
        ),
        rows[:1],
    )


def test_handles_empty_corpus(spark, folder):
    create_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "shard",
        "slot",
    ]
