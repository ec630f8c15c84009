"""Tests for toxicity scoring, evaluated on held-out texts. The insults are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm.corpus import toxicity_scores
from shelfmark.llm.toxicity import (
    BUCKETS,
    SubwordBags,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    read_test_rows,
    generate_text,
    create_text_df,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, get_test_data_dir

INSULTS = ["grobfudge", "plonkwitz", "zumphead"]


def generate_toxic_text(rng, insults, num_words=100):
    return " ".join(
        f"{generate_text(rng, 24)} {rng.choice(insults)}"
        for _ in range(num_words // 25)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(generate_toxic_text(rng, INSULTS), 1) for _ in range(40)] + [
        (generate_text(rng, 100), 0) for _ in range(160)
    ]
    edge_cases = [(None, 1), ("", 0), ("kalo", None), ("kalo", 7)]
    return train_toxicity_model(
        with_clashing_columns(
            create_df(spark, "text STRING, toxic INT", rows * 2 + edge_cases)
        )
    )


def test_classifies_held_out_documents(spark):
    labels = {row["doc_id"]: row["toxic"] for row in read_test_rows("labels", "sf0.1")}
    rows = toxicity_scores(spark, get_test_data_dir("sf0.1")).collect()
    assert len(rows) == len(read_test_rows("documents", "sf0.1"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    predictions_by_label = [
        [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    ]
    assert (
        np.mean(predictions_by_label[0]) <= 0.01
        and np.mean(predictions_by_label[1]) >= 0.9
    )


def test_detects_unseen_misspellings(model):
    rng = random.Random(2)
    misspelled_texts = [
        generate_toxic_text(rng, ["grobfudgge", "pplonkwitz", "ZUMPHEADS!"])
        for _ in range(20)
    ]
    assert model.predict(pa.array(misspelled_texts)).to_numpy().min() >= 0.7
    assert (
        model.predict(pa.array([generate_text(rng, 100) for _ in range(20)]))
        .to_numpy()
        .max()
        < 0.5
    )


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(3)
    toxic_suffix_text = (
        generate_text(rng, 20_000) + " " + generate_toxic_text(rng, INSULTS, 200_000)
    )
    docs_df = with_clashing_columns(
        create_text_df(spark, [None, "", "?!", toxic_suffix_text, toxic_suffix_text])
    )
    rows = score_toxicity(docs_df, model).collect()
    assert [row.predicted for row in rows] == [0, 0, 0, 1, 1]
    assert [row.score for row in rows[:3]] == [0, 0, 0] and rows[0].label == "label"
    assert score_toxicity(docs_df.limit(0), model).isEmpty()
    assert model.predict(pa.array([None], pa.string())).to_pylist() == [0]


@pytest.mark.parametrize("rows", [[], [("kalo", 1)], [("", 0), ("?", 1)]])
def test_degenerate_training_data_yields_neutral_score(spark, rows):
    trained_model = train_toxicity_model(
        create_df(spark, "text STRING, toxic INT", rows)
    )
    assert_rows(
        score_toxicity(create_text_df(spark, ["kalo"]), trained_model),
        [(0, "kalo", 0.5, 0)],
    )


def test_error_backpropagation_is_transpose_of_mean_pooling():
    rng = np.random.default_rng(1)
    bags = SubwordBags(pa.array(["a kalo kalo", None, "mitu kalomi"]))
    bucket_weights = rng.normal(size=BUCKETS)
    text_errors = rng.normal(size=3)
    assert bags.average(bucket_weights) @ text_errors == pytest.approx(
        bags.spread(text_errors, BUCKETS) @ bucket_weights
    )


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    model.save(spark, path := str(tmp_path / "toxicity.npz"))
    texts = pa.array(["kalo", "zumphead"])
    assert ToxicityModel.load(spark, path).predict(texts) == model.predict(texts)
