"""Tests for language identification, evaluated on held-out texts. The languages are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm.corpus import document_languages
from shelfmark.llm.language import (
    FtrlOptimizer,
    LanguageModel,
    fit_temperature,
    identify_language,
    train_language_model,
)
from shelfmark.llm.training import softmax
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    read_test_rows,
    generate_text,
    create_text_df,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, get_test_data_dir


def make_labelled_rows(seed=1):
    rng = random.Random(seed)
    return [
        (n, generate_text(rng, rng.randint(5, 60), lang), lang, None)
        for n, lang in enumerate(list(SYLLABLES) * 30)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "aa", None),
        (1, "kalo", None, None),
        (2, "", "bb", None),
    ]
    return train_language_model(
        with_clashing_columns(
            create_df(spark, DOCUMENTS_SCHEMA, make_labelled_rows() * 2 + edge_cases)
        )
    )


def test_predicts_language_of_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_test_rows("documents")}
    rows = document_languages(spark, get_test_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    clean_rows, results = make_labelled_rows(), []
    corrupted_rows = {
        n: (n, "zzz", "zz", "other")
        for n, *_ in clean_rows
        if zlib.crc32(str(n).encode()) % 3 == 1
    }
    for name, rows in {
        "honest": clean_rows,
        "spoilt": [corrupted_rows.get(row[0], row) for row in clean_rows],
    }.items():
        create_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(
            document_languages(spark, f"{tmp_path}/{name}").filter("NOT held_out")
        )
    assert_rows(*results)


def test_handles_edge_case_texts(spark, model):
    rng = random.Random(2)
    mostly_bb_text = (
        generate_text(rng, 2000, "aa") + " " + generate_text(rng, 200_000, "bb")
    )
    cases = {
        None: "und",
        "": "und",
        "12 + 3 😀": "und",
        "КОРАЛЬ": "cc",
        "Kalomi!": "aa",
        mostly_bb_text: "bb",
    }
    rows = identify_language(
        with_clashing_columns(create_text_df(spark, [*cases] * 2)), model
    ).collect()
    assert [row.lang_pred for row in rows] == [*cases.values()] * 2
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in rows
    )
    assert rows[0].label == "label"


def test_batch_predictions_match_single_row_predictions(model):
    texts = ["ka", "", "sch ka  ", None, "да"]
    expected = [
        model.predict(pa.array([text], pa.string()))[0].as_py() for text in texts
    ]
    assert model.predict(pa.array(texts)).to_pylist() == expected


def test_ties_resolve_to_first_language(model):
    zero_weight_model = LanguageModel(
        model.languages, model.idf, np.zeros_like(model.weights), 1.0
    )
    assert zero_weight_model.predict(pa.array(["x"])).to_pylist() == [
        {"lang_pred": "aa", "score": 1 / 3}
    ]


def test_trains_with_no_labels_or_single_language(spark):
    docs_df = create_text_df(spark, ["kalo"])
    for rows, expected in (([], ("und", 0.0)), ([(1, "x", "aa", None)], ("aa", 1.0))):
        trained_model = train_language_model(create_df(spark, DOCUMENTS_SCHEMA, rows))
        assert_rows(
            identify_language(docs_df, trained_model).select("lang_pred", "score"),
            [expected],
        )
        assert identify_language(docs_df.limit(0), trained_model).isEmpty()


def test_l1_regularization_zeroes_uninformative_features():
    values = np.array([1, 0.01], np.float32)
    weights = FtrlOptimizer().fit(
        [(np.array([n % 2, 2 + n]), values, n % 2) for n in range(50)], 2
    )
    assert weights[0, 0] > 0 > weights[1, 0] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(size=(20_000, 3))
    labels = rng.multinomial(1, softmax(logits)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)


def test_save_and_load_preserve_predictions(spark, model, tmp_path):
    model.save(spark, path := str(tmp_path / "languages.npz"))
    texts = pa.array(["kalo", "schung"])
    assert LanguageModel.load(spark, path).predict(texts) == model.predict(texts)
