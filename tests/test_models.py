"""Tests for the ML models, evaluated on held-out data."""

import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfmark import read_table, settings
from shelfmark.plans.models import offers, products, token_weights
from shelfmark.plans.models.store import ModelStore
from tests.samples import T1, T3
from tests.support import (
    assert_matches_statement,
    assert_rows,
    create_df,
    get_test_data_dir,
    count_rows_per_task,
    write_tables,
)


def test_predicts_categories_for_new_products(spark, warehouse):
    data_dir = get_test_data_dir("sf0.01")
    predicted_df = products.category_prediction(
        spark, data_dir, location=warehouse.location
    )
    rows = predicted_df.collect()
    is_correct = [
        row.category == row.predicted_category for row in rows if row.category
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) >= 0.7
    assert all(row.predicted_category and 0 <= row.confidence <= 1 for row in rows)
    assert list(Path(warehouse.location, "category_model").rglob("*.parquet"))
    assert_matches_statement(
        predicted_df.select(predicted_df.columns[:3]),
        "products_to_categorise",
        data_dir,
    )


def test_rare_tokens_are_retained_across_thousands_of_small_categories(spark, tmp_path):
    history = [
        (
            "Acme",
            f"{category}-{n}",
            f"c{category}",
            f"kind{category} size{n}",
            "null",
            T1,
            valid_from,
            None,
            True,
            T1,
        )
        for category in range(3000)
        for n, valid_from in enumerate((T1, T1, T1, T3))
        if valid_from == T1 or category % 15 == 0
    ]
    rows = products.category_prediction(
        spark, write_tables(tmp_path, {"product_history": history})
    ).collect()
    assert [row.predicted_category for row in rows] == [
        row.category for row in rows
    ] and len(rows) == 200


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_naive_bayes_matches_numpy_and_sizes_tasks_by_label_count(
    spark, configure, broadcast_bytes
):
    configure(
        {settings.TASK_ROWS.key: 200, settings.BROADCAST_BYTES.key: broadcast_bytes}
    )
    rng = np.random.default_rng(1)
    vocab = np.array([f"t{n}" for n in range(40)])
    has_token = rng.random((600, 40)) < np.geomspace(0.9, 0.001, 40)
    labels = rng.integers(10, size=600)
    rows = [(n, vocab[row].tolist(), str(labels[n])) for n, row in enumerate(has_token)]
    examples_df = create_df(
        spark, "example BIGINT, tokens ARRAY<STRING>, label STRING", rows
    )
    model = token_weights.fit_naive_bayes(examples_df.where("example < 200"))
    predicted_df = token_weights.classify(examples_df, model)

    token_counts = np.eye(10)[labels[:200]].T @ has_token[:200]
    seen_in_training = token_counts.any(axis=0)
    label_counts = np.bincount(labels[:200])
    smoothed_counts = np.c_[label_counts, token_counts[:, seen_in_training]] + 0.1
    likelihoods = smoothed_counts[:, 1:] / smoothed_counts.sum(axis=1, keepdims=True)
    scores = label_counts * np.exp(
        has_token[:, seen_in_training] @ np.log(likelihoods).T
    )
    assert_rows(
        predicted_df,
        [(n, str(row.argmax()), row.max() / row.sum()) for n, row in enumerate(scores)],
    )
    assert max(count_rows_per_task(predicted_df)) * 10 <= 2 * 200


def test_ridge_weights_solve_normal_equations(spark):
    rng = np.random.default_rng(1)
    has_token = np.c_[np.ones(200), rng.random((200, 30)) < np.geomspace(0.9, 0.02, 30)]
    labels = has_token @ rng.normal(size=31)
    vocab = np.array([token_weights.BIAS_TOKEN, *map(str, range(30))])
    rows = [
        (n, vocab[1:][row[1:] > 0].tolist(), labels[n])
        for n, row in enumerate(has_token)
    ]
    examples_df = create_df(
        spark, "example BIGINT, tokens ARRAY<STRING>, label DOUBLE", rows
    )
    weights = np.linalg.solve(
        has_token.T @ has_token + 5 * np.eye(31), has_token.T @ (labels - labels.mean())
    )
    estimates = dict(
        token_weights.estimate(
            examples_df, token_weights.fit_ridge(examples_df, 5)
        ).collect()
    )
    assert [estimates[n] for n in range(200)] == pytest.approx(
        has_token @ weights + labels.mean(), abs=0.1
    )


def test_estimates_prices_for_new_products(spark):
    data_dir = get_test_data_dir("sf0.01")
    estimated_df = products.price_estimation(spark, data_dir)
    rows = estimated_df.collect()
    assert all(0 < row.estimated_price < math.inf for row in rows)
    log_actual, log_estimate = np.log([row[2:] for row in rows if row.market_price]).T
    assert (
        np.abs(log_actual - log_estimate).mean()
        <= 0.5 * np.abs(log_actual - np.median(log_actual)).mean()
    )
    assert_matches_statement(
        estimated_df.drop("estimated_price"), "products_to_price", data_dir
    )


def test_models_fit_single_product_and_predict_null_without_training_data(
    spark, tmp_path
):
    tables = {
        "product_history": [
            ("Acme", "old", "Tools", None, "null", T1, T1, None, True, T1),
            ("工房", "new", "Other", None, "not json", T3, T3, None, True, T3),
        ],
        "price_history": [("Acme", "old", 5.0, 1, "North", T1, T1, None, True, T1)],
    }
    data_dir = write_tables(tmp_path, tables)
    assert_rows(
        products.category_prediction(spark, data_dir),
        [("工房", "new", "Other", "Tools", 1.0)],
    )
    assert_rows(
        products.price_estimation(spark, data_dir), [("工房", "new", None, 5.0)]
    )
    for job in (products.category_prediction, products.price_estimation):
        assert [row[-1] for row in job(spark, data_dir, new_since=T1).collect()] == [
            None,
            None,
        ]


def test_stockout_risk_meets_auc_threshold_and_is_calibrated(spark):
    pdf = offers.stockout_risk(spark, get_test_data_dir("sf0.1")).toPandas()
    num_pos = pdf.ran_out.sum()
    num_neg = (~pdf.ran_out).sum()
    auc = (pdf.risk.rank()[pdf.ran_out].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )
    assert min(num_pos, num_neg) >= 100 and auc >= 0.7
    assert 0.5 <= pdf.risk.mean() / pdf.ran_out.mean() <= 2


def test_single_class_model_uses_laplace_smoothing_and_is_saved(spark, warehouse):
    features = [1.0] * len(offers.STOCK_FEATURES)
    schema = "manufacturer STRING, sku STRING, distributor STRING, quantity BIGINT, ran_out BOOLEAN"
    rows = [("m", str(n), "d", 1, False, n < 8, features) for n in range(9)]
    snapshots_df = create_df(
        spark, f"{schema}, is_training BOOLEAN, features ARRAY<DOUBLE>", rows
    )
    store = ModelStore(warehouse, "stockout")
    assert offers.predict_stockouts(snapshots_df, store).first().risk == pytest.approx(
        1 / 10
    )
    assert len(store.load().stages) == 1


def test_stockout_features_and_training_labels_do_not_leak_future_data(spark):
    history_df = read_table(spark, get_test_data_dir("sf0.001"), "price_history")
    cutoff = datetime(2024, 6, 1)
    pre_cutoff_df = history_df.where("valid_from < TIMESTAMP_NTZ '2024-06-01'").drop(
        "valid_to", "is_current"
    )
    full_snapshots_df, pre_cutoff_snapshots_df = (
        offers.build_stock_snapshots(df, cutoff, timedelta(days=28)).withColumn(
            "ran_out", col("ran_out") & col("is_training")
        )
        for df in (history_df, pre_cutoff_df)
    )
    assert_rows(full_snapshots_df, pre_cutoff_snapshots_df)


def test_segments_have_low_variance_and_are_ordered_by_activity(spark):
    pdf = offers.offer_segments(spark, get_test_data_dir("sf0.01")).toPandas()
    features = np.log1p(pdf[list(offers.ACTIVITY_COLUMNS)])
    within_cluster_sse = (
        ((features - features.groupby(pdf.segment).transform("mean")) ** 2).sum().sum()
    )
    assert within_cluster_sse <= 0.45 * ((features - features.mean()) ** 2).sum().sum()
    mean_activity = features.sum(axis=1).groupby(pdf.segment).mean()
    assert (
        list(mean_activity.index) == [0, 1, 2, 3]
        and mean_activity.is_monotonic_increasing
    )
    assert pdf.groupby(list(offers.ACTIVITY_COLUMNS)).segment.nunique().max() == 1


@pytest.mark.parametrize(
    "job, statement, learned",
    [
        (
            products.category_prediction,
            "products_to_categorise",
            ["predicted_category", "confidence"],
        ),
        (products.price_estimation, "products_to_price", ["estimated_price"]),
        (offers.stockout_risk, "stockout_outcomes", ["risk"]),
        (offers.offer_segments, "offer_activity", ["segment"]),
    ],
)
def test_edge_case_rows_have_non_null_predictions(
    spark, awkward_dir, job, statement, learned
):
    result_df = job(spark, awkward_dir)
    assert_matches_statement(
        result_df.dropna(subset=learned).drop(*learned), statement, awkward_dir
    )
