"""Tests for top-k search against brute-force scoring of every pair."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from shelfmark.llm import nearest
from shelfmark.llm.corpus import nearest_embeddings
from shelfmark.llm.nearest import TilingConfig, quantize, top_k_join
from tests.llm.corpora import run_reference_sql, with_clashing_columns
from tests.support import assert_rows, create_df, get_test_data_dir

VECTORS_SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def brute_force_knn(queries, data, k, skip_own_id=True):
    for query_id, query in queries:
        candidates = [
            (vec_id, vector)
            for vec_id, vector in data
            if not skip_own_id or vec_id != query_id
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def test_nearest_embeddings_match_reference_sql(spark):
    data_dir = get_test_data_dir("sf0.1")
    actual = nearest_embeddings(spark, data_dir).toArrow()
    expected = run_reference_sql("nearest_embeddings", data_dir)
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


@pytest.mark.parametrize("skip_own_id", [True, False])
def test_tiled_join_matches_brute_force_with_ties_and_duplicates(spark, skip_own_id):
    rng = np.random.default_rng(1)
    centroids = rng.integers(-60, 60, (8, 4))
    vectors = (
        centroids[rng.integers(8, size=600)] + rng.integers(-2, 3, (600, 4))
    ).tolist()
    data = list(enumerate([[0, 0, 0, 0], *vectors, *[vectors[0]] * 300]))
    input_dfs = (
        with_clashing_columns(create_df(spark, VECTORS_SCHEMA, rows))
        for rows in (data[::5], data)
    )
    result_df = top_k_join(
        *input_dfs, 7, skip_own_id, TilingConfig(pivots=25, queries=16, rows=50)
    )
    assert_rows(result_df, brute_force_knn(data[::5], data, 7, skip_own_id))


def test_bounds_prune_cells_and_rows():
    pivots = np.array([[10.0, 0], [-10, 0], [1, 0]])
    summary = nearest.CellSummary(
        pivots, norms=np.array([11.0, 11, 2]), nearest=np.array([[0.0, 1]] * 3)
    )
    bounds = summary.bounds(pa.table({"group": [0], "vector": [[1, 0]]}))
    assert bounds["cell"].to_pylist() == [0, 1]
    assert bounds["from_distance"].to_pylist() == pytest.approx([-1, 19])


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (-20, [2**30, 1]),
        (0, []),
        (1, [2**30, 1, 5]),
        (2, [2**30]),
        (3, [1, 1]),
    ]
    invalid_rows = [(None, [1]), (4, None), (5, [1, None]), (3, [0, 9]), (3, [1, 1])]
    df = create_df(spark, VECTORS_SCHEMA, valid_rows + invalid_rows)
    assert_rows(top_k_join(df, df, 20), brute_force_knn(valid_rows, valid_rows, 20))


def test_result_is_empty_without_candidate_pairs(spark):
    df = create_df(spark, VECTORS_SCHEMA, [(1, [1])])
    for queries_df, data_df in ((df, df), (df, df.limit(0)), (df.limit(0), df)):
        assert top_k_join(queries_df, data_df, 3).isEmpty()


def test_quantize_floors_values_and_returns_null_for_non_finite_input(spark):
    embeddings = [[0.5, -0.001], [math.nan], [-math.inf], [None], None, []]
    df = create_df(
        spark, "embedding ARRAY<FLOAT>", [(embedding,) for embedding in embeddings]
    )
    actual = [row[0] for row in df.select(quantize(col("embedding"), 64)).collect()]
    assert actual == [[32, -1], None, None, None, None, []]
