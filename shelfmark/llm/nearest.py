"""Exact top-k search by inner product, as a Voronoi kNN join (based on Lu, Shen, Chen and Ooi, 2012).

Queries and data are partitioned by nearest pivot. For a vector x at distance d from its pivot p,
the score q.x lies within |q| * d of q.p. Per-cell statistics therefore give each query a lower bound on its
k-th best score, and each query group a minimum distance from each pivot for candidate rows.
Only those candidates are replicated to the group, in tiles of bounded size that are scored locally.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from shelfmark.functions.values import is_true
from shelfmark.llm.ordering import with_offsets
from shelfmark.llm.tasks import map_batches
from shelfmark.operators.skew import broadcast_if_small
from shelfmark.session import materialize

# Maximum number of scores a task holds in memory at once.
MAX_SCORES_PER_BATCH = 1 << 21

# Relative tolerance applied to bounds so that rounding errors cannot prune a valid candidate.
_ROUNDING_TOLERANCE = 1e-9

_INT64_INFO = np.iinfo(np.int64)


@dataclass(frozen=True)
class TilingConfig:
    """Limits on the pivot count and on the queries and data rows per tile. These do not affect results."""

    pivots: int = 2048
    queries: int = 2048
    rows: int = 16384


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x), or return null if any is null or non-finite."""
    is_finite = forall(embedding, lambda x: is_true(F.abs(x) < math.inf))
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


def top_k_join(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    exclude_self: bool = True,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each query's top `k` data rows (or all, if fewer) as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Ties are broken by the smaller ID. Rows with a null
    ID, vector or component are dropped, and rows are deduplicated by ID, keeping the greatest vector.
    Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    queries = materialize(_clean_vectors(queries), "queries")
    data = materialize(_clean_vectors(data), "vectors")
    n_rows = data.count()
    dim = queries.union(data).agg(F.max(size("vector"))).first()[0] or 1
    sample = (
        data.orderBy(xxhash64("vec_id"))
        .limit(min(tiling.pivots, math.isqrt(n_rows)))
        .toArrow()
    )
    pivots = (
        _order_pivots_by_proximity(_to_matrix(sample["vector"], dim).astype(float))
        if n_rows
        else np.zeros((1, dim))
    )

    queries = _assign_cells(queries, pivots, tiling.queries, "group")
    data = _assign_cells(data, pivots, tiling.rows, "block")
    summary = CellSummary.of(data, pivots, k + exclude_self)
    bounds = queries.groupBy("group").applyInArrow(
        lambda group: summary.bounds(group),
        "group BIGINT, cell BIGINT, from_distance DOUBLE",
    )

    meets_bound = col("distance") >= col("from_distance")
    max_distances = broadcast_if_small(
        data.groupBy("block", "cell").agg(F.max("distance").alias("distance"))
    )
    tile_assignments = materialize(
        bounds.join(max_distances, "cell").filter(meets_bound).drop("distance"), "needs"
    )
    replicated_data = data.join(tile_assignments, ["block", "cell"]).filter(meets_bound)
    replicated_queries = queries.join(
        tile_assignments.select("group", "block").distinct(), "group"
    )
    left, right = (
        df.selectExpr("group AS g", "block AS b", "vec_id", "vector").groupBy("g", "b")
        for df in (replicated_queries, replicated_data)
    )
    tile_top_k = left.cogroup(right).applyInArrow(
        lambda query_table, data_table: _compute_tile_top_k(
            query_table, data_table, dim, k, exclude_self
        ),
        "query_id BIGINT, vec_id BIGINT, score BIGINT",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@dataclass(frozen=True)
class CellSummary:
    """Per-cell statistics: the pivot, the maximum norm and the `k` smallest distances to the pivot."""

    pivots: np.ndarray
    norms: np.ndarray
    nearest: np.ndarray

    @classmethod
    def of(cls, data: DataFrame, pivots: np.ndarray, k: int) -> "CellSummary":
        max_norms = np.zeros(len(pivots))
        nearest_distances = np.full((len(pivots), k), np.inf)
        for cell, norm in data.groupBy("cell").agg(F.max("norm")).collect():
            max_norms[cell] = norm
        rank_col = (
            row_number()
            .over(Window.partitionBy("cell").orderBy("distance"))
            .alias("place")
        )
        nearest_rows = data.select("cell", rank_col, "distance").filter(
            col("place") <= k
        )
        for cell, rank, distance in nearest_rows.collect():
            nearest_distances[cell, rank - 1] = distance
        return cls(pivots, max_norms, nearest_distances)

    def bounds(self, group: pa.Table) -> pa.Table:
        """Return a query group's candidate cells, each with the minimum pivot distance for candidate rows."""
        vectors = _to_matrix(group["vector"], self.pivots.shape[1]).astype(float)
        k = self.nearest.shape[1]
        min_distances = np.full(len(self.pivots), np.inf)
        for chunk in _steps(len(vectors), self.nearest.size):
            query_norms = (
                np.linalg.norm(vectors[chunk], axis=1, keepdims=True)
                + _ROUNDING_TOLERANCE
            )
            pivot_scores = vectors[chunk] @ self.pivots.T
            lower_bounds = (
                pivot_scores[:, :, None] - query_norms[:, :, None] * self.nearest
            ).reshape(len(query_norms), -1)
            threshold = (
                _nth_largest(lower_bounds, k)
                - _ROUNDING_TOLERANCE * query_norms * self.norms.max()
            )
            distances = np.where(
                query_norms * self.norms >= threshold,
                (threshold - pivot_scores) / query_norms,
                np.inf,
            )
            min_distances = np.minimum(min_distances, distances.min(axis=0))
        cells = np.flatnonzero(min_distances < np.inf)
        return pa.table(
            {
                "group": pa.repeat(group["group"][0], len(cells)),
                "cell": cells,
                "from_distance": min_distances[cells],
            }
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    typed_rows = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS ARRAY<BIGINT>) AS vector"
    )
    valid_rows = typed_rows.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_rows.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    has_value = np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _nth_largest(matrix: np.ndarray, n: int) -> np.ndarray:
    return np.partition(matrix, -n, axis=1)[:, [-n]]


def _steps(n_rows: int, scores_per_row: int) -> list[slice]:
    chunk_size = max(1, MAX_SCORES_PER_BATCH // scores_per_row)
    return [slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size)]


def _order_pivots_by_proximity(pivots: np.ndarray) -> np.ndarray:
    """Order pivots by greedy nearest-neighbour traversal, so cells with adjacent IDs are close together."""
    order, unvisited = [0], np.arange(1, len(pivots))
    while len(unvisited):
        nearest = np.linalg.norm(pivots[unvisited] - pivots[order[-1]], axis=1).argmin()
        order.append(unvisited[nearest])
        unvisited = np.delete(unvisited, nearest)
    return pivots[order]


def _assign_cells(
    df: DataFrame, pivots: np.ndarray, bucket_size: int, bucket_col: str
) -> DataFrame:
    """Add each vector's `cell`, `distance` and `norm`, and assign rows to fixed-size buckets in cell order.

    A dense cell spans several buckets, while adjacent sparse cells share one.
    """

    def assign_nearest_pivot(batch):
        vectors = _to_matrix(batch["vector"], pivots.shape[1]).astype(float)
        for chunk in _steps(len(vectors), len(pivots)):
            cells = ((pivots**2).sum(axis=1) - 2 * vectors[chunk] @ pivots.T).argmin(
                axis=1
            )
            yield {
                "vec_id": batch["vec_id"][chunk],
                "vector": batch["vector"][chunk],
                "cell": cells,
                "distance": np.linalg.norm(vectors[chunk] - pivots[cells], axis=1),
                "norm": np.linalg.norm(vectors[chunk], axis=1),
            }

    assigned_rows = map_batches(
        df,
        assign_nearest_pivot,
        "vec_id BIGINT, vector ARRAY<BIGINT>, cell BIGINT, distance DOUBLE, norm DOUBLE",
    )
    indexed_rows = with_offsets(assigned_rows, ["cell", "distance", "vec_id"])
    return indexed_rows.withColumn(bucket_col, expr(f"offset DIV {bucket_size}")).drop(
        "offset"
    )


def _compute_tile_top_k(
    query_table: pa.Table, data_table: pa.Table, dim: int, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top `k` data rows for each query within a single tile."""
    data_table = data_table.sort_by("vec_id")
    query_ids = query_table["vec_id"].to_numpy()
    vec_ids = data_table["vec_id"].to_numpy()
    queries, vectors = _to_matrix(query_table["vector"], dim), _to_matrix(
        data_table["vector"], dim
    )
    exact_as_float = (
        np.abs(queries, dtype=float).max() * np.abs(vectors, dtype=float).max() * dim
        < 2**53
    )
    queries, vectors = (
        matrix.astype(float if exact_as_float else object)
        for matrix in (queries, vectors)
    )
    n_candidates = min(k + exclude_self, len(vec_ids))
    results = []
    for chunk in _steps(len(queries), len(vectors)):
        scores = queries[chunk] @ vectors.T
        if not exact_as_float:
            scores = scores.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
        query_idx, vec_idx = np.nonzero(scores >= _nth_largest(scores, n_candidates))
        if exclude_self:
            is_not_self = query_ids[chunk][query_idx] != vec_ids[vec_idx]
            query_idx = query_idx[is_not_self]
            vec_idx = vec_idx[is_not_self]
        candidate_scores = scores[query_idx, vec_idx].astype(np.int64)
        # Sort by descending score within each query. The sort is stable, so ties stay in ID order.
        top_idx = np.lexsort((~candidate_scores, query_idx))[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        result_columns = (
            query_ids[chunk][query_idx[top_idx]],
            vec_ids[vec_idx[top_idx]],
            candidate_scores[top_idx],
        )
        results.append(pa.table(result_columns, ["query_id", "vec_id", "score"]))
    return pa.concat_tables(results)
