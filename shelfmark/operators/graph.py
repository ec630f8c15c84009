"""Join-based graph algorithms whose iteration count is logarithmic in the longest path length.

Each iteration is materialized to shared scratch storage. Adjacency lists are never collected in one place.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, when

from shelfmark.operators.keyed import null_safe_join, union_by_name
from shelfmark.operators.skew import skew_join
from shelfmark.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges` has the columns `node` and `other`, of any orderable type. Implements the alternating
    large-star/small-star algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond".
    """
    links = edges.filter("node <> other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS root"
    )
    links = materialize(links.distinct(), "links")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links


def _smallest_neighbours(links: DataFrame, node_alias: str) -> DataFrame:
    return links.groupBy(col("node").alias(node_alias)).agg(
        F.min("root").alias("smallest")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = skew_join(links, _smallest_neighbours(links, "root"), ["root"])
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = null_safe_join(links, _smallest_neighbours(links, "node"), ["node"])
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root itself."""
    endpoints = links.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, has_root)"
    )
    degrees = endpoints.groupBy("vertex").agg(
        count_if("has_root").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").isEmpty()


def resolve_pointer_chains(pointers: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Resolve each `node`'s pointer chain to its final target, within the same `scope` values.

    `pointers` has one `target` per node. The result has, per node, the terminal `target`, the `last`
    node before it and the number of `hops`. All three are null if the chain enters a cycle.

    Uses pointer jumping: each iteration doubles the stride of the unresolved paths. If any of them is
    acyclic, at least one terminates in the next iteration, so an iteration in which none terminates
    means only cyclic paths remain.
    """
    paths = materialize(
        pointers.selectExpr(
            *scope, "node", "target", "node AS last", "1L AS hops", "false AS ended"
        ),
        "walks",
    )
    metrics = {"ended": 1, "open": 1}
    while metrics["ended"] and metrics["open"]:
        successors = paths.selectExpr(
            *scope, "node AS target", "struct(target, last, hops, ended) AS onward"
        )
        joined = skew_join(paths.filter("NOT ended"), successors, [*scope, "target"])
        advanced = joined.selectExpr(
            *scope,
            "node",
            "coalesce(onward.target, target) AS target",
            "coalesce(onward.last, last) AS last",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
            "true AS advanced",
        )
        observation = Observation()
        observed = union_by_name(paths.filter("ended"), advanced).observe(
            observation,
            expr("count_if(advanced AND ended) AS ended"),
            expr("count_if(NOT ended) AS open"),
        )
        paths = materialize(observed.drop("advanced"), "walks")
        metrics = observation.get
    result_cols = (
        when(col("ended"), col(name)).alias(name) for name in ("target", "last", "hops")
    )
    return paths.select(*scope, "node", *result_cols)
