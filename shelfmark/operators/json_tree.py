"""Flatten arbitrarily nested JSON into one row per scalar."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    map_entries,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from shelfmark.functions.json_values import (
    json_elements,
    json_members,
    json_type,
    parse_json,
)
from shelfmark.operators.keyed import union_by_name, with_column_once
from shelfmark.session import materialize

LEVELS_PER_PLAN = 8


def nesting_depth(df: DataFrame, column: str) -> int:
    """Return the maximum nesting depth of arrays and objects in a column of JSON strings."""
    brackets = regexp_replace(column, r'(?s)"(?:[^"\\]++|\\.)*+"|[^\[\]{}"]++', "")

    def update_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    depth_state = aggregate(split("shape", ""), lit([0, 0]), update_depth)
    depths = (
        df.select(brackets.alias("shape")).distinct().select(depth_state.alias("state"))
    )
    return depths.agg(expr("max(state[1]) FILTER (WHERE state[0] = 0)")).first()[0] or 0


def flatten_json(df: DataFrame, column: str, max_depth: int) -> DataFrame:
    """Explode a column of JSON strings, nested up to `max_depth`, into one row per scalar.

    The column is replaced by the JSON Pointer `path`, the `json_type` and the VARIANT `value`. Each level
    adds a generator to the same stage, so there is no shuffle. Nodes are materialized every
    `LEVELS_PER_PLAN` levels, and only arrays and objects are expanded further.
    """
    passthrough_cols = [name for name in df.columns if name != column]
    nodes = with_column_once(df, "value", parse_json(column)).filter(isnotnull("value"))
    nodes = nodes.select(*passthrough_cols, lit("").alias("path"), "value")
    children = _child_nodes()
    is_container = json_type("value").isin("array", "object")
    leaves = []
    for level in range(max_depth):
        if level and level % LEVELS_PER_PLAN == 0:
            materialized = materialize(
                nodes.withColumn("is_open", is_container), "json-levels"
            )
            leaves.append(materialized.filter("NOT is_open").drop("is_open"))
            nodes = materialized.filter("is_open")
        nodes = nodes.select(*passthrough_cols, inline(children))
    return union_by_name(nodes, *leaves).withColumn("json_type", json_type("value"))


def _child_nodes() -> Column:
    """Return an array of a node's direct children, or of the node itself if it is a scalar."""

    def build_child(segment: Column, value: Column) -> Column:
        return struct(
            concat("path", lit("/"), segment).alias("path"), value.alias("value")
        )

    def escape_key(key: Column) -> Column:
        return replace(replace(key, lit("~"), lit("~0")), lit("/"), lit("~1"))

    members = map_entries(json_members("value"))
    return coalesce(
        transform(
            members,
            lambda member: build_child(escape_key(member["key"]), member["value"]),
        ),
        transform(
            json_elements("value"),
            lambda value, index: build_child(index.cast("string"), value),
        ),
        array(struct("path", "value")),
    )
