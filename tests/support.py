"""Test helpers for comparing Spark results with DuckDB results and hard-coded expected rows."""

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmark import sql
from shelfmark.schemas import TABLE_SCHEMAS
from shelfmark.session import create_local_df


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples. The schema can be a StructType, a DDL string or a table name."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return create_local_df(
        spark, (dict(zip(schema.names, row, strict=True)) for row in rows), schema
    )


def write_tables(data_dir: Path, tables: dict[str, list[Sequence]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, using a sort key that tolerates nulls, NaN and float rounding errors."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple:
        floats = [f"{value + 0.0:.9g}" for value in row if isinstance(value, float)]
        return [
            "" if isinstance(value, float) else repr(value) for value in row
        ], floats

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(actual, expected) -> None:
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_statement(
    result_df: DataFrame, statement_name: str, data_dir: str
) -> None:
    """Assert that column names, types and rows match the library's named SQL statement run in DuckDB."""
    actual = result_df.toArrow()
    expected = run_duckdb_query(data_dir, sql.build_statement(statement_name))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
