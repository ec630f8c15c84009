"""Small synthetic corpora and shared helpers for the LLM tests."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfmark import sql
from tests.support import create_df, get_test_data_dir

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ven", "sa", "ri"],
    "bb": ["sch", "ung", "ei", "ber", "tz", "ö", "ach"],
    "cc": ["да", "ни", "ко", "ст", "ов", "ра", "ль"],
}

# Column names that the operators use internally.
CLASHING_NAMES = """
    row row_hash rows copies size offset hash node digest prefix block draw score shard slot key hits page
    host label text_hash item seed spans place _row _range _origin
""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def create_text_df(spark, texts):
    return create_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def with_clashing_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CLASHING_NAMES), "map(1, 2) AS `a.b`"
    )


def read_test_rows(table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{get_test_data_dir(scale)}/{table}.parquet").to_pylist()


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{Path(data_dir, table)}.parquet'"
            )
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()
