"""Text normalization for matching manually entered keys."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all, regexp_replace, upper


def fold(text: Column | str) -> Column:
    """Strip everything except ASCII letters and digits, then convert to uppercase."""
    return upper(regexp_replace(text, "[^A-Za-z0-9]+", ""))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters and digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]++"), 0)
