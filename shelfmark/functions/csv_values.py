"""Strict validation and parsing of CSV records.

Spark's CSV parser accepts malformed quoting, and its casts accept strings such as '1d' or 'Infinity'.
Price lists with these errors must be rejected, so records and numbers are validated separately.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_csv,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from shelfmark.functions.values import as_column, evaluate_once
from shelfmark.schemas import TEXT, columns

# Tokens treated as null in numeric columns.
NULL_TOKENS = ("NA", "N/A", "NaN", "null")

# Spark CSV options for doubled quotes. Without `charToEscapeQuoteEscaping`, NULs in quoted fields are dropped.
CSV_DIALECT = {"escape": '"', "charToEscapeQuoteEscaping": '"', "lineSep": "\n"}

_NEXT_FIELD_PATTERN = r'\G(?:"(?:[^"]++|"")*+"|[^",\r\n]*+),'
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in a string."""
    return octet_length(text) - octet_length(replace(text, lit(character)))


def field_count(record: Column | str) -> Column:
    """Return the number of fields in a record, or null if its quoting is malformed."""
    field_markers = regexp_replace(concat(record, lit(",")), _NEXT_FIELD_PATTERN, "x")
    return evaluate_once(
        field_markers, lambda markers: when(markers.endswith("x"), length(markers))
    )


def parse_csv_fields(record: Column | str, num_fields: int) -> Column:
    """Parse the first `num_fields` fields of a record into a struct of strings. Empty fields are null."""
    schema = columns(**{f"field_{position}": TEXT for position in range(num_fields)})
    # The parser strips a leading BOM (U+FEFF) from the first record of each task unless it is quoted.
    record = as_column(record)
    quoted = regexp_replace(record, r"\A[^,]*+", '"$0"')
    return from_csv(
        when(record.startswith("\ufeff"), quoted).otherwise(record),
        schema.simpleString(),
        CSV_DIALECT,
    )


def has_value(field: Column) -> Column:
    """Return false if a numeric field is null or one of the `NULL_TOKENS`."""
    return field.isNotNull() & ~field.isin(*NULL_TOKENS)


def parse_price(field: Column) -> Column:
    """Parse a decimal string as a finite double, or return null if invalid."""
    number = field.try_cast("double")
    return when(field.rlike(_DECIMAL_PATTERN) & (F.abs(number) < math.inf), number)


def parse_quantity(field: Column) -> Column:
    """Parse a decimal string as a long, rounding half away from zero. Return null if invalid or out of range."""
    magnitude = F.abs(field.try_cast("double"))
    # Check the magnitude first because rescaling an extreme exponent takes seconds.
    rounded = when(magnitude < 0.25, 0).when(
        magnitude < 1e19, field.try_cast("decimal(20,0)")
    )
    return when(field.rlike(_DECIMAL_PATTERN), rounded.try_cast("long"))
