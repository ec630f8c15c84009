"""Comparisons and predicates shared across jobs."""

import math
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    equal_null,
    isnotnull,
    lit,
    transform,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def is_true(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def differs(left: Column | str, right: Column | str) -> Column:
    """Test null-safe inequality, equivalent to SQL's IS DISTINCT FROM."""
    return ~equal_null(left, right)


def null_safe_isin(column_name: str, values: Iterable) -> Column:
    """Test membership without ever returning null. A null matches if `values` contains None."""
    column, values = col(column_name), set(values)
    in_values = column.isin(sorted(values - {None}))
    return (
        column.isNull() | in_values
        if None in values
        else column.isNotNull() & in_values
    )


def usable_price(price: Column | str = "price") -> Column:
    """Return true for a finite positive price. Spark orders NaN above infinity, so NaN is rejected too."""
    price = as_column(price)
    return (price > 0) & (price < math.inf)


def is_buyable() -> Column:
    """Return true for an in-stock offer with a valid price."""
    return usable_price() & (col("quantity") > 0)


def has_product_key() -> Column:
    return isnotnull("manufacturer") & isnotnull("sku")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, regardless of how often `func` references it."""
    return transform(array(value), func)[0]
