"""Column expressions that use only built-in Spark functions and run inside the JVM."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    create_map,
    lit,
    try_divide,
    try_element_at,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def list_length(array: ColumnOrName) -> Column:
    """Return the array size, including null elements, or 0 for a null array."""
    return coalesce(array_size(array), lit(0))


def is_true(flag: ColumnOrName) -> Column:
    """Return the flag, treating null as false."""
    return coalesce(flag, lit(False))


def lookup(mapping: Mapping[str, str | int], key: ColumnOrName) -> Column:
    """Look up `key` in a small literal map, returning null if it is missing."""
    map_column = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_column, key)


def exact_sum(column: ColumnOrName) -> Column:
    """Sum 64-bit integers as decimals, so the result neither overflows nor depends on row order."""
    return F.sum(as_column(column).cast("decimal(28,0)"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
