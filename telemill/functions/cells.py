"""Strict casting of search result cells from strings to Spark SQL types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from telemill.functions import ColumnOrName, lookup
from telemill.functions.times import ISO_INSTANT_PATTERN

# Maps search service field types to Spark SQL types; unlisted types default to string.
COLUMN_TYPES = {
    "integer": "bigint",
    "float": "double",
    "boolean": "boolean",
    "date": "timestamp",
}
TEXT_TYPE = "string"

# Value column for each type when cells of mixed types share one DataFrame.
VALUE_COLUMNS = {
    "bigint": "long_value",
    "double": "double_value",
    "boolean": "boolean_value",
    "timestamp": "timestamp_value",
    "string": "text_value",
}

# Required string format for each type. Spark's casts alone would also accept ` 7`, `2.5d`,
# `TRUE` or a date without a time.
_TYPE_PATTERNS = {
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
    "boolean": r"\A(true|false)\z",
    "timestamp": ISO_INSTANT_PATTERN,
}


def column_type(field_type: ColumnOrName) -> Column:
    """Return the Spark SQL type name for a declared field type."""
    return coalesce(lookup(COLUMN_TYPES, field_type), lit(TEXT_TYPE))


def typed_cell_sql(expr: str, type_name: str) -> str:
    """Build SQL that strictly casts `expr` to `type_name`, yielding null for malformed values."""
    cast_expr = f"try_cast({expr} AS {type_name})"
    if type_name not in _TYPE_PATTERNS:
        return cast_expr
    finite_check = (
        f" AND abs({cast_expr}) < double('Infinity')" if type_name == "double" else ""
    )
    return f"CASE WHEN {expr} RLIKE r'{_TYPE_PATTERNS[type_name]}'{finite_check} THEN {cast_expr} END"
