"""Format identifiers and literals for Spark SQL strings.

Expressions built once per table or column use SQL strings: a string needs one JVM call, whereas
the `Column` API needs several per operator.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from telemill.functions.times import epoch_ms


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | datetime) -> str:
    """Format a value as a SQL expression, hex-encoding strings that would need escaping."""
    if isinstance(value, datetime):
        return f"timestamp_millis({epoch_ms(value)})"
    if not isinstance(value, str):
        return str(int(value))
    if set(value).isdisjoint("'\\$"):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS string)"


def lookup_sql(mapping: Mapping[str, str] | Mapping[int, int], key: str) -> str:
    """Build SQL that looks up the expression `key` in a literal map, yielding null if missing."""
    return f"map({', '.join(literal(item) for entry in mapping.items() for item in entry)})[{key}]"
