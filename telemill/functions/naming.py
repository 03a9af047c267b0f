"""Sanitize free text into valid table, column and directory names for a target."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_except,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    sha2,
    size,
    to_json,
    transform,
    translate,
    when,
)

from telemill.functions import ColumnOrName, as_column
from telemill.functions.text import cut

# Maximum lengths of generated names and user-defined table names.
NAME_LIMIT = 30
TABLE_NAME_LIMIT = 64

_STARTS_WITH_LETTER = r"\A\p{L}"


def sanitize_identifier(
    text: ColumnOrName, reserved: Column, limit: int = NAME_LIMIT
) -> Column:
    """Build a lowercase SQL identifier of letters, digits and `_` that starts with a letter.

    `reserved` is an array of lowercase reserved words; a matching name gets the suffix `_c`.
    """
    prefix = when(as_column(text).rlike(_STARTS_WITH_LETTER), "").otherwise("a")
    prefixed = concat(prefix, translate(text, ".", "_"))
    name = lower(regexp_replace(prefixed, r"[^\p{L}\p{Nd}_]", ""))
    suffix = when(array_contains(reserved, name), "_c").otherwise("")
    return cut(concat(name, suffix), limit)


def deduplicate_names(
    names: ColumnOrName, taken: Column, limit: int = NAME_LIMIT
) -> Column:
    """Resolve name collisions within the `names` array and against `taken`.

    A colliding name gets the first available suffix (`_2`, `_3`, ...) and is truncated to fit.
    """

    def add_suffix(name: Column, number: Column) -> Column:
        suffix = when(number == 1, "").otherwise(
            concat(lit("_"), number.cast("string"))
        )
        return concat(left(name, limit - length(suffix)), suffix)

    def append_unique_name(used_names: Column, name: Column) -> Column:
        numbers = sequence(lit(1), size(used_names) + 2)
        candidates = transform(numbers, lambda number: add_suffix(name, number))
        return array_append(used_names, array_except(candidates, used_names)[0])

    used_names = aggregate(names, taken.cast("array<string>"), append_unique_name)
    return F.slice(used_names, size(taken) + 1, size(names))


def table_name_error(
    name: ColumnOrName, reserved: Column, limit: int = TABLE_NAME_LIMIT
) -> Column:
    """Validate a table name, returning `too_long`, `bad_start`, `reserved`, or null if valid."""
    return (
        when(length(name) > limit, "too_long")
        .when(~as_column(name).rlike(_STARTS_WITH_LETTER), "bad_start")
        .when(array_contains(reserved, lower(name)), "reserved")
    )


def csv_folder_name(text: ColumnOrName) -> Column:
    """Collapse each run of dots, slashes, underscores and whitespace into a single `_`."""
    return regexp_replace(text, r"[./_\s]+", "_")


def file_name(*parts: ColumnOrName) -> Column:
    """Build a short, readable ASCII file name with a hash suffix to avoid collisions."""
    slug = regexp_replace(concat_ws("-", *parts), "[^A-Za-z0-9-]", "_")
    digest = sha2(to_json(array(*parts)), 256)
    return concat_ws("-", cut(slug, 80), cut(digest, 24))
