"""Expressions for `|`-delimited metric paths and patterns, where `*` matches one segment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    call_function,
    concat,
    concat_ws,
    forall,
    length,
    lit,
    octet_length,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from telemill.functions import ColumnOrName, as_column

SEPARATOR = "|"
WILDCARD = "*"


def split_path(path: ColumnOrName) -> Column:
    """Split the path into segments, keeping empty ones."""
    return split(path, r"\|")


def segment_count(path: ColumnOrName) -> Column:
    """Count the segments without splitting the path."""
    return octet_length(path) - octet_length(replace(path, lit(SEPARATOR))) + 1


def child_path(parent: ColumnOrName, name: ColumnOrName) -> Column:
    """Append `name` to the parent path; an empty parent represents the root."""
    return when(as_column(parent) == "", as_column(name)).otherwise(
        concat(parent, lit(SEPARATOR), name)
    )


def first_segments(path: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the path prefix containing the first `count` segments."""
    return call_function(
        "substring_index", as_column(path), lit(SEPARATOR), as_column(count)
    )


def last_segment(path: ColumnOrName) -> Column:
    """Return the last segment of the path."""
    return substring_index(path, SEPARATOR, -1)


def strip_trailing_separators(path: ColumnOrName) -> Column:
    """Remove trailing separators: `A|B||` becomes `A|B`."""
    return rtrim(path, lit(SEPARATOR))


def wildcard_positions(pattern: ColumnOrName) -> Column:
    """Return the zero-based positions of segments that equal the wildcard."""
    positions = transform(
        split_path(pattern), lambda segment, i: when(segment == WILDCARD, i)
    )
    return array_compact(positions)


def mask_segments(path: ColumnOrName, positions: ColumnOrName) -> Column:
    """Replace the segments at `positions` (an array of zero-based indices) with the wildcard."""
    segments = transform(
        split_path(path),
        lambda segment, i: when(array_contains(positions, i), WILDCARD).otherwise(
            segment
        ),
    )
    return concat_ws(SEPARATOR, segments)


def mask_segment_at(path: ColumnOrName, position: ColumnOrName) -> Column:
    """Like `mask_segments` for a single position > 0, using substrings instead of a split."""
    prefix = first_segments(path, as_column(position) + 1)
    suffix = substr(path, length(prefix) + 1)
    return concat(first_segments(path, position), lit(SEPARATOR + WILDCARD), suffix)


def matches(path: ColumnOrName, pattern: ColumnOrName) -> Column:
    """Check that segment counts match and each pattern segment is `*` or equals the path's."""
    segment_matches = zip_with(
        split_path(pattern),
        split_path(path),
        lambda expected, actual: (expected == WILDCARD) | (expected == actual),
    )
    same_length = segment_count(path) == segment_count(pattern)
    return same_length & forall(segment_matches, lambda is_match: is_match)
