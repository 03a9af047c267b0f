"""String expressions for settings, requests and catalogues."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    replace,
    split,
    substring,
    substring_index,
    transform,
    trim,
    upper,
    url_encode,
    when,
)

from telemill.functions import ColumnOrName, as_column, is_true

# Sentinel values that feeds use to represent null in string columns.
NULL_STRINGS = ("null", "[null]")


def cut(text: ColumnOrName, max_length: int) -> Column:
    """Truncate the text to `max_length` code points, preserving nulls."""
    return substring(text, 1, max_length)


def form_encode(text: ColumnOrName) -> Column:
    """URL-encode the text as a query parameter: `A B|C` becomes `A+B%7CC`."""
    return url_encode(text)


def escape_quotes(text: ColumnOrName) -> Column:
    """Backslash-escape double quotes so the text can be embedded in a request body."""
    return replace(text, lit('"'), lit('\\"'))


def parse_comma_list(text: ColumnOrName) -> Column:
    """Split a comma-separated setting into trimmed, uppercase, non-empty items."""
    items = split(upper(coalesce(text, lit(""))), ",")
    return array_remove(transform(items, lambda item: trim(item)), "")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host from a URL, without user info or port; null if there is no host.

    Unlike `parse_url`, this accepts hostnames with underscores and non-ASCII letters.
    """
    pattern = r"\A[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]/]*\]|[^:/?#]*)"
    return nullif(regexp_extract(url, pattern, 1), lit(""))


def first_label(host: ColumnOrName) -> Column:
    """Return the part of a hostname before the first dot."""
    return substring_index(host, ".", 1)


def is_client_id_for(client_id: ColumnOrName, host: ColumnOrName) -> Column:
    """Check whether the client id has the form `<key>@<first label of host>`."""
    parts = split(client_id, "@", 2)
    return is_true(get(parts, 1) == first_label(host))


def format_nulls(text: ColumnOrName) -> Column:
    """Normalize nulls and null sentinels to the string `null` for display."""
    is_missing = as_column(text).isNull() | lower(text).isin(*NULL_STRINGS)
    return when(is_missing, "null").otherwise(as_column(text))
