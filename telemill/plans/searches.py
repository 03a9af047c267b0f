"""Resolve each account's searches and route their results to target tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullifzero,
    posexplode,
    split,
    url_decode,
    url_encode,
    when,
)

from telemill.functions.naming import NAME_LIMIT, csv_folder_name, sanitize_identifier
from telemill.layouts import TARGET_TABLE
from telemill.operators.relational import join_lookup, keep_first
from telemill.operators.requests import DEFAULT_ROW_LIMIT
from telemill.operators.search_pages import SEARCH_KEY
from telemill.plans.settings import get_accounts, get_controllers, reserved_words
from telemill.runtime.scratch import materialize

DEFAULT_TABLE_PREFIX = "analytics_"


def resolve_searches(config: DataFrame, name_limit: int = NAME_LIMIT) -> DataFrame:
    """Return one row per account and runnable search, with its `search_table`.

    An account runs its own searches plus its linked controller's saved searches, if shared.
    Searches are deduplicated by name, keeping the first, with the account's own taking precedence.
    `row_limit` is the limit that collectors send to the service. `configured_limit` has the same
    value if the user set it, and is null otherwise.
    """
    accounts = get_accounts(config).select(
        "account", "table_prefix", "linked_controller", "searches"
    )
    controllers = get_controllers(config).where("all_saved_searches")
    saved_searches = accounts.drop("searches").join(
        controllers.selectExpr("controller AS linked_controller", "searches"),
        "linked_controller",
    )
    candidates = (
        accounts.withColumn("saved", lit(False))
        .unionByName(saved_searches.withColumn("saved", lit(True)))
        .select("*", posexplode("searches").alias("position", "search"))
        .selectExpr(
            "*", "search.name AS search_name", "get(search.queries, 0) AS query_text"
        )
        .where("search_name IS NOT NULL AND query_text != ''")
    )
    configured_limit = when(~col("saved"), nullifzero("search.row_limit"))
    table = sanitize_identifier(_prefixed_name(), reserved_words(config), name_limit)
    return keep_first(candidates, SEARCH_KEY, ["saved", "position"]).select(
        *SEARCH_KEY,
        "query_text",
        coalesce(configured_limit, lit(DEFAULT_ROW_LIMIT)).alias("row_limit"),
        configured_limit.alias("configured_limit"),
        "saved",
        table.alias("search_table"),
    )


def route_to_search_tables(search_pages: DataFrame, searches: DataFrame) -> DataFrame:
    """Filter pages to the resolved `searches` and route each to its search's table."""
    routes = searches.select(*SEARCH_KEY, col("search_table").alias(TARGET_TABLE))
    return join_lookup(
        search_pages, materialize(routes), SEARCH_KEY, spread_by="page_id"
    )


def route_to_csv_folders(search_pages: DataFrame, config: DataFrame) -> DataFrame:
    """Route every page to a folder named after its search, even if that is not configured."""
    prefixes = get_accounts(config).select("account", "table_prefix")
    return join_lookup(
        search_pages, prefixes, ["account"], "page_id", "left"
    ).withColumn(TARGET_TABLE, csv_folder_name(_prefixed_name()))


def route_by_account_and_name(search_pages: DataFrame) -> DataFrame:
    """Route every page to a table unique to its account and search name."""
    table = concat_ws("@", url_encode("search_name"), url_encode("account"))
    return search_pages.withColumn(TARGET_TABLE, table)


def parse_account_and_name(table_col: str) -> list[Column]:
    """Parse `account` and `search_name` from table names built by `route_by_account_and_name`."""
    parts = split(table_col, "@")
    return [
        url_decode(parts[1]).alias("account"),
        url_decode(parts[0]).alias("search_name"),
    ]


def _prefixed_name() -> Column:
    return concat(coalesce("table_prefix", lit(DEFAULT_TABLE_PREFIX)), "search_name")
