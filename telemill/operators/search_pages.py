"""Classify search result pages for loading and extract their typed cell values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    get,
    posexplode,
    struct,
    transform,
    when,
)

from telemill.functions import list_length
from telemill.functions.cells import VALUE_COLUMNS, column_type, typed_cell_sql
from telemill.functions.text import cut
from telemill.layouts import SEARCH_TEXT_SIZE

SEARCH_KEY = ["account", "search_name"]


def is_loadable() -> Column:
    """Return a predicate for error-free pages whose results should be loaded.

    Unpaginated responses that report more data are excluded: the search is rerun with pagination.
    """
    return expr(
        "error_text IS NULL AND results IS NOT NULL AND (scroll_mode OR NOT more_data)"
    )


def result_row_count() -> Column:
    """Count the non-null result rows in a page."""
    return list_length(array_compact("results"))


def classify_pages(search_pages: DataFrame) -> DataFrame:
    """Return each page's `verdict` (error, superseded, no_results or load) and loadable row count."""
    load_status = (
        when(is_loadable(), "load")
        .when(col("error_text").isNotNull(), "error")
        .when(col("more_data") & ~col("scroll_mode"), "superseded")
        .otherwise("no_results")
    )
    row_count = when(is_loadable(), result_row_count()).otherwise(0)
    return search_pages.select(
        "page_id",
        "fetch_id",
        *SEARCH_KEY,
        load_status.alias("verdict"),
        row_count.alias("row_count"),
    )


def get_error_pages(search_pages: DataFrame) -> DataFrame:
    """Return failed pages with the columns needed to retry their searches."""
    time_columns = ["window_start", "window_end", "fetched_at"]
    failed_pages = search_pages.where("error_text IS NOT NULL")
    return failed_pages.select(
        "page_id", "fetch_id", *SEARCH_KEY, *time_columns, "error_text"
    )


def explode_typed_cells(
    search_pages: DataFrame, max_text_size: int = SEARCH_TEXT_SIZE
) -> DataFrame:
    """Explode loadable pages into one row per result row and field, with a value column per type.

    `unfit` flags non-null cells that cannot be cast to the field's type.
    """

    def describe_field(field: Column) -> Column:
        return struct(
            field["label"].alias("label"), column_type(field["type"]).alias("type")
        )

    cells = (
        search_pages.where(is_loadable())
        .select(
            "page_id",
            "results",
            transform("result_fields", describe_field).alias("fields"),
        )
        .select("page_id", "fields", posexplode("results").alias("row_at", "cells"))
        .where("cells IS NOT NULL")
        .select(
            "page_id",
            "row_at",
            "cells",
            posexplode("fields").alias("field_at", "field"),
        )
        .withColumn("cell", get("cells", "field_at"))
    )
    value_exprs = {
        name: expr(
            f"if(field.type = '{data_type}', {typed_cell_sql('cell', data_type)}, NULL)"
        )
        for data_type, name in VALUE_COLUMNS.items()
    }
    value_exprs["text_value"] = cut(value_exprs["text_value"], max_text_size)
    all_values_null = " AND ".join(f"{name} IS NULL" for name in value_exprs)
    return cells.withColumns(value_exprs).selectExpr(
        "page_id",
        "row_at + 1 AS row_no",
        "field_at + 1 AS field_no",
        "field.label",
        *value_exprs,
        f"cell IS NOT NULL AND {all_values_null} AS unfit",
    )
