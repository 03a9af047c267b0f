"""Convert positional search results into wide tables with one column per result label."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_contains_key,
    map_values,
    nullif,
    posexplode_outer,
    sort_array,
    struct,
    try_element_at,
    when,
)

from telemill.functions.cells import VALUE_COLUMNS, column_type, typed_cell_sql
from telemill.functions.naming import NAME_LIMIT, deduplicate_names, sanitize_identifier
from telemill.functions.sql import literal, quote_identifier
from telemill.layouts import SEARCH_LAYOUT, TARGET_TABLE, Field, Layout
from telemill.operators.search_pages import is_loadable
from telemill.sources.landing import empty_frame

INVALID_CELLS_COLUMN = "_unfit_cells"
CELL_SCHEMA = ", ".join(
    [
        SEARCH_LAYOUT.ddl,
        "column_name string, label string, filled boolean",
        *(f"{name} {data_type}" for data_type, name in VALUE_COLUMNS.items()),
    ]
)


def get_distinct_labels(search_pages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's distinct labels in loadable pages, with their first-seen position and type.

    Unlabelled fields are grouped into one row with a null label, so a key is present even if it
    has no usable field.
    """
    return (
        search_pages.where(is_loadable())
        .select(
            *keys,
            "page_id",
            posexplode_outer("result_fields").alias("position", "field"),
        )
        .groupBy(*keys, nullif("field.label", lit("")).alias("label"))
        .agg(F.min(struct("page_id", "position", "field.type")).alias("first"))
        .withColumn("column_type", column_type("first.type"))
    )


def assign_column_names(
    labels: DataFrame,
    keys: Sequence[str],
    reserved_words: Column,
    max_length: int = NAME_LIMIT,
    existing_names: Column | None = None,
) -> DataFrame:
    """Assign each key's labels a first-seen `ordinal` and a sanitized, unique `column_name`.

    Names also avoid collisions with the window columns and with `existing_names`, an array that
    may depend on the key. A key without labels produces one row of nulls.
    """
    window_columns = lit(SEARCH_LAYOUT.names)
    existing_names = (
        window_columns
        if existing_names is None
        else concat(window_columns, existing_names)
    )
    column_spec = when(
        col("label").isNotNull(), struct("first", "label", "column_type", "wish")
    )
    return (
        labels.withColumn(
            "wish", sanitize_identifier("label", reserved_words, max_length)
        )
        .groupBy(*keys)
        .agg(sort_array(collect_list(column_spec)).alias("columns"))
        .withColumn(
            "names", deduplicate_names("columns.wish", existing_names, max_length)
        )
        .select(*keys, "names", posexplode_outer("columns").alias("position", "column"))
        .select(
            *keys,
            "column.label",
            (col("position") + 1).alias("ordinal"),
            get("names", "position").alias("column_name"),
            "column.column_type",
        )
    )


def find_new_columns(
    routed_pages: DataFrame,
    stored_layouts: Mapping[str, Layout],
    reserved_words: Column,
    max_length: int,
) -> DataFrame:
    """Apply `assign_column_names` to the labels missing from each target table's stored layout."""
    known_columns = {
        table: {f.label: f.name for f in layout.labelled}
        for table, layout in stored_layouts.items()
    }
    columns_by_table = from_json(
        lit(json.dumps(known_columns)), "map<string, map<string, string>>"
    )
    empty_map = create_map().cast("map<string, string>")
    table_columns = coalesce(try_element_at(columns_by_table, TARGET_TABLE), empty_map)
    new_label = when(~map_contains_key(table_columns, col("label")), col("label"))
    labels = get_distinct_labels(routed_pages, [TARGET_TABLE]).withColumn(
        "label", new_label
    )
    return assign_column_names(
        labels, [TARGET_TABLE], reserved_words, max_length, map_values(table_columns)
    )


def to_wide_rows(loadable_pages: DataFrame, layout: Layout) -> DataFrame:
    """Convert each non-null result row into a wide row matching `layout`.

    Cells are matched by label, with positions resolved once per page rather than once per cell.
    Values that cannot be cast to the column's type become null and are counted in
    `INVALID_CELLS_COLUMN`.
    """
    fields = layout.labelled
    page_columns = [TARGET_TABLE, "window_start", "window_end"]
    position_columns = [f"at_{i}" for i in range(len(fields))]
    position_exprs = [
        f"int(array_position(result_fields.label, {literal(field.label)}) - 1) AS {position}"
        for field, position in zip(fields, position_columns)
    ]
    value_exprs, invalid_conditions = [], ["false"]
    for field, position in zip(fields, position_columns):
        cell = f"get(cells, {position})"
        value_exprs.append(
            f"{typed_cell_sql(cell, field.type)} AS {quote_identifier(field.name)}"
        )
        invalid_conditions.append(
            f"{cell} IS NOT NULL AND {typed_cell_sql(cell, field.type)} IS NULL"
        )
    return (
        loadable_pages.selectExpr(*page_columns, "results", *position_exprs)
        .selectExpr(*page_columns, *position_columns, "explode(results) AS cells")
        .where("cells IS NOT NULL")
        .selectExpr(
            TARGET_TABLE,
            "window_start AS starttimestamp",
            "window_end AS endtimestamp",
            *value_exprs,
            f"size(array_remove(array({', '.join(invalid_conditions)}), false)) AS {INVALID_CELLS_COLUMN}",
        )
    )


def unpivot_cells(rows: DataFrame, layout: Layout) -> DataFrame:
    """Unpivot rows produced by `to_wide_rows` into one row per cell, with a value column per type.

    The output always follows `CELL_SCHEMA`, so tables of any layout can be analyzed together.
    """

    def build_cell_struct(field: Field) -> str:
        column = quote_identifier(field.name)
        value_exprs = [
            f"CAST({column if data_type == field.type else 'NULL'} AS {data_type}) AS {name}"
            for data_type, name in VALUE_COLUMNS.items()
        ]
        metadata_sql = (
            f"{literal(field.name)} AS column_name, {literal(field.label)} AS label"
        )
        return f"struct({metadata_sql}, {column} IS NOT NULL AS filled, {', '.join(value_exprs)})"

    if not layout.labelled:
        return empty_frame(rows.sparkSession, CELL_SCHEMA)
    unpivot_expr = (
        f"inline(array({', '.join(map(build_cell_struct, layout.labelled))}))"
    )
    return rows.selectExpr(*SEARCH_LAYOUT.names, unpivot_expr)
