"""Read-only commands for inspecting loaded tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from telemill.functions.cells import VALUE_COLUMNS
from telemill.functions.sql import lookup_sql, quote_identifier
from telemill.functions.text import format_nulls
from telemill.layouts import (
    DEFAULT_TABLES,
    FAMILY_LAYOUTS,
    SEARCH,
    SEARCH_LAYOUT,
    TARGET_TABLE,
    Field,
    Layout,
    family_suffix,
)
from telemill.operators import APPLICATION_KEY
from telemill.operators.catalogue import to_catalogue_type
from telemill.operators.relational import union_all, filter_by_values
from telemill.operators.search_tables import CELL_SCHEMA, unpivot_cells
from telemill.operators.sql_text import query_tables, strip_shell_escapes
from telemill.plans.searches import resolve_searches
from telemill.plans.settings import get_accounts
from telemill.sinks import Target
from telemill.sources.landing import empty_frame, literal_frame
from telemill.sources.schemas import TABLE_SCHEMAS


def read_family(target: Target, family: str) -> DataFrame:
    """Read all tables of a family, returning `target_table` followed by the standard columns."""
    layout = FAMILY_LAYOUTS[family]
    table_names = _configured_names(target, family)
    df = target.read_together(list(table_names), layout)
    name_expr = lookup_sql(table_names, TARGET_TABLE) if table_names else TARGET_TABLE
    return df.selectExpr(f"{name_expr} AS target_table", *layout.names)


def row_times(target: Target, families: Sequence[str]) -> DataFrame:
    """Return the table, application key (if any) and time range of every row in `families`."""

    def select_time_ranges(family: str) -> DataFrame:
        start = FAMILY_LAYOUTS[family].time_ms
        end, key_columns = (
            ("unix_millis(endtimestamp)", [])
            if family == SEARCH
            else (start, APPLICATION_KEY)
        )
        return read_family(target, family).selectExpr(
            f"'{family}' AS family",
            "target_table",
            *key_columns,
            f"{start} start_ms",
            f"{end} end_ms",
        )

    return union_all(map(select_time_ranges, families))


def table_extents(
    target: Target, families: Sequence[str], *group_columns: str
) -> DataFrame:
    """Return row counts and time ranges for `families`, grouped by table and `group_columns`."""
    return (
        row_times(target, families)
        .groupBy("family", "target_table", *group_columns)
        .agg(
            count("*").alias("row_count"),
            F.min("start_ms").alias("oldest_ms"),
            F.max("end_ms").alias("newest_ms"),
        )
    )


def table_statistics(
    target: Target,
    config: DataFrame,
    controller: str | None = None,
    application: str | None = None,
) -> DataFrame:
    """Summarize the row counts and time ranges of the loaded tables.

    Metric, baseline and event tables produce one row per controller and application. Every
    configured search table produces one row per account, with a count of 0 if it doesn't exist yet.
    """
    controller_stats = table_extents(target, list(DEFAULT_TABLES), *APPLICATION_KEY)
    configured_searches = (
        resolve_searches(config, target.name_limit)
        .join(get_accounts(config).select("account", "host"), "account")
        .selectExpr(
            "search_table AS target_table",
            "host AS controller",
            "account AS application",
        )
        .distinct()
    )
    search_stats = configured_searches.join(
        table_extents(target, [SEARCH]), "target_table", "left"
    )
    statistics = union_all(
        [
            controller_stats.withColumn("table_type", lit("ControllerData")),
            search_stats.withColumn("table_type", lit("AnalyticsData")),
        ]
    ).selectExpr(
        "table_type",
        "target_table AS table_name",
        *APPLICATION_KEY,
        "coalesce(row_count, 0) AS row_count",
        "oldest_ms",
        "newest_ms",
    )
    return filter_by_values(statistics, controller=controller, application=application)


def column_catalogue(target: Target) -> DataFrame:
    """Return the target's columns as `target_columns`, for `audit_columns` and `plan_schema_changes`."""
    key_index = {"name": "primary key", "index_type": "NORMAL", "status": "VALID"}
    columns = [
        {
            "table_name": table,
            "ordinal": ordinal,
            "column_name": field.name,
            "declared_type": to_catalogue_type(field)
            + (f"({field.size})" if field.size else ""),
            "is_nullable": "NO" if field.required else "YES",
            "column_indexes": [key_index] if field.name in layout.key else [],
        }
        for table, layout in target.layouts().items()
        for ordinal, field in enumerate(layout.fields, start=1)
    ]
    return literal_frame(target.spark, TABLE_SCHEMAS["target_columns"], columns)


def count_rows(target: Target, tables: Sequence[str]) -> DataFrame:
    """Return each `table_name` with its `row_count`, which is null if the table doesn't exist."""

    def count_table_rows(table: str) -> DataFrame:
        if target.exists(table):
            return target.read(table).agg(lit(table), count("*"))
        return target.spark.sql("SELECT :name, CAST(NULL AS bigint)", {"name": table})

    return union_all(
        count_table_rows(table).toDF("table_name", "row_count") for table in tables
    )


def select_rows(target: Target, statement: str) -> DataFrame:
    """Run a Spark SQL query that references the target's tables by name.

    Backslashes used to shell-escape characters such as `*` are removed.
    """
    query = strip_shell_escapes(statement)
    referenced_tables = [
        table for table in target.table_names() if table.lower() in query.lower()
    ]
    return query_tables(
        target.spark, query, {table: target.read(table) for table in referenced_tables}
    )


def format_null_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Display nulls and null-like strings as `null` in the given string columns (default: all)."""
    # User queries may return duplicate column names, so columns are handled by position.
    positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    display_columns = [
        (
            format_nulls(alias)
            if dtype == "string" and (columns is None or name in columns)
            else alias
        )
        for alias, (name, dtype) in zip(positional_df.columns, df.dtypes)
    ]
    return positional_df.select(display_columns).toDF(*df.columns)


def read_by_label(target: Target, table: str, columns: Sequence[Field]) -> DataFrame:
    """Read a search table with a fixed schema: its window and `columns`, null for missing labels."""
    view_layout = SEARCH_LAYOUT.with_fields([*SEARCH_LAYOUT.fields, *columns])
    if not target.exists(table):
        return empty_frame(target.spark, view_layout.ddl)
    columns_by_label = {
        field.label: quote_identifier(field.name)
        for field in target.layout(table).labelled
    }
    select_exprs = [
        f"{columns_by_label.get(column.label, 'NULL')} AS {quote_identifier(column.name)}"
        for column in columns
    ]
    return view_layout.fit(
        target.read(table).selectExpr(*SEARCH_LAYOUT.names, *select_exprs)
    )


def search_rows_as_json(target: Target) -> DataFrame:
    """Return all search table rows as `target_table`, window and a JSON `result` of the rest."""

    def to_json_rows(df: DataFrame, layout: Layout) -> DataFrame:
        cells = struct(*(quote_identifier(field.name) for field in layout.labelled))
        result = to_json(cells, {"timeZone": "UTC"})
        return df.select(*SEARCH_LAYOUT.names, result.alias("result"))

    schema = f"{SEARCH_LAYOUT.ddl}, result string"
    return _union_search_tables(target, schema, to_json_rows)


def search_cells(target: Target) -> DataFrame:
    """Unpivot all search tables into cells (see `unpivot_cells`), each with its `target_table`."""
    return _union_search_tables(target, CELL_SCHEMA, unpivot_cells)


def search_column_statistics(target: Target) -> DataFrame:
    """Count rows, populated values and distinct values per labelled column of each search table."""
    columns = [
        {
            "target_table": name,
            "label": field.label,
            "ordinal": ordinal,
            "header": field.header,
        }
        for table, name in _configured_names(target, SEARCH).items()
        for ordinal, field in enumerate(target.layout(table).labelled, start=1)
    ]
    schema = "target_table string, label string, ordinal int, header string"
    columns_df = literal_frame(target.spark, schema, columns)
    value = when(col("filled"), struct(*VALUE_COLUMNS.values()))
    counts = (
        search_cells(target)
        .groupBy("target_table", "label")
        .agg(
            count("*").alias("row_count"),
            count_if("filled").alias("filled"),
            count_distinct(value).alias("distinct_values"),
        )
    )
    return columns_df.join(counts, ["target_table", "label"], "left").fillna(0)


def _configured_names(target: Target, family: str) -> dict[str, str]:
    """Map each stored table of a family to its name in the settings."""
    tables = (
        table for table, layout in target.layouts().items() if layout.family == family
    )
    return {table: table.removesuffix(family_suffix(family)) for table in tables}


def _union_search_tables(
    target: Target, schema: str, transform: Callable[[DataFrame, Layout], DataFrame]
) -> DataFrame:
    """Union all search tables after `transform`, which must produce `schema` for any layout."""
    dfs = [
        transform(target.read(table), target.layout(table)).withColumn(
            "target_table", lit(name)
        )
        for table, name in _configured_names(target, SEARCH).items()
    ]
    return union_all(
        [empty_frame(target.spark, f"target_table string, {schema}"), *dfs]
    )
