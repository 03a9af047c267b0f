"""Load search result pages, with automatic table creation and schema evolution."""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, when

from telemill.functions.cells import TEXT_TYPE
from telemill.jobs.cuts import TruncationMonitor
from telemill.jobs.loads import Audit, LoadReport, report_load
from telemill.layouts import (
    SEARCH,
    SEARCH_LAYOUT,
    SEARCH_TEXT_SIZE,
    TARGET_TABLE,
    Field,
    Layout,
)
from telemill.operators.search_pages import (
    get_error_pages,
    is_loadable,
    result_row_count,
)
from telemill.operators.search_tables import (
    INVALID_CELLS_COLUMN,
    find_new_columns,
    to_wide_rows,
)
from telemill.runtime.counters import observe_metrics
from telemill.runtime.scratch import PartitionedDataset, scratch_scope
from telemill.runtime.sizing import collect_bounded
from telemill.sinks import Load, Marks, Target
from telemill.table_names import SEARCH_ERRORS, resolve_table_name_collision


@dataclass(frozen=True)
class ColumnRules:
    """Rules for mapping a result field's label to a new column.

    `reserved` is an array of words that cannot be used as column names. A column takes the type
    declared by the first occurrence of its field, unless `types` overrides it for that label.
    With `all_text`, every column stores the raw cell text.
    """

    reserved: Column | None = None
    types: Mapping[str, str] = field(default_factory=dict)
    all_text: bool = False

    def field_for(self, column: Row) -> Field:
        data_type = (
            TEXT_TYPE
            if self.all_text
            else self.types.get(column.label, column.column_type)
        )
        size = SEARCH_TEXT_SIZE if data_type == TEXT_TYPE else None
        return Field(column.column_name, data_type, size, label=column.label)


def load_searches(
    target: Target,
    pages: DataFrame,
    rules: ColumnRules = ColumnRules(),
    *,
    marks: Marks | None = None,
    also: Sequence[Load] = (),
    audit: Audit | None = None,
) -> LoadReport:
    """Append the rows of routed pages to their target tables, and error pages to the error table.

    Each table has its own schema and needs a separate write, so the pages are read once and
    staged, partitioned by table.
    """
    start_time = time.monotonic()
    stored_name = resolve_table_name_collision(
        col(TARGET_TABLE), SEARCH, target.names.taken
    )
    pages = pages.withColumn(TARGET_TABLE, stored_name)
    is_error = col("error_text").isNotNull()
    destination = when(is_error, SEARCH_ERRORS).otherwise(col(TARGET_TABLE))
    loads, table_stats, monitors = [], [], []
    with scratch_scope():
        filtered_df = pages.where(is_error | is_loadable())
        filtered_df, observed = observe_metrics(
            filtered_df, tables=f"collect_set({TARGET_TABLE})"
        )
        staged = PartitionedDataset(filtered_df, destination)
        layouts = _infer_layouts(target, observed["tables"], staged.all(), rules)
        for table, layout in layouts.items():
            df = to_wide_rows(staged[table], layout)
            invalid_count = f"coalesce(sum({INVALID_CELLS_COLUMN}), 0)"
            monitor = TruncationMonitor(target, layout, [table])
            df, stats = observe_metrics(
                df, attempted="count(*)", unfit=invalid_count, **monitor.aggregates()
            )
            loads.append(Load(df, {table: layout}))
            table_stats.append(stats)
            monitors.append(monitor)
        if audit:
            loads.append(audit.tally(staged.all().where(~is_error), result_row_count()))
        error_load = Load.of(SEARCH_ERRORS, get_error_pages(staged[SEARCH_ERRORS]))
        rows_written = target.commit(*loads, error_load, *also, marks=marks)
        return report_load(
            SEARCH,
            start_time,
            {table: rows_written[table] for table in layouts},
            attempted=sum(stats["attempted"] for stats in table_stats),
            cuts=[
                truncation
                for monitor, stats in zip(monitors, table_stats)
                for truncation in monitor.cuts(stats)
            ],
            unfit_cells=sum(stats["unfit"] for stats in table_stats),
            error_pages=rows_written[SEARCH_ERRORS],
        )


def _infer_layouts(
    target: Target, tables: Sequence[str], pages: DataFrame, rules: ColumnRules
) -> dict[str, Layout]:
    """Return each table's existing or default layout, extended with a column per new label."""
    if target.keeps_cells_as_text:
        rules = replace(rules, all_text=True)
    existing = {table: target.layout(table) for table in tables if target.exists(table)}
    reserved = (
        array().cast("array<string>") if rules.reserved is None else rules.reserved
    )
    new_columns_df = find_new_columns(pages, existing, reserved, target.name_limit)
    layouts: dict[str, Layout] = {}
    for column in sorted(
        collect_bounded(new_columns_df, "search columns"), key=_table_and_ordinal
    ):
        table = column[TARGET_TABLE]
        layout = layouts.setdefault(table, existing.get(table, SEARCH_LAYOUT))
        if column.label is not None:
            layouts[table] = layout.evolved_for(
                replace(layout, fields=(rules.field_for(column),))
            )
    return layouts


def _table_and_ordinal(column: Row) -> tuple[str, int]:
    return column[TARGET_TABLE], column.ordinal or 0
