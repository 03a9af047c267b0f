"""Maintenance commands for the loaded tables and the control table.

Each command validates its arguments before making changes and supports all target types.
"""

from __future__ import annotations

import logging
import re
import sys
from collections.abc import Mapping, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, when

from telemill.errors import CommandError
from telemill.functions.times import (
    COMMAND_DATE_FORMAT,
    DAY_MS,
    parse_command_date,
    utc_datetime,
)
from telemill.jobs.control import read_control, store_control
from telemill.jobs.export import unfinished_families
from telemill.layouts import SEARCH, SEARCH_LAYOUT, Layout
from telemill.operators.control import is_source
from telemill.operators.sql_text import (
    normalize_statement,
    mask_nested_sql,
    strip_shell_escapes,
)
from telemill.runtime.parallel import run_concurrently
from telemill.sinks import Selection, Target, Warehouse
from telemill.sinks.warehouse import TARGET_FILE_BYTES, CompactionResult

log = logging.getLogger(__name__)

PURGE_COMPARISONS = {"older": "<", "newer": ">"}

# Matches the top-level structure of UPDATE, DELETE and DROP TABLE statements.
# Values and conditions are parsed by the target.
_STATEMENT_PATTERN = re.compile(
    r"""(?isx) (?P<verb>update|delete(?=\s+from\s)|drop(?=\s+table\s)) (\s+(from|table))?
    \s+(?P<table>\S+) (\s+set\b(?P<assignments>.+?))? (\s*\bwhere\b(?P<condition>.+))?"""
)
_SUPPORTED_STATEMENTS = (
    "update T set C = V, ... [where ...], delete from T [where ...] or drop table T"
)


def parse_date(spark: SparkSession, text: str) -> int:
    """Parse a date in `COMMAND_DATE_FORMAT` to epoch milliseconds."""
    date_df = spark.sql("VALUES (:text) AS command(date)", {"text": text})
    [(ms,)] = date_df.select(parse_command_date("date")).collect()
    if ms is None:
        raise CommandError(f"{text!r} is not a date of the form {COMMAND_DATE_FORMAT}")
    return ms


def purge(target: Target, table: str, direction: str, date: str) -> int:
    """Delete rows strictly `older` or `newer` than `date` and return the deleted row count.

    A search row is deleted if either bound of its window is beyond the cutoff.
    """
    [purged_count] = purge_tables(target, [table], direction, date).values()
    return purged_count


def purge_tables(
    target: Target, tables: Sequence[str], direction: str, date: str
) -> dict[str, int]:
    """Purge multiple tables concurrently and return the deleted row count per table."""
    if direction.lower() not in PURGE_COMPARISONS:
        raise CommandError(
            f"the direction must be 'older' or 'newer', not {direction!r}"
        )
    cutoff_ms = parse_date(target.spark, date)
    layouts = {table: target.layout(table) for table in map(target.find, tables)}
    if tables_without_time := [
        table for table, layout in layouts.items() if layout.time is None
    ]:
        raise CommandError(
            f"the rows of {tables_without_time} have no time to purge by"
        )
    delete_tasks = [
        partial(
            target.delete,
            table,
            _build_purge_selection(layout, direction.lower(), cutoff_ms),
        )
        for table, layout in layouts.items()
    ]
    purged_counts = dict(zip(layouts, run_concurrently(target.spark, delete_tasks)))
    target.vacuum()
    log.info("purged rows: %s", purged_counts)
    return purged_counts


def execute(target: Target, statement: str) -> int:
    """Run an `update`, `delete` or `drop table` statement; return the matched or dropped row count.

    Shell escape backslashes are stripped. A statement that fails for any reason leaves the target
    unchanged and raises a `CommandError` describing the cause.
    """
    statement = normalize_statement(strip_shell_escapes(statement))
    match = _STATEMENT_PATTERN.fullmatch(mask_nested_sql(statement))
    if match is None:
        raise CommandError(f"write: {_SUPPORTED_STATEMENTS}")
    table, assignments, condition = (
        statement[slice(*match.span(group))] or None
        for group in ("table", "assignments", "condition")
    )
    operation = match["verb"].lower()
    table = table.strip('`"')
    try:
        if operation == "update" and assignments:
            return update_rows(
                target, table, condition, _parse_assignments(assignments)
            )
        if operation == "delete" and not assignments:
            return delete_rows(target, table, condition)
        if operation == "drop" and not assignments and not condition:
            return drop_table(target, table)
    except (PySparkException, Py4JJavaError) as error:
        raise CommandError(f"{statement!r} failed: {error}") from error
    raise CommandError(f"write: {_SUPPORTED_STATEMENTS}")


def delete_rows(target: Target, table: str, condition: str | None) -> int:
    """Delete rows matching a SQL condition (all rows if None) and return the deleted row count."""
    deleted_count = target.delete(target.find(table), Selection(condition))
    target.vacuum()
    log.info("deleted %d rows from %s", deleted_count, table)
    return deleted_count


def update_rows(
    target: Target, table: str, condition: str | None, assignments: Mapping[str, str]
) -> int:
    """Apply SQL assignments to rows matching `condition` (all if None) and return the row count."""
    table = target.find(table)
    values = {column.lower(): value for column, value in assignments.items()}
    unknown_columns = sorted(values.keys() - set(target.layout(table).names))
    if unknown_columns or not values:
        raise CommandError(
            f"an update must set columns of {table!r}; it has no {unknown_columns}"
        )
    updated_count = target.update(table, Selection(condition), values)
    target.vacuum()
    log.info("updated %d rows of %s", updated_count, table)
    return updated_count


def drop_table(target: Target, table: str) -> int:
    """Drop a table and return the number of rows it contained."""
    table = target.find(table)
    row_count = target.read(table).count()
    target.drop(table)
    log.info("dropped %s with %d rows", table, row_count)
    return row_count


def compact_table(
    warehouse: Warehouse, table: str, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact a table's small files to about `file_bytes` each, then vacuum the replaced files."""
    result = warehouse.compact(warehouse.find(table), file_bytes)
    warehouse.vacuum()
    log.info("compacted %s: %s", table, result)
    return result


def set_last_run(
    target: Target, date: str, controller: str, application: str, datatype: str
) -> int:
    """Set a source's last-run timestamp in the control table and return the matched row count.

    The next export appends from that timestamp; use `rewind_metrics` to replace rows instead.
    """
    if not (controller and application and datatype):
        raise CommandError(
            "setting the last run needs a controller, an application and a datatype"
        )
    last_run_ms = parse_date(target.spark, date)
    require_no_open_cycle(target)
    control = read_control(target)
    source_filter = is_source(controller, application, datatype)
    matched_count = control.where(source_filter).count()
    if matched_count:
        new_last_run = when(source_filter, last_run_ms).otherwise(
            col("lastruntimestamp")
        )
        store_control(target, control.withColumn("lastruntimestamp", new_last_run))
    log.info("set the last run of %d control rows to %s", matched_count, date)
    return matched_count


def require_no_open_cycle(target: Target) -> None:
    """Raise if an export is unfinished, since resuming it would overwrite control table changes."""
    if unfinished_families(target):
        raise CommandError(
            "an export was interrupted; run it again before moving a last run"
        )


def _parse_assignments(assignments: str) -> dict[str, str]:
    values = {}
    for match in re.finditer("[^,]+", mask_nested_sql(assignments)):
        column, _, value = assignments[slice(*match.span())].partition("=")
        column = column.strip().strip('`"').lower()
        if not value.strip() or column in values:
            raise CommandError(f"{column!r} needs exactly one value")
        values[column] = value.strip()
    return values


def _build_purge_selection(layout: Layout, direction: str, cutoff_ms: int) -> Selection:
    time_columns = SEARCH_LAYOUT.names if layout.family == SEARCH else [layout.time]
    cutoff = (
        utc_datetime(cutoff_ms)
        if layout.field(layout.time).type == "timestamp"
        else cutoff_ms
    )
    cutoff_day = cutoff_ms // DAY_MS
    day_range = (
        range(-sys.maxsize, cutoff_day + 1)
        if direction == "older"
        else range(cutoff_day, sys.maxsize)
    )
    return Selection(
        " OR ".join(
            f"{column} {PURGE_COMPARISONS[direction]} ?" for column in time_columns
        ),
        (cutoff,) * len(time_columns),
        day_range if len(time_columns) == 1 else None,
    )
