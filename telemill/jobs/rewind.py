"""Re-export a time range of one application's metrics to pick up late-arriving values."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemill.errors import CommandError
from telemill.functions.text import cut
from telemill.functions.times import DAY_MS, MINUTE_MS, epoch_ms, in_period
from telemill.jobs.commands import parse_date, require_no_open_cycle
from telemill.jobs.control import read_control, store_control
from telemill.jobs.file_index import FileIndex
from telemill.jobs.loads import LoadReport, report_load
from telemill.layouts import DEFAULT_TABLES, METRIC, METRIC_LAYOUT
from telemill.operators import APPLICATION_KEY
from telemill.operators.control import METRIC_DATA, is_source, upsert_control
from telemill.operators.flatten import flatten_metrics, drop_placeholders
from telemill.operators.relational import filter_by_values
from telemill.plans.routes import ApplicationRouter
from telemill.plans.settings import Schedule
from telemill.sinks import Load, Selection, Target
from telemill.sources.landing import Landing

# The application key: (controller, application name).
Owner = tuple[str, str]


def reload_exported(
    target: Target, landing: Landing, app_key: Owner, date: str
) -> LoadReport:
    """Reload metrics exported since `date` using the export config. The last run is unchanged."""
    start_ms = parse_date(target.spark, date)
    router = ApplicationRouter(landing.export_config, landing.app_listing, target.names)
    app_config = _filter_by_owner(router.applications, app_key).first()
    control_df = read_control(target).where(is_source(*app_key, METRIC_DATA))
    last_run = control_df.agg(F.max("lastruntimestamp")).first()[0]
    if app_config is None or last_run is None or last_run <= start_ms:
        raise CommandError(f"no metrics of {app_key} have been exported since {date}")
    docs = router.metrics(
        FileIndex(landing, target).documents(METRIC, [(start_ms, last_run)])
    )
    table = router.stored_name(METRIC, app_config.metric_table)
    return _commit(
        target, _build_replacement_load(table, docs, app_key, start_ms, last_run)
    )


def rewind_metrics(
    target: Target,
    metric_docs: DataFrame,
    app_key: Owner,
    date: str,
    now: datetime,
    table: str = DEFAULT_TABLES[METRIC],
    schedule: Schedule = Schedule(),
) -> LoadReport:
    """Reset an application's last-run timestamp to `date` and export one window from there.

    The window's existing rows are replaced in a single commit to avoid duplicates, and the
    last-run timestamp then advances to the end of the window. Rerun this if it is interrupted.
    """
    start_ms = parse_date(target.spark, date)
    cutoff_ms = epoch_ms(now) - schedule.default_lag_minutes * MINUTE_MS
    end_ms = min(start_ms + schedule.max_days * DAY_MS, cutoff_ms)
    if end_ms <= start_ms:
        raise CommandError(f"there is nothing to export after {date}")
    require_no_open_cycle(target)
    replacement = _build_replacement_load(table, metric_docs, app_key, start_ms, end_ms)
    _set_last_run(target, app_key, start_ms)
    report = _commit(target, replacement)
    _set_last_run(target, app_key, end_ms)
    return report


def _build_replacement_load(
    table: str, docs: DataFrame, app_key: Owner, start_ms: int, end_ms: int
) -> Load:
    stale_selection = Selection(
        "controller = ? AND application = ? AND starttimeinmillis >= ? AND starttimeinmillis < ?",
        (*_resolve_stored_owner(docs, app_key), start_ms, end_ms),
        range(start_ms // DAY_MS, end_ms // DAY_MS + 1),
    )
    metrics_df = flatten_metrics(drop_placeholders(_filter_by_owner(docs, app_key)))
    replacement_df = metrics_df.where(in_period("starttimeinmillis", start_ms, end_ms))
    return Load.into(table, METRIC_LAYOUT, replacement_df, replaces=stale_selection)


def _commit(target: Target, replacement: Load) -> LoadReport:
    start_time = time.monotonic()
    rows_written = target.commit(replacement)
    return report_load(
        METRIC, start_time, rows_written, attempted=sum(rows_written.values())
    )


def _resolve_stored_owner(docs: DataFrame, app_key: Owner) -> Owner:
    """Truncate the key to the table's column sizes, raising if it collides with another key."""
    sizes = {column: METRIC_LAYOUT.field(column).size for column in APPLICATION_KEY}
    stored_key = tuple(name[:size] for name, size in zip(app_key, sizes.values()))
    if any(len(name) == size for name, size in zip(stored_key, sizes.values())):
        keys_df = docs.select(APPLICATION_KEY).distinct()
        truncated_df = keys_df.withColumns(
            {name: cut(name, size) for name, size in sizes.items()}
        )
        if _filter_by_owner(truncated_df, stored_key).count() > 1:
            raise CommandError(
                f"the stored rows of {app_key} can't be told from another's"
            )
    return stored_key


def _filter_by_owner(df: DataFrame, app_key: Owner) -> DataFrame:
    return filter_by_values(df, **dict(zip(APPLICATION_KEY, app_key)))


def _set_last_run(target: Target, app_key: Owner, last_run_ms: int) -> None:
    control_df = read_control(target)
    update_df = target.spark.sql(
        "VALUES (?, ?, ?, ?)", [*app_key, METRIC_DATA, last_run_ms]
    )
    store_control(
        target, upsert_control(control_df, update_df.toDF(*control_df.columns))
    )
