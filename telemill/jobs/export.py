"""Export job: plan each source's window, load its data, then advance its control table watermark.

A cycle persists its windows first, and each family commits its rows together with the cycle
number. If interrupted at any point, the next run resumes the open cycle, loads only the missing
families for the same windows, and only then advances the control table.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, unix_millis

from telemill.errors import TelemillError
from telemill.functions import ColumnOrName, is_true
from telemill.functions.times import epoch_ms, in_period, ms_to_timestamp
from telemill.jobs.control import read_control, store_control
from telemill.jobs.file_index import FileIndex, Period, reaches_window
from telemill.jobs.loads import (
    Audit,
    LoadReport,
    load_baselines,
    load_events,
    load_metrics,
)
from telemill.jobs.preflight import check_settings
from telemill.jobs.search_load import ColumnRules, load_searches
from telemill.layouts import (
    BASELINE,
    CONTROL_LAYOUT,
    EVENT,
    FAMILIES,
    METRIC,
    SEARCH,
    Field,
)
from telemill.operators import APPLICATION_KEY
from telemill.operators.control import (
    EVENT_DATA,
    METRIC_DATA,
    SEARCH_DATA,
    SOURCE_KEY_COLUMNS,
    upsert_control,
)
from telemill.operators.flatten import with_metric_names
from telemill.operators.relational import join_lookup, union_all
from telemill.operators.search_pages import SEARCH_KEY
from telemill.plans.settings import Schedule, reserved_words
from telemill.plans.windows import get_export_sources, plan_windows
from telemill.runtime.counters import observe_metrics
from telemill.runtime.parallel import run_concurrently
from telemill.runtime.scratch import materialize, scratch_scope
from telemill.sinks import Load, Target
from telemill.sources.landing import Landing, empty_frame
from telemill.table_names import LOAD_HISTORY, SEARCH_PROGRESS, WINDOWS_TABLE

log = logging.getLogger(__name__)

# Baselines use the same windows as their metrics.
DATATYPES = {
    METRIC: METRIC_DATA,
    BASELINE: METRIC_DATA,
    EVENT: EVENT_DATA,
    SEARCH: SEARCH_DATA,
}

WINDOWS_LAYOUT = CONTROL_LAYOUT.with_fields(
    [
        *map(CONTROL_LAYOUT.field, SOURCE_KEY_COLUMNS),
        Field("start_ms", "bigint"),
        Field("end_ms", "bigint"),
    ]
)
HISTORY_COLUMNS = """controller string, application string, datatype string, round_no int,
    family string, event_type string, row_count bigint"""

_PLANNED_MARKER = "export/planned/{}"
_LOADED_MARKER = "export/loaded/{}"
_FINISHED_MARKER = "export/finished"


@dataclass(frozen=True)
class Cycle:
    """One export pass over all sources. `periods` maps each datatype to the time ranges to load."""

    number: int
    families: tuple[str, ...]
    windows: DataFrame
    periods: Mapping[str, Sequence[Period]]


@dataclass(frozen=True)
class ExportReport:
    cycle: Cycle
    loads: Mapping[str, LoadReport]


def run_export(
    config: DataFrame,
    landing: Landing,
    target: Target,
    now: datetime,
    schedule: Schedule = Schedule(),
    families: Sequence[str] = FAMILIES,
) -> ExportReport | None:
    """Run one cycle, or resume an interrupted one. Return None if no source is due.

    Metrics and baselines share a control row, so including only one of them in `families`
    permanently skips the other for these windows.
    """
    return Exporter(config, landing, target, schedule).run(now, families)


def export_periodically(
    exporter_factory: Callable[[], Exporter],
    poll_minutes: float = Schedule.poll_minutes,
) -> Iterator[Mapping[str, LoadReport]]:
    """Run a cycle every `poll_minutes` with the latest settings, and yield its load reports.

    A failed cycle is logged and resumed on the next run.
    """
    while True:
        report = None
        try:
            with scratch_scope():
                exporter = exporter_factory()
                report = exporter.run(datetime.now(timezone.utc))
                exporter.clean_up()
        except (Py4JJavaError, PySparkException, TelemillError):
            log.exception("the export failed; trying again in %s minutes", poll_minutes)
        yield report.loads if report else {}
        time.sleep(poll_minutes * 60)


def load_history(target: Target) -> DataFrame:
    """Return the row counts of audited exports by source, cycle, family and (for events) type."""
    if target.exists(LOAD_HISTORY):
        return target.read(LOAD_HISTORY)
    return empty_frame(target.spark, HISTORY_COLUMNS)


def rows_per_window(target: Target, cycles: Sequence[Cycle]) -> DataFrame:
    """Return the `rows_loaded` and `baseline_rows` counts per window of the audited `cycles`."""
    window_key = [*SOURCE_KEY_COLUMNS, "round_no"]
    empty_df = empty_frame(target.spark, f"round_no int, {WINDOWS_LAYOUT.ddl}")
    cycle_windows = [
        cycle.windows.withColumn("round_no", lit(cycle.number)) for cycle in cycles
    ]
    windows = union_all([empty_df, *cycle_windows]).select(
        *window_key, "start_ms", "end_ms"
    )
    counts = load_history(target).groupBy(window_key)
    counts = counts.agg(
        expr(f"sum(row_count) FILTER (WHERE family <> '{BASELINE}') AS rows_loaded"),
        expr(f"sum(row_count) FILTER (WHERE family = '{BASELINE}') AS baseline_rows"),
    )
    return windows.join(counts, window_key, "left").fillna(0)


def unfinished_families(target: Target) -> tuple[str, ...]:
    """Return the families planned for the unfinished cycle, if there is one."""
    marks = target.marks()
    cycle_no = marks.get(_FINISHED_MARKER, 0) + 1
    return tuple(
        family
        for family in FAMILIES
        if marks.get(_PLANNED_MARKER.format(family)) == cycle_no
    )


class Exporter:
    """Exports landed data to a target, using settings that are validated and resolved once.

    See `check_settings` for `skip_refused`. With `audit`, loads report truncation per table and
    append to `load_history`, which costs a second pass over a few columns of their rows.
    """

    def __init__(
        self,
        config: DataFrame,
        landing: Landing,
        target: Target,
        schedule: Schedule = Schedule(),
        *,
        skip_refused: bool = False,
        audit: bool = False,
    ):
        self._config = config
        self._landing = landing
        self._target = target
        self._schedule = schedule
        self._audited = audit
        self._settings = check_settings(
            config, landing.app_listing, target, skip_refused
        )
        self._routes = self._settings.routes
        self._files = FileIndex(landing, target)

    def run(
        self, now: datetime, families: Sequence[str] = FAMILIES
    ) -> ExportReport | None:
        """See `run_export`."""
        cycle = self.open_cycle(now, families)
        if cycle is None:
            return None
        load_tasks = [partial(self.load, cycle, family) for family in cycle.families]
        reports = run_concurrently(self._target.spark, load_tasks)
        self._close(cycle)
        return ExportReport(cycle, dict(zip(cycle.families, reports)))

    def catch_up(self, now: datetime) -> list[ExportReport]:
        """Run cycles until every source is up to date."""
        return list(iter(partial(self.run, now), None))

    def clean_up(self) -> None:
        """Compact the small files left by repeated cycles and vacuum the obsolete ones."""
        self._target.tidy()
        self._target.vacuum()

    def open_cycle(
        self, now: datetime, families: Sequence[str] = FAMILIES
    ) -> Cycle | None:
        """Return the interrupted cycle with its stored windows, or plan a new one."""
        families = unfinished_families(self._target) or families
        if EVENT in families:
            self._settings.require_event_catalogue()
        tasks = [
            partial(self._plan, now, families),
            partial(self._files.refresh, families),
        ]
        return run_concurrently(self._target.spark, tasks)[0]

    def load(self, cycle: Cycle, family: str) -> LoadReport:
        """Commit one family's rows for the cycle, unless they are already committed."""
        marks = {_LOADED_MARKER.format(family): cycle.number}
        if DATATYPES[family] not in cycle.periods or self._target.has_reached(marks):
            return LoadReport(family)
        docs = self._documents(family, cycle)
        options = {
            "marks": marks,
            "audit": _build_audit(cycle, family) if self._audited else None,
        }
        if family == SEARCH:
            rules = ColumnRules(reserved_words(self._config))
            return load_searches(self._target, docs, rules, **options)
        tables = self._routes.tables(family)
        if family == EVENT:
            return load_events(self._target, docs, tables, **options)
        if family == BASELINE:
            window_filter = _in_window("starttimeinmillis")
            return load_baselines(
                self._target, docs, tables, due=window_filter, **options
            )
        window_filter = _in_window(
            coalesce("starttimeinmillis", unix_millis("fetched_at"))
        )
        return load_metrics(self._target, docs, tables, due=window_filter, **options)

    def _plan(self, now: datetime, families: Sequence[str]) -> Cycle | None:
        cycle_no = self._target.marks().get(_FINISHED_MARKER, 0) + 1
        if unfinished_families(self._target):
            log.info("resuming export cycle %d", cycle_no)
            return _staged_cycle(cycle_no, families, self._target.read(WINDOWS_TABLE))
        sources = get_export_sources(self._routes.applications, self._config).where(
            col("datatype").isin([DATATYPES[family] for family in families])
        )
        windows = plan_windows(
            sources, read_control(self._target), epoch_ms(now), self._schedule
        )
        cycle = _staged_cycle(cycle_no, families, windows)
        if not cycle.periods:
            return None
        self._target.commit(
            Load.overwriting(WINDOWS_TABLE, WINDOWS_LAYOUT, cycle.windows),
            marks={_PLANNED_MARKER.format(family): cycle_no for family in families},
        )
        return cycle

    def _close(self, cycle: Cycle) -> None:
        watermarks = cycle.windows.selectExpr(
            *SOURCE_KEY_COLUMNS, "end_ms AS lastruntimestamp"
        )
        updated_control = upsert_control(read_control(self._target), watermarks)
        store_control(
            self._target, updated_control, marks={_FINISHED_MARKER: cycle.number}
        )

    def _documents(self, family: str, cycle: Cycle) -> DataFrame:
        """Join a family's routed documents to their source's window and keep those overlapping it."""
        periods = cycle.periods[DATATYPES[family]]
        windows = cycle.windows.where(col("datatype") == DATATYPES[family])
        landed = self._files.documents(family, periods)
        # Literal bounds let Parquet predicate pushdown skip events and pages that no window needs.
        start = lit(periods[0][0])
        end = lit(periods[-1][1])

        def match_windows(docs: DataFrame) -> DataFrame:
            return join_lookup(docs, windows, APPLICATION_KEY, "doc_id").where(
                reaches_window(family)
            )

        if family == METRIC:
            return match_windows(self._routes.metrics(landed))
        if family == BASELINE:
            baseline_docs = match_windows(
                self._routes.baselines(landed, self._landing.baseline_defs)
            )
            return with_metric_names(
                baseline_docs, self._routes.series(self._files.naming_documents())
            )
        if family == EVENT:
            return match_windows(
                self._routes.events(landed.where(in_period("event_time", start, end)))
            )
        landed = landed.where(
            in_period("window_start", ms_to_timestamp(start), ms_to_timestamp(end))
        )
        pages = self._not_searched_yet(
            self._routes.searches(landed, self._target.name_limit)
        )
        account_windows = windows.withColumn("account", col("application"))
        return join_lookup(pages, account_windows, ["account"], "page_id").where(
            reaches_window(SEARCH)
        )

    def _not_searched_yet(self, pages: DataFrame) -> DataFrame:
        """Exclude pages in periods that `run_searches` loaded ahead of their account's watermark."""
        if not self._target.exists(SEARCH_PROGRESS):
            return pages
        progress = self._target.read(SEARCH_PROGRESS)
        is_loaded = in_period(
            unix_millis("window_start"), col("from_ms"), col("done_ms")
        )
        return join_lookup(pages, progress, SEARCH_KEY, "page_id", "left").where(
            ~is_true(is_loaded)
        )


def _in_window(time_ms: ColumnOrName) -> Column:
    return in_period(time_ms, col("start_ms"), col("end_ms"))


def _build_audit(cycle: Cycle, family: str) -> Audit:
    event_type = "event_type" if family == EVENT else "string(NULL) AS event_type"
    keys = [
        *SOURCE_KEY_COLUMNS,
        f"{cycle.number} AS round_no",
        f"'{family}' AS family",
        event_type,
    ]
    return Audit(LOAD_HISTORY, keys)


def _staged_cycle(cycle_no: int, families: Sequence[str], windows: DataFrame) -> Cycle:
    bounds_sql = (
        "sort_array(collect_set(if(datatype = '{}', array(start_ms, end_ms), NULL)))"
    )
    windows, observed = observe_metrics(
        windows,
        **{datatype: bounds_sql.format(datatype) for datatype in DATATYPES.values()},
    )
    windows = materialize(windows)
    periods = {
        datatype: _merge_windows(bounds)
        for datatype, bounds in observed.values.items()
        if bounds
    }
    return Cycle(cycle_no, tuple(families), windows, periods)


def _merge_windows(windows: Sequence[Period]) -> list[Period]:
    """Merge adjacent or overlapping windows. The input must be sorted."""
    periods: list[Period] = []
    for start, end in windows:
        if periods and start <= periods[-1][1]:
            periods[-1] = (periods[-1][0], max(end, periods[-1][1]))
        else:
            periods.append((start, end))
    return periods
