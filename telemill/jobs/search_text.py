"""Run the configured searches over landed records instead of loading the service's responses."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    least,
    lit,
    struct,
    timestamp_millis,
    to_json,
    unix_millis,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StructType,
    TimestampType,
)

from telemill.errors import SettingsError
from telemill.functions.times import (
    DAY_MS,
    epoch_ms,
    in_period,
    ms_to_timestamp,
    format_iso_instant,
    utc_datetime,
)
from telemill.jobs.commands import require_no_open_cycle
from telemill.jobs.control import read_control, build_control_overwrite
from telemill.jobs.loads import LoadReport
from telemill.jobs.search_load import ColumnRules, load_searches
from telemill.layouts import TARGET_TABLE, Layout
from telemill.operators.control import SOURCE_KEY_COLUMNS, upsert_control
from telemill.operators.relational import join_lookup, union_all
from telemill.operators.search_pages import SEARCH_KEY
from telemill.operators.sql_text import has_order_by, contains_identifier, run_search
from telemill.plans.searches import resolve_searches
from telemill.plans.settings import Schedule, reserved_words
from telemill.plans.windows import get_account_sources, get_backlog_ranges
from telemill.runtime.scratch import PartitionedDataset, materialize, scratch_scope
from telemill.runtime.sizing import collect_bounded
from telemill.sinks import Load, Target
from telemill.sources.landing import empty_frame, literal_frame
from telemill.sources.schemas import TABLE_SCHEMAS
from telemill.table_names import SEARCH_PROGRESS

log = logging.getLogger(__name__)

# The search key: (account, search name).
SearchName = tuple[str, str]

_ROUTED_PAGES_SCHEMA = f"{TABLE_SCHEMAS['search_pages']}, {TARGET_TABLE} string"
_SEARCH_NAME_SCHEMA = "account string, search_name string"


@dataclass(frozen=True)
class SearchRun:
    """The outcome of running all searches.

    `skipped` lists searches whose input tables were not provided, `failed` maps each invalid
    search to its error, and `over_limit` counts the result rows dropped by each configured limit.
    """

    load: LoadReport
    skipped: list[SearchName]
    failed: dict[SearchName, str]
    over_limit: dict[SearchName, int]


def run_searches(
    config: DataFrame,
    source_tables: Mapping[str, DataFrame],
    target: Target,
    now: datetime,
    schedule: Schedule = Schedule(),
) -> SearchRun:
    """Run each search over its next window and append the results to its table.

    `source_tables` maps queryable names to DataFrames with `account` and `event_timestamp`
    columns; identical rows are deduplicated. A search that cannot run stays due without blocking
    the others: the account's control row advances only as far as its least advanced search, and
    a separate table tracks per-search progress.
    """
    require_no_open_cycle(target)
    spark = target.spark
    with scratch_scope():
        plan = materialize(_plan_searches(config, target, epoch_ms(now), schedule))
        due_searches = sorted(
            collect_bounded(plan.where("end_ms > start_ms"), "searches")
        )
        staged = {
            name: _split_by_account(df, plan)
            for name, df in source_tables.items()
            if any(
                contains_identifier(search.query_text, name) for search in due_searches
            )
        }
        pages = {}
        skipped = []
        failed = {}
        over_limit = {}
        for search in due_searches:
            name = (search.account, search.search_name)
            try:
                result_df = run_search(
                    spark, search.query_text, _filter_to_window(staged, search)
                )
                result_df, excess_count = _apply_limit(result_df, search)
            except (AnalysisException, SettingsError) as error:
                log.warning("search %r of %s stays due: %s", name[1], name[0], error)
                if "TABLE_OR_VIEW_NOT_FOUND" in str(error):
                    skipped.append(name)
                else:
                    failed[name] = str(error)
                continue
            pages[name] = _result_pages(result_df, search, number=len(pages))
            if excess_count:
                over_limit[name] = excess_count
                log.warning(
                    "search %r of %s: %d rows exceed its limit",
                    name[1],
                    name[0],
                    excess_count,
                )
        report = load_searches(
            target,
            union_all([empty_frame(spark, _ROUTED_PAGES_SCHEMA), *pages.values()]),
            ColumnRules(reserved_words(config)),
            also=_build_progress_loads(target, plan, list(pages)),
        )
    return SearchRun(report, skipped, failed, over_limit)


def _plan_searches(
    config: DataFrame, target: Target, now_ms: int, schedule: Schedule
) -> DataFrame:
    """Return the searches of accounts with a backlog, each with its own (possibly empty) window."""
    progress_df = empty_frame(
        target.spark, f"{_SEARCH_NAME_SCHEMA}, from_ms bigint, done_ms bigint"
    )
    if target.exists(SEARCH_PROGRESS):
        progress_df = target.read(SEARCH_PROGRESS)
    backlog_df = get_backlog_ranges(
        get_account_sources(config), read_control(target), now_ms, schedule
    )
    # Saved progress is relative to the account's last run, so rewinding the account invalidates it.
    start = expr("if(from_ms <= start_ms, greatest(done_ms, start_ms), start_ms)")
    return (
        resolve_searches(config, target.name_limit)
        .join(backlog_df.withColumn("account", col("application")), "account")
        .join(progress_df, SEARCH_KEY, "left")
        .withColumn("start_ms", start)
        .withColumn(
            "end_ms", least("end_ms", col("start_ms") + schedule.max_days * DAY_MS)
        )
        .drop("from_ms", "done_ms")
    )


def _build_progress_loads(
    target: Target, plan: DataFrame, completed: Sequence[SearchName]
) -> list[Load]:
    completed_df = literal_frame(
        target.spark,
        _SEARCH_NAME_SCHEMA,
        [dict(zip(SEARCH_KEY, name)) for name in completed],
    )
    status_df = (
        plan.join(completed_df.withColumn("ran", lit(True)), SEARCH_KEY, "left")
        .withColumn("done_ms", expr("if(ran, end_ms, start_ms)"))
        .withColumn("from_ms", F.min("done_ms").over(Window.partitionBy("account")))
    )
    last_runs_df = status_df.selectExpr(
        *SOURCE_KEY_COLUMNS, "from_ms AS lastruntimestamp"
    ).distinct()
    progress_df = status_df.where("done_ms > from_ms").select(
        *SEARCH_KEY, "from_ms", "done_ms"
    )
    if target.exists(SEARCH_PROGRESS):
        progress_df = progress_df.union(
            target.read(SEARCH_PROGRESS).join(plan, SEARCH_KEY, "left_anti")
        )
    return [
        build_control_overwrite(
            target, upsert_control(read_control(target), last_runs_df)
        ),
        Load.overwriting(SEARCH_PROGRESS, Layout.like(progress_df), progress_df),
    ]


def _split_by_account(df: DataFrame, plan: DataFrame) -> PartitionedDataset:
    """Partition the distinct in-window records by account, in a single pass for all searches."""
    bounds_df = plan.groupBy("account").agg(
        ms_to_timestamp(F.min("start_ms")).alias("_start"),
        ms_to_timestamp(F.max("end_ms")).alias("_end"),
    )
    recent_df = df.where(
        col("event_timestamp") >= bounds_df.agg(F.min("_start")).scalar()
    )
    in_window_df = join_lookup(
        recent_df, bounds_df, ["account"], spread_by="event_timestamp"
    ).where(in_period("event_timestamp", col("_start"), col("_end")))
    return PartitionedDataset(
        in_window_df.select(df.columns).distinct(), "account", mixed=False
    )


def _filter_to_window(
    staged: Mapping[str, PartitionedDataset], search: Row
) -> dict[str, DataFrame]:
    start, end = (lit(utc_datetime(ms)) for ms in (search.start_ms, search.end_ms))
    in_window = in_period("event_timestamp", start, end)
    return {
        name: dataset[search.account].where(in_window)
        for name, dataset in staged.items()
    }


def _apply_limit(result_df: DataFrame, search: Row) -> tuple[DataFrame, int]:
    """Apply the search's configured limit, if any, and return the rows and the number dropped."""
    limit = search.configured_limit or 0
    excess_count = result_df.count() - limit if limit > 0 else 0
    if excess_count <= 0:
        return result_df, 0
    df = result_df.toDF(*(f"cell_{i}" for i in range(len(result_df.columns))))
    # Sort to make the limit deterministic.
    df = df if has_order_by(search.query_text) else df.orderBy(df.columns)
    return df.limit(limit).toDF(*result_df.columns), excess_count


def _result_pages(result_df: DataFrame, search: Row, number: int) -> DataFrame:
    """Convert a search result to the service's page format, so both share the same load path."""
    positional_df = result_df.toDF(
        *(f"cell_{i}" for i in range(len(result_df.columns)))
    )
    types, cells = zip(
        *(_as_cell(col(c.name), c.dataType) for c in positional_df.schema)
    )
    fields = [
        struct(lit(label).alias("label"), lit(field_type).alias("type"))
        for label, field_type in zip(result_df.columns, types)
    ]
    return positional_df.select(
        lit(number).alias("page_id"),
        lit(search.search_table).alias(TARGET_TABLE),
        timestamp_millis(lit(search.start_ms)).alias("window_start"),
        timestamp_millis(lit(search.end_ms)).alias("window_end"),
        lit(False).alias("scroll_mode"),
        lit(False).alias("more_data"),
        array(*fields).alias("result_fields"),
        array(array(*cells)).alias("results"),
    )


def _as_cell(value: Column, data_type: DataType) -> tuple[str, Column]:
    """Return the service's name for a Spark type, and the value serialized as cell text."""
    if isinstance(data_type, TimestampType):
        return "date", format_iso_instant(unix_millis(value))
    if isinstance(data_type, (ArrayType, StructType, MapType)):
        return "string", to_json(value)
    if isinstance(data_type, IntegralType):
        return "integer", value.cast("string")
    if isinstance(data_type, NumericType):
        return "float", value.cast("string")
    return "boolean" if isinstance(data_type, BooleanType) else "string", value.cast(
        "string"
    )
