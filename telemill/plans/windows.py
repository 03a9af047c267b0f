"""Plan extraction windows from each source's last run to the current time minus its lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    posexplode,
    sequence,
)

from telemill.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from telemill.operators import APPLICATION_KEY
from telemill.operators.control import (
    EVENT_DATA,
    METRIC_DATA,
    SEARCH_DATA,
    SOURCE_KEY_COLUMNS,
    source_key,
)
from telemill.plans.settings import Schedule, get_accounts


def get_export_sources(applications: DataFrame, config: DataFrame) -> DataFrame:
    """Return every source to track in the control table, with its configured `lag_minutes`."""
    datatypes = explode(lit([METRIC_DATA, EVENT_DATA])).alias("datatype")
    application_sources = applications.select(
        *APPLICATION_KEY, datatypes, "lag_minutes"
    )
    return application_sources.unionByName(get_account_sources(config))


def get_account_sources(config: DataFrame) -> DataFrame:
    """Return the search accounts as sources, using the service host as the controller."""
    accounts_with_host = get_accounts(config).where("host IS NOT NULL")
    sources = accounts_with_host.select(
        "host", "account", lit(SEARCH_DATA), "lag_minutes"
    )
    return sources.toDF(*SOURCE_KEY_COLUMNS, "lag_minutes")


def plan_windows(
    sources: DataFrame, control: DataFrame, now_ms: int, schedule: Schedule = Schedule()
) -> DataFrame:
    """Return the next window `[start_ms, end_ms)` for each source that is not up to date."""
    capped_end = least("end_ms", col("start_ms") + schedule.max_days * DAY_MS)
    return get_backlog_ranges(sources, control, now_ms, schedule).withColumn(
        "end_ms", capped_end
    )


def plan_catch_up(
    sources: DataFrame, control: DataFrame, now_ms: int, schedule: Schedule = Schedule()
) -> DataFrame:
    """Return all windows needed to bring each source up to date, numbered by `window_no` from 1."""
    max_window_ms = lit(schedule.max_days * DAY_MS).cast("bigint")
    starts = sequence("start_ms", col("end_ms") - 1, max_window_ms)
    return (
        get_backlog_ranges(sources, control, now_ms, schedule)
        .select(
            *SOURCE_KEY_COLUMNS,
            "end_ms",
            posexplode(starts).alias("position", "start_ms"),
        )
        .select(
            *SOURCE_KEY_COLUMNS,
            (col("position") + 1).alias("window_no"),
            "start_ms",
            least("end_ms", col("start_ms") + max_window_ms).alias("end_ms"),
        )
    )


def get_backlog_ranges(
    sources: DataFrame, control: DataFrame, now_ms: int, schedule: Schedule
) -> DataFrame:
    """Return each source's pending time range `[start_ms, end_ms)`, without the `max_days` cap."""
    last_runs = control.groupBy(source_key()).agg(
        F.max("lastruntimestamp").alias("last_run")
    )
    lag = F.abs(
        coalesce("lag_minutes", lit(schedule.default_lag_minutes)).cast("bigint")
    )
    initial_start_ms = now_ms - schedule.first_run_hours * HOUR_MS
    return (
        sources.select("*", source_key())
        .join(last_runs, "source_key", "left")
        .select(
            *SOURCE_KEY_COLUMNS,
            coalesce("last_run", lit(initial_start_ms)).alias("start_ms"),
            (now_ms - lag * MINUTE_MS).alias("end_ms"),
            col("last_run").isNull().alias("first_run"),
        )
        .where("end_ms > start_ms")
    )
