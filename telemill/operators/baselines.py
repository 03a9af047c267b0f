"""Compare metrics with their baselines, and compute baselines from metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    explode,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sequence,
    stddev_pop,
    try_subtract,
    weekday,
    when,
)

from telemill.functions import exact_sum, is_true, ratio
from telemill.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    hour_of_day,
    in_period,
    period_number,
    period_start,
    utc_day,
)
from telemill.operators import APPLICATION_KEY, SERIES_KEY, SERIES_KEY_ID_FIRST
from telemill.operators.relational import join_lookup, keep_last
from telemill.operators.series import POINT_KEY, TIME_COLUMN, VERSION_ORDER
from telemill.runtime.scratch import materialize

BREACH_DEVIATIONS = 3
BASELINE_VALUE_COLUMNS = ["baseline_id", "baseline_value", "baseline_deviation"]


def get_default_slices(baseline_docs: DataFrame, baseline_defs: DataFrame) -> DataFrame:
    """Return all delivered slices of default baselines that have a valid time range and a value."""
    default_ids = baseline_defs.where("default_baseline").select(
        "controller", "baseline_id"
    )
    duration_ms = col("granularity_minutes").cast("bigint") * MINUTE_MS
    fields = ["start_time", "metric_value.value", "metric_value.standard_deviation"]
    elements = arrays_zip(*(f"data_timeslices.{field}" for field in fields))
    return (
        join_lookup(
            baseline_docs, default_ids, default_ids.columns, "doc_id", "left_semi"
        )
        .select("*", posexplode(elements).alias("position", "element"))
        .select(
            *SERIES_KEY,
            *VERSION_ORDER,
            "baseline_id",
            col("element.start_time").alias("slice_start"),
            (col("element.start_time") + duration_ms).alias("slice_end"),
            col("element.value").alias("baseline_value"),
            col("element.standard_deviation").alias("baseline_deviation"),
        )
        .where("slice_end > slice_start AND baseline_value IS NOT NULL")
    )


def explode_by_hour(slices: DataFrame) -> DataFrame:
    """Explode each slice into one row per hour (`hour_ms`) that it overlaps."""
    first = period_start("slice_start", HOUR_MS)
    last = col("slice_end") - 1
    return slices.withColumn("hour_ms", explode(sequence(first, last, lit(HOUR_MS))))


def join_covering_slices(values: DataFrame, hourly_slices: DataFrame) -> DataFrame:
    """Range-join values to the slices that cover their timestamp.

    The hour is part of the join key, so a long series is spread over many tasks and a value is
    compared only with the slices that overlap its hour.
    """
    return _join_hourly_slices(
        values.withColumn("hour_ms", period_start(TIME_COLUMN, HOUR_MS)), hourly_slices
    )


def _join_hourly_slices(
    hourly_values: DataFrame, hourly_slices: DataFrame
) -> DataFrame:
    joined = hourly_values.join(hourly_slices, [*SERIES_KEY_ID_FIRST, "hour_ms"])
    return joined.where(in_period(TIME_COLUMN, col("slice_start"), col("slice_end")))


def is_breach(z_threshold: float = BREACH_DEVIATIONS) -> Column:
    """Return whether a value is more than `z_threshold` standard deviations from its baseline."""
    stddev = col("baseline_deviation")
    return (stddev > 0) & (F.abs(_baseline_residual()) > z_threshold * stddev)


def score_deviations(versions: DataFrame, slices: DataFrame) -> DataFrame:
    """Join each current point to its latest covering slice and add its z-score as `score`.

    Each side is shuffled once, by series and hour, and deduplicated within those partitions.
    """
    hour_key = [*SERIES_KEY_ID_FIRST, "hour_ms"]
    versions = versions.withColumn(
        "hour_ms", period_start(TIME_COLUMN, HOUR_MS)
    ).repartition(*hour_key)
    points = keep_last(versions, [*hour_key, TIME_COLUMN], VERSION_ORDER).select(
        *hour_key, TIME_COLUMN, "value"
    )
    slices = explode_by_hour(slices).repartition(*hour_key)
    current_slices = keep_last(
        slices, [*hour_key, "slice_start", "slice_end"], VERSION_ORDER
    )
    joined = _join_hourly_slices(points.where("value IS NOT NULL"), current_slices)
    z_score = when(
        col("baseline_deviation") > 0, _baseline_residual() / col("baseline_deviation")
    )
    return keep_last(joined, [*hour_key, TIME_COLUMN], VERSION_ORDER).select(
        *POINT_KEY, "value", *BASELINE_VALUE_COLUMNS, z_score.alias("score")
    )


def find_breach_episodes(
    scored_points: DataFrame,
    z_threshold: float = BREACH_DEVIATIONS,
    max_gap_ms: int = HOUR_MS,
) -> DataFrame:
    """Group consecutive breaches that are at most `max_gap_ms` apart into episodes.

    Runs are found per series and day, so no task sorts a whole series. Only runs at a day
    boundary, at most two a day, are then sorted together and merged.
    """
    day = period_number(TIME_COLUMN, max(DAY_MS, max_gap_ms))
    day_window = Window.partitionBy(*SERIES_KEY_ID_FIRST, "day").orderBy(TIME_COLUMN)
    gap_ms = col(TIME_COLUMN) - lag(TIME_COLUMN).over(day_window)
    runs = (
        scored_points.where("score IS NOT NULL")
        .withColumns({"day": day, "breach": F.abs("score") > z_threshold})
        .withColumns(
            {
                "continues": lag("breach").over(day_window) & (gap_ms <= max_gap_ms),
                "opens_day": gap_ms.isNull(),
                "closes_day": lead(TIME_COLUMN).over(day_window).isNull(),
            }
        )
        .where("breach")
        .withColumn("run", _run_number(day_window))
        .groupBy(*SERIES_KEY, "day", "run")
        .agg(
            F.min(TIME_COLUMN).alias("first_ms"),
            F.max(TIME_COLUMN).alias("last_ms"),
            count("*").alias("points"),
            F.max(F.abs("score")).alias("peak_score"),
            bool_or("opens_day").alias("opens_day"),
            bool_or("closes_day").alias("closes_day"),
        )
    )
    # Each interior run gets its own window partition; a series' boundary runs share a null `lane`.
    partition_key = when(~col("opens_day") & ~col("closes_day"), col("first_ms"))
    merge_window = Window.partitionBy(*SERIES_KEY_ID_FIRST, "lane").orderBy("first_ms")
    is_adjacent = col("opens_day") & lag("closes_day").over(merge_window)
    gap_ms = col("first_ms") - lag("last_ms").over(merge_window)
    return (
        runs.withColumn("lane", partition_key)
        .withColumn("continues", is_adjacent & (gap_ms <= max_gap_ms))
        .withColumn("episode", _run_number(merge_window))
        .groupBy(*SERIES_KEY, "lane", "episode")
        .agg(
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.sum("points").alias("points"),
            F.max("peak_score").alias("peak_score"),
        )
        .drop("lane", "episode")
    )


def get_default_definitions(
    app_listing: DataFrame, baseline_defs: DataFrame
) -> DataFrame:
    """Return the default baseline definitions of each active application, with its name."""
    app_ids = (
        app_listing.where("active")
        .groupBy("controller", col("app_name").alias("application"))
        .agg(max_by("app_id", "listing_id").alias("app_id"))
    )
    return app_ids.join(
        baseline_defs.where("default_baseline"), ["controller", "app_id"]
    )


def fit_baselines(points: DataFrame, definitions: DataFrame, now_ms: int) -> DataFrame:
    """Compute the mean and population standard deviation per series, definition and seasonal slot."""
    history_start = now_ms - col("number_of_days").cast("bigint") * DAY_MS
    history = points.where(col("value").isNotNull() & (col(TIME_COLUMN) < now_ms))
    return (
        join_lookup(
            history, materialize(definitions), APPLICATION_KEY, spread_by=TIME_COLUMN
        )
        .where(col("all_data") | (col(TIME_COLUMN) >= history_start))
        .groupBy(*SERIES_KEY, "baseline_id", _seasonal_slot().alias("slot"))
        .agg(
            count("*").alias("points"),
            ratio(exact_sum("value"), count("*")).alias("mean"),
            stddev_pop("value").alias("deviation"),
        )
    )


def _seasonal_slot() -> Column:
    """Return the hour offset within the day, week (from Monday) or month; 0 without seasonality."""
    hour = hour_of_day(TIME_COLUMN)
    day = utc_day(TIME_COLUMN)
    seasonality = col("seasonality")
    return (
        when(seasonality == "DAILY", hour)
        .when(seasonality == "WEEKLY", weekday(day) * 24 + hour)
        .when(seasonality == "MONTHLY", (dayofmonth(day) - 1) * 24 + hour)
        .otherwise(0)
    )


def _baseline_residual() -> Column:
    """Subtract the baseline from the value, falling back to floating point on 64-bit overflow."""
    exact_diff = try_subtract("value", "baseline_value").cast("double")
    return coalesce(exact_diff, col("value").cast("double") - col("baseline_value"))


def _run_number(window: WindowSpec) -> Column:
    """Number the runs with a cumulative count of the rows that start a new run."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return count_if(~is_true("continues")).over(cumulative_window)
