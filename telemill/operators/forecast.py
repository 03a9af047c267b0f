"""Forecast long-running series from their daily and weekly seasonality.

The model of a series is its median for each hour of the day, plus one offset for working days and
one for weekends. Medians are robust to the spikes and outages common in monitoring data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    map_from_entries,
    median,
    struct,
    try_element_at,
    weekday,
    when,
)

from telemill.functions import exact_sum, ratio
from telemill.functions.times import DAY_MS, HOUR_MS, hour_of_day, period_start, utc_day
from telemill.operators import SERIES_KEY, SERIES_KEY_ID_FIRST
from telemill.operators.relational import join_lookup
from telemill.operators.series import POINT_KEY, TIME_COLUMN

MIN_POINTS = 336
MIN_SPAN_DAYS = 14


def train_seasonal_models(
    points: DataFrame, min_points: int = MIN_POINTS, min_span_days: int = MIN_SPAN_DAYS
) -> DataFrame:
    """Fit a seasonal model to each series with enough history, returning one row per model.

    Points are first averaged per hour, so a task processes one row per series and hour regardless
    of the reporting frequency.
    """
    hourly = (
        points.where("value IS NOT NULL")
        .groupBy(*SERIES_KEY, period_start(TIME_COLUMN, HOUR_MS).alias("hour_ms"))
        .agg(
            count("*").alias("points"),
            exact_sum("value").alias("total"),
            F.min(TIME_COLUMN).alias("first_ms"),
            F.max(TIME_COLUMN).alias("last_ms"),
        )
    )
    series_window = Window.partitionBy(SERIES_KEY_ID_FIRST)
    span_ms = F.max("last_ms").over(series_window) - F.min("first_ms").over(
        series_window
    )
    has_history = (F.sum("points").over(series_window) >= min_points) & (
        span_ms >= min_span_days * DAY_MS
    )
    residual = col("level") - col("usual")

    def compute_offset(day_filter: Column) -> Column:
        return coalesce(median(when(day_filter, residual)), lit(0.0))

    return (
        hourly.withColumn("has_history", has_history)
        .where("has_history")
        .withColumns(
            {"hour": hour_of_day("hour_ms"), "level": ratio("total", "points")}
        )
        .withColumn(
            "usual",
            median("level").over(Window.partitionBy(*SERIES_KEY_ID_FIRST, "hour")),
        )
        .groupBy(SERIES_KEY)
        .agg(
            map_from_entries(collect_set(struct("hour", "usual"))).alias("by_hour"),
            median("level").alias("any_hour"),
            compute_offset(~_is_weekend("hour_ms")).alias("workday_shift"),
            compute_offset(_is_weekend("hour_ms")).alias("weekend_shift"),
            ratio(F.sum("total"), F.sum("points")).alias("training_mean"),
        )
    )


def predict(points: DataFrame, models: DataFrame) -> DataFrame:
    """Return the `actual` and `predicted` value of every point whose series has a model."""
    hourly_median = coalesce(
        try_element_at("by_hour", hour_of_day(TIME_COLUMN)), "any_hour"
    )
    offset = when(_is_weekend(TIME_COLUMN), col("weekend_shift")).otherwise(
        col("workday_shift")
    )
    joined = join_lookup(
        points.where("value IS NOT NULL"),
        models,
        SERIES_KEY_ID_FIRST,
        spread_by=TIME_COLUMN,
    )
    return joined.select(
        *POINT_KEY,
        col("value").alias("actual"),
        (hourly_median + offset).alias("predicted"),
        "training_mean",
    )


def compute_forecast_errors(predictions: DataFrame) -> DataFrame:
    """Compute each series' mean absolute error and its ratio to that of a training-mean forecast."""
    total_error = F.sum(F.abs(col("actual") - col("predicted")))
    total_naive_error = F.sum(F.abs(col("actual") - col("training_mean")))
    return predictions.groupBy(SERIES_KEY).agg(
        (total_error / count("*")).alias("mean_absolute_error"),
        ratio(total_error, total_naive_error).alias("error_ratio"),
    )


def _is_weekend(time_col: str) -> Column:
    return weekday(utc_day(time_col)) >= 5
