"""Extract metric points, deduplicated to the latest version per series and timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    desc,
    expr,
    lead,
    max_by,
    posexplode,
    row_number,
    when,
)

from telemill.functions import exact_sum, lookup, ratio
from telemill.functions.times import (
    DAY_MS,
    MINUTE_MS,
    period_number,
    periods_needed,
    utc_day,
)
from telemill.operators import APPLICATION_KEY, SERIES_KEY, SERIES_KEY_ID_FIRST
from telemill.operators.flatten import drop_placeholders
from telemill.operators.relational import keep_last

TIME_COLUMN = "start_time_in_millis"
POINT_KEY = [*SERIES_KEY, TIME_COLUMN]
# Sort order for the versions of a point; the last one is the current version.
VERSION_ORDER = ["fetched_at", "doc_id", "position"]
# Measures used to compute weighted means.
OBSERVATION_COLUMNS = ["count", "sum"]

# Sampling interval in minutes for each frequency that controllers report.
FREQUENCY_MINUTES = {"ONE_MIN": 1, "TEN_MIN": 10, "SIXTY_MIN": 60}
LATENCY_SUFFIX = "|Latency (ms)"


def explode_point_versions(
    metric_docs: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Explode documents into one row per timestamped value, keeping the document columns.

    Spark reads every nested field when a whole array of structs is exploded, so the timestamp and
    `measures` are projected first.
    """
    elements = arrays_zip(
        *(f"metric_values.{field}" for field in (TIME_COLUMN, *measures))
    )
    return (
        drop_placeholders(metric_docs)
        .select("*", posexplode(elements).alias("position", "element"))
        .select("*", "element.*")
        .drop("metric_values", "element")
        .where(col(TIME_COLUMN).isNotNull())
    )


def keep_latest_versions(versions: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate repeated, partial and revised points, keeping the last version delivered.

    If the input is partitioned by columns that never split a point's versions, pass those as
    `within`.
    """
    return keep_last(
        versions, ["metric_id", TIME_COLUMN, *APPLICATION_KEY, *within], VERSION_ORDER
    )


def get_metric_points(
    metric_docs: DataFrame, measures: Sequence[str] = ("value",)
) -> DataFrame:
    """Return the latest `measures` for each series and timestamp."""
    return keep_latest_versions(explode_point_versions(metric_docs, measures))


def has_observations() -> Column:
    """Return a predicate for points that can contribute to a weighted mean."""
    return (col("count") > 0) & col("sum").isNotNull()


def get_latency_points(
    metric_docs: DataFrame, suffix: str = LATENCY_SUFFIX
) -> DataFrame:
    """Return the points whose latest version has observations and a latency metric path.

    Non-latency documents can still supersede these points, so they are included in deduplication
    with their path set to null.
    """
    latency_path = when(col("metric_path").endswith(suffix), col("metric_path"))
    points = get_metric_points(
        metric_docs.withColumn("metric_path", latency_path), OBSERVATION_COLUMNS
    )
    return points.where(col("metric_path").isNotNull() & has_observations())


def get_slowest_series(points: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top `limit` series by mean latency for each application and UTC day."""
    rank_window = Window.partitionBy(*APPLICATION_KEY, "day").orderBy(
        desc("mean_latency"), "metric_id"
    )
    return (
        points.groupBy(*SERIES_KEY, utc_day(TIME_COLUMN).alias("day"))
        .agg(
            max_by("metric_path", TIME_COLUMN).alias("metric_path"),
            F.sum("count").alias("observations"),
            ratio(exact_sum("sum"), F.sum("count")).alias("mean_latency"),
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= limit)
        .select(
            *APPLICATION_KEY,
            "day",
            "place",
            "metric_id",
            "metric_path",
            "observations",
            "mean_latency",
        )
    )


def find_gaps(points: DataFrame) -> DataFrame:
    """Find gaps where consecutive points are further apart than the earlier one's sampling interval.

    Points are sorted per series and day to avoid sorting an entire series. Only the last point of
    each day needs to look up the first timestamp of the next day with data.
    """
    daily_window = Window.partitionBy(
        *SERIES_KEY_ID_FIRST, period_number(TIME_COLUMN, DAY_MS)
    ).orderBy(TIME_COLUMN)
    # Rows with a `next_ms` each get their own window partition; end-of-day rows share the null one.
    cross_day_window = Window.partitionBy(*SERIES_KEY_ID_FIRST, "next_ms").orderBy(
        TIME_COLUMN
    )
    gap_end = coalesce("next_ms", lead("day_first_ms").over(cross_day_window))
    return (
        points.withColumn("step", lookup(FREQUENCY_MINUTES, "frequency") * MINUTE_MS)
        .withColumns(
            {
                "gap_start_ms": col(TIME_COLUMN) + col("step"),
                "next_ms": lead(TIME_COLUMN).over(daily_window),
                "day_first_ms": F.min(TIME_COLUMN).over(daily_window),
            }
        )
        .where("next_ms IS NULL OR next_ms > gap_start_ms")
        .withColumn("gap_end_ms", gap_end)
        .where("gap_end_ms > gap_start_ms")
        .select(
            *SERIES_KEY,
            "gap_start_ms",
            "gap_end_ms",
            periods_needed(expr("gap_end_ms - gap_start_ms"), col("step")).alias(
                "missing_steps"
            ),
        )
    )
