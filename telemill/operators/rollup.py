"""Roll up metric points by time bucket and by path hierarchy."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    max_by,
    sequence,
    sqrt,
    when,
)

from telemill.functions import exact_sum, paths, ratio
from telemill.functions.times import MINUTE_MS, ms_to_timestamp, period_start
from telemill.operators import APPLICATION_KEY, SERIES_KEY, SERIES_KEY_ID_FIRST
from telemill.operators.relational import keep_last
from telemill.operators.series import (
    OBSERVATION_COLUMNS,
    TIME_COLUMN,
    VERSION_ORDER,
    has_observations,
)
from telemill.runtime.sizing import estimate_sort_partitions

ROLLED_UP_MEASURES = [
    "occurrences",
    "current",
    "min",
    "max",
    *OBSERVATION_COLUMNS,
    "standard_deviation",
]


def roll_up(
    versions: DataFrame, granularities: Sequence[int] = (60, 1440)
) -> DataFrame:
    """Aggregate the source measures per series and time bucket at each granularity (in minutes).

    The standard deviation combines each point's own variance with its squared deviation from the
    bucket mean. The mean is computed first because the one-pass formula is numerically unstable
    for large values. A single shuffle, by a period equal to the least common multiple of the
    granularities, serves every rollup and also deduplicates `versions` to the latest per point.
    The partition count scales with the input, so task size does not grow.
    """
    period = period_start(TIME_COLUMN, math.lcm(*granularities) * MINUTE_MS)
    bucket_width_ms = col("granularity_minutes").cast("bigint") * MINUTE_MS
    bucket_keys = ["period", "granularity_minutes", "bucket_ms"]
    bucket_window = Window.partitionBy(*SERIES_KEY_ID_FIRST, *bucket_keys)

    count = when(has_observations(), col("count"))
    total = when(has_observations(), col("sum"))
    point_stddev = coalesce("standard_deviation", lit(0.0))
    deviation = ratio(total, count) - col("mean")
    variance = ratio(
        F.sum(count * (point_stddev * point_stddev + deviation * deviation)),
        F.sum(count),
    )
    num_partitions = estimate_sort_partitions(versions)
    partitioned_df = versions.withColumn("period", period).repartition(
        num_partitions, *SERIES_KEY, "period"
    )
    return (
        keep_last(
            partitioned_df, [*SERIES_KEY_ID_FIRST, "period", TIME_COLUMN], VERSION_ORDER
        )
        .withColumn("granularity_minutes", explode(lit(sorted(set(granularities)))))
        .withColumn("bucket_ms", period_start(TIME_COLUMN, bucket_width_ms))
        .withColumn(
            "mean",
            ratio(F.sum(total).over(bucket_window), F.sum(count).over(bucket_window)),
        )
        .groupBy(*SERIES_KEY, *bucket_keys)
        .agg(
            ms_to_timestamp("bucket_ms").alias("bucket_start"),
            F.count("*").alias("points"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.sum("occurrences").alias("occurrences"),
            max_by("current", TIME_COLUMN).alias("currentvalue"),
            F.sum(count).alias("count"),
            F.sum(total).alias("sum"),
            ratio(F.sum(total), F.sum(count)).alias("value"),
            sqrt(variance).alias("standarddeviation"),
        )
        .drop("period", "bucket_ms")
    )


def summarize_values(points: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the point count and the min, max and sum of `value` per series and `bucket_ms`.

    If the points are partitioned by columns that never split a bucket, pass those as `within`.
    """
    summary_df = points.groupBy(*SERIES_KEY, "bucket_ms", *within).agg(
        F.count("*").alias("points"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
        F.sum("value").alias("value_sum"),
    )
    return summary_df.drop(*within)


def roll_up_folders(points: DataFrame) -> DataFrame:
    """Aggregate each measure (`leaf`) under every ancestor folder in its metric path.

    Points are pre-aggregated per series, so only the series totals are exploded across folders.
    """
    depth = paths.segment_count("metric_path") - 1
    return (
        points.where(has_observations() & col("metric_path").contains(paths.SEPARATOR))
        .groupBy(*SERIES_KEY, "metric_path")
        .agg(F.sum("count").alias("count"), exact_sum("sum").alias("sum"))
        .withColumn("level", explode(sequence(lit(1), depth)))
        .groupBy(
            *APPLICATION_KEY,
            paths.first_segments("metric_path", "level").alias("folder"),
            paths.last_segment("metric_path").alias("leaf"),
        )
        .agg(
            count_distinct("metric_id").alias("series"),
            F.sum("count").alias("observations"),
            F.sum("sum").cast("double").alias("total"),
            ratio(F.sum("sum"), F.sum("count")).alias("mean"),
        )
    )
