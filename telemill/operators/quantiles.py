"""Exact quantiles of very large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, shiftright

from telemill.operators.relational import join_lookup

BAND_BITS = 16


def exact_percentile(
    histogram: DataFrame, keys: Sequence[str], value_col: str, percentile: int
) -> DataFrame:
    """Compute the exact nearest-rank percentile of the integer column `value_col` for each key.

    `histogram` has one row per key and value, with its count in `records`. To avoid sorting a
    whole group, values are bucketed into ranges of 65,536. The bucket totals identify which one
    holds the target rank, and only that bucket's values are sorted.
    """
    bucketed = histogram.withColumn("band", shiftright(value_col, BAND_BITS))
    group_window = Window.partitionBy(*keys)
    target_rank = call_function(
        "div", F.sum("records").over(group_window) * percentile + 99, lit(100)
    )
    preceding_count = F.sum("records").over(group_window.orderBy("band")) - col(
        "records"
    )
    target_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(F.sum("records").alias("records"))
        .withColumn("rank_in_band", target_rank - preceding_count)
        .where("rank_in_band BETWEEN 1 AND records")
        .drop("records")
    )
    return (
        join_lookup(bucketed, target_buckets, [*keys, "band"], spread_by=value_col)
        .withColumn("so_far", F.sum("records").over(group_window.orderBy(value_col)))
        .where("so_far >= rank_in_band")
        .groupBy(*keys)
        .agg(F.min(value_col).alias(value_col))
    )
