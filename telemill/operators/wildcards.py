"""Match many paths against many wildcard patterns with equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from telemill.functions import list_length, paths
from telemill.operators import APPLICATION_KEY
from telemill.operators.flatten import drop_placeholders
from telemill.operators.metric_names import NAME
from telemill.operators.relational import join_lookup


def match_patterns(
    df: DataFrame, patterns: DataFrame, scope_keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row to the `patterns` that match its `metric_path` and share its `scope_keys`.

    Patterns have few distinct shapes (segment count and wildcard positions). Each path is masked
    once per shape of the same length and then equi-joined, so the cost scales with the number of
    shapes rather than the number of patterns.
    """
    shape_keys = [*scope_keys, "_length", "_wildcards"]
    patterns_with_shape = patterns.withColumns(
        {
            "_length": paths.segment_count("pattern"),
            "_wildcards": paths.wildcard_positions("pattern"),
        }
    )
    paths_with_length = df.withColumn("_length", paths.segment_count("metric_path"))
    shapes = patterns_with_shape.select(shape_keys).distinct()
    candidates = join_lookup(
        paths_with_length, shapes, [*scope_keys, "_length"], spread_by="metric_path"
    )
    candidates = candidates.withColumn(
        "pattern", paths.mask_segments("metric_path", "_wildcards")
    )
    matched_df = join_lookup(
        candidates,
        patterns_with_shape,
        ["pattern", *shape_keys],
        spread_by="metric_path",
    )
    return matched_df.drop("_length", "_wildcards")


def select_metric_data(metric_docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return the paths matching each pattern, with their document and value counts."""
    path_counts = (
        drop_placeholders(metric_docs)
        .where("metric_path IS NOT NULL")
        .groupBy(NAME)
        .agg(
            count("*").alias("documents"),
            F.sum(list_length("metric_values.start_time_in_millis")).alias(
                "value_count"
            ),
        )
    )
    return match_patterns(path_counts, patterns).select(
        "pattern", *NAME, "documents", "value_count"
    )


def expand_catalogue(metric_names: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count how many of each application's distinct metric names match each catalogue entry."""
    return (
        match_patterns(metric_names.select(NAME), catalogue)
        .groupBy("line_no", "path_group", "pattern", *APPLICATION_KEY)
        .agg(count("*").alias("name_count"))
    )
