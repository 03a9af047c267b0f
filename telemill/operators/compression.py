"""Compress metric names into wildcard patterns, so that one request fetches many metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    get,
    lit,
    min_by,
    posexplode,
    sequence,
    struct,
    when,
)

from telemill.functions import paths
from telemill.operators import APPLICATION_KEY
from telemill.operators.metric_names import NAME
from telemill.operators.relational import join_lookup, union_all
from telemill.operators.wildcards import match_patterns
from telemill.runtime.scratch import materialize


def build_name_graph(entries: DataFrame) -> DataFrame:
    """Return one vertex per application, position and path segment, with its edge counts."""
    names = (
        _trim_trailing_separators(entries)
        .where("metric_path != ''")
        .groupBy(NAME)
        .agg(F.min("entry_id").alias("entry_id"))
    )
    return (
        _explode_segments(names)
        .groupBy(*APPLICATION_KEY, "position", "word")
        .agg(
            count_if(col("position") > 0).alias("in_edges"),
            count("next_word").alias("out_edges"),
            count_distinct("next_word").alias("next_words"),
            F.min("entry_id").alias("first_entry_id"),
        )
    )


def compress_strict(
    entries: DataFrame, scope: Sequence[str] = APPLICATION_KEY
) -> DataFrame:
    """Build patterns from the internal vertices of the name graph. They may not cover every name.

    A segment that is not first, is never last and has no wildcard is replaced by the wildcard in
    the earliest name through that vertex. Duplicate entries have no effect. Prefer
    `compress_covering` unless existing lists must be reproduced.
    """
    vertices = (
        _explode_segments(_trim_trailing_separators(entries))
        .where((col("position") > 0) & ~col("word").contains(paths.WILDCARD))
        .groupBy(*scope, "position", "word")
        .agg(
            bool_and(col("next_word").isNotNull()).alias("is_inner"),
            min_by("metric_path", "entry_id").alias("earliest"),
        )
    )
    pattern = paths.mask_segment_at("earliest", "position")
    return (
        vertices.where("is_inner").select(*scope, pattern.alias("pattern")).distinct()
    )


def compress_covering(names: DataFrame) -> DataFrame:
    """Build patterns that cover all of the distinct `names`, adding at most one wildcard to each.

    A name's candidate patterns each mask one segment after the first. The candidate shared by the
    most names is selected, with ties broken lexicographically. A name with no shared candidate
    is used as is.
    """
    segment_count = paths.segment_count("metric_path")
    positions = when(segment_count > 1, sequence(lit(1), segment_count - 1))
    candidates = names.select(*NAME, explode_outer(positions).alias("position")).select(
        *NAME,
        coalesce(paths.mask_segment_at("metric_path", "position"), "metric_path").alias(
            "form"
        ),
    )
    # A name that already has wildcards can equal several of its own candidates; count it once.
    is_unchanged = col("form") == col("metric_path")
    name_count = count_if(~is_unchanged) + F.max(is_unchanged.cast("int"))
    candidate_key = ["form", *APPLICATION_KEY]
    shared_candidates = (
        candidates.groupBy(candidate_key)
        .agg(name_count.alias("size"))
        .where("size > 1")
    )
    best_candidate = F.min(when(col("size").isNotNull(), struct(-col("size"), "form")))
    return (
        join_lookup(candidates, shared_candidates, candidate_key, "metric_path", "left")
        .groupBy(NAME)
        .agg(coalesce(best_candidate["form"], "metric_path").alias("pattern"))
        .groupBy(*APPLICATION_KEY, "pattern")
        .agg(count("*").alias("name_count"))
    )


def measure_compression_coverage(names: DataFrame) -> DataFrame:
    """Count each application's names, patterns per method, and names that `strict` fails to match."""
    names = materialize(names)
    strict_patterns = materialize(compress_strict(names))
    dfs_by_kind = {
        "name": names,
        "strict": strict_patterns,
        "covering": compress_covering(names),
        "matched": match_patterns(names, strict_patterns, APPLICATION_KEY)
        .select(NAME)
        .distinct(),
    }
    counts = {kind: count_if(col("kind") == kind) for kind in dfs_by_kind}
    return (
        union_all(
            df.select(*APPLICATION_KEY, lit(k).alias("kind"))
            for k, df in dfs_by_kind.items()
        )
        .groupBy(APPLICATION_KEY)
        .agg(
            counts["name"].alias("name_count"),
            counts["strict"].alias("strict_patterns"),
            counts["covering"].alias("covering_patterns"),
            (counts["name"] - counts["matched"]).alias("strict_missed"),
        )
    )


def _trim_trailing_separators(entries: DataFrame) -> DataFrame:
    return entries.withColumn(
        "metric_path", paths.strip_trailing_separators("metric_path")
    )


def _explode_segments(names: DataFrame) -> DataFrame:
    return (
        names.withColumn("words", paths.split_path("metric_path"))
        .select("*", posexplode("words").alias("position", "word"))
        .withColumn("next_word", get("words", col("position") + 1))
    )
