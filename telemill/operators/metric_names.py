"""Discover metric names in the folder tree and reconcile them with the delivered metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    map_concat,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from telemill.functions import paths
from telemill.operators import APPLICATION_KEY
from telemill.operators.flatten import drop_placeholders
from telemill.operators.relational import join_lookup, union_all

NAME = [*APPLICATION_KEY, "metric_path"]

# The top-level folder under which applications publish custom metrics.
CUSTOM_FOLDER = "Custom Metrics"

# 2^15 HyperLogLog registers: a relative standard error of about 0.6%.
SKETCH_BITS = 15


def get_leaf_entries(metric_tree: DataFrame) -> DataFrame:
    """Return every leaf with its `metric_path`, including unreachable leaves and duplicates."""
    return _with_metric_path(metric_tree).where(~_is_folder())


def get_distinct_paths(metric_tree: DataFrame) -> DataFrame:
    """Return each application's distinct leaf paths, with the first `entry_id` of each."""
    return (
        get_leaf_entries(metric_tree)
        .groupBy(NAME)
        .agg(F.min("entry_id").alias("entry_id"))
    )


def walk_tree(metric_tree: DataFrame) -> DataFrame:
    """Return the leaves reachable from the root, with their minimum depth and entry id."""
    folders = _with_metric_path(metric_tree).where(_is_folder())
    folder_depths = _compute_folder_depths(folders).withColumnRenamed(
        "folder", "parent_path"
    )
    depth = when(col("parent_path") == "", 1).otherwise(col("folder_depth") + 1)
    parent_key = ["parent_path", *APPLICATION_KEY]
    return (
        join_lookup(
            get_leaf_entries(metric_tree), folder_depths, parent_key, "entry_id", "left"
        )
        .withColumn("depth", depth)
        .where("depth IS NOT NULL")
        .groupBy(NAME)
        .agg(F.min("depth").alias("depth"), F.min("entry_id").alias("entry_id"))
    )


def walk_custom_metrics(metric_tree: DataFrame) -> DataFrame:
    """Run `walk_tree` on the custom folder only, skipping the rest of the tree."""
    top_folder = paths.first_segments(
        paths.child_path("parent_path", "entry_name"), lit(1)
    )
    return walk_tree(metric_tree.where(top_folder == CUSTOM_FOLDER)).where(_is_custom())


def find_custom_leaves(metric_tree: DataFrame) -> DataFrame:
    """Find custom metrics using two matching rules, labelled by `mode`.

    `prefix` matches paths under the custom folder. `strict` matches paths that are substrings of
    the folder's name, for users who must reproduce lists that were built that way.
    """
    modes = array(
        when(_is_custom(), "prefix"),
        when(lit(CUSTOM_FOLDER).contains(col("metric_path")), "strict"),
    )
    return (
        get_leaf_entries(metric_tree)
        .withColumn("mode", explode(modes))
        .where("mode IS NOT NULL")
        .groupBy("mode", *NAME)
        .agg(F.min("entry_id").alias("entry_id"))
    )


def reconcile_metric_paths(metric_tree: DataFrame, metric_docs: DataFrame) -> DataFrame:
    """Find paths that are listed but have no data (`silent`), or the reverse (`unlisted`)."""
    has_timestamp = array_max("metric_values.start_time_in_millis").isNotNull()
    docs_with_data = drop_placeholders(metric_docs).where(
        col("metric_path").isNotNull() & has_timestamp
    )
    tagged_paths = union_all(
        [
            get_leaf_entries(metric_tree).select(*NAME, lit(True).alias("in_tree")),
            docs_with_data.select(*NAME, lit(False).alias("in_tree")),
        ]
    )
    status = when(bool_and("in_tree"), "silent").when(~bool_or("in_tree"), "unlisted")
    return (
        tagged_paths.groupBy(NAME)
        .agg(status.alias("status"))
        .where("status IS NOT NULL")
    )


def estimate_name_counts(metric_tree: DataFrame) -> DataFrame:
    """Estimate distinct path counts per application, per controller and overall, in one pass.

    Only HyperLogLog sketches are shuffled; higher rollup levels merge the application sketches.
    """
    sketches = (
        get_leaf_entries(metric_tree)
        .groupBy(APPLICATION_KEY)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("metric_path", SKETCH_BITS).alias("seen"),
        )
    )
    # A rollup of empty input has no grand total row, so always add a zero-count row.
    zero_row = metric_tree.sparkSession.sql("SELECT 0L AS rows")
    scope = (
        when(grouping("controller") == 1, "all")
        .when(grouping("application") == 1, "controller")
        .otherwise("application")
    )
    return (
        union_all([sketches, zero_row])
        .rollup(APPLICATION_KEY)
        .agg(
            scope.alias("scope"),
            F.sum("rows").alias("entries"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("estimate"),
        )
        .where("entries > 0 OR scope = 'all'")
        .select("scope", *APPLICATION_KEY, "entries", "estimate")
    )


def _with_metric_path(metric_tree: DataFrame) -> DataFrame:
    path = paths.child_path("parent_path", "entry_name")
    return metric_tree.where(col("entry_name") != "").withColumn("metric_path", path)


def _is_folder() -> Column:
    return col("entry_type").eqNullSafe("folder")


def _is_custom() -> Column:
    return col("metric_path").startswith(CUSTOM_FOLDER + paths.SEPARATOR)


def _compute_folder_depths(folders: DataFrame) -> DataFrame:
    """Compute each folder's minimum depth, or null if it is unreachable from the root.

    All ancestors of a folder are prefixes of its path, so one join finds them at any depth.
    Within a path, a prefix is identified by its length; the root has length 0. Names may contain
    the separator, so a folder can be listed under several of its prefixes.
    """
    parent_lengths = collect_set(length("parent_path")).alias("parents")
    distinct_folders = folders.groupBy(NAME).agg(parent_lengths)
    levels = explode(sequence(lit(1), paths.segment_count("metric_path")))
    prefixes = distinct_folders.select(
        *APPLICATION_KEY, col("metric_path").alias("folder"), levels.alias("level")
    ).withColumn("metric_path", paths.first_segments("folder", "level"))
    node = struct(length("metric_path").alias("length"), "parents")
    ancestor_chains = (
        join_lookup(prefixes, distinct_folders, NAME, spread_by="folder")
        .groupBy(*APPLICATION_KEY, "folder")
        .agg(sort_array(collect_list(node)).alias("steps"))
    )

    def add_node_depth(depths: Column, node: Column) -> Column:
        parent_depths = transform(
            node["parents"], lambda parent: try_element_at(depths, parent)
        )
        return map_concat(
            depths, create_map(node["length"], array_min(parent_depths) + 1)
        )

    initial_depths = create_map(lit(0), lit(0)).cast("map<int, int>")
    depth = try_element_at(
        aggregate("steps", initial_depths, add_node_depth), length("folder")
    )
    return ancestor_chains.select(
        *APPLICATION_KEY, "folder", depth.alias("folder_depth")
    )
