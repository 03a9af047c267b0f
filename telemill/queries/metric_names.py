"""Metric name discovery, compression and pattern matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemill.operators import compression, metric_names, wildcards
from telemill.plans.settings import get_configured_patterns, path_catalogue
from telemill.sources.landing import Landing

CATALOGUE_GROUPS = ("requests", "hosts", "latency")


def metric_tree_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every metric reachable from the root of its application's folder tree."""
    return metric_names.walk_tree(Landing(spark, data_dir).metric_tree)


def metric_custom_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find custom metrics by prefix match and by substring match."""
    return metric_names.find_custom_leaves(Landing(spark, data_dir).metric_tree)


def metric_catalogue_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each application's metrics that match the selected path catalogue entries."""
    landing = Landing(spark, data_dir)
    catalogue_df = path_catalogue(landing.export_config, CATALOGUE_GROUPS)
    return wildcards.expand_catalogue(
        metric_names.get_distinct_paths(landing.metric_tree), catalogue_df
    )


def metric_name_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each application's graph of metric name segments, showing where names branch."""
    return compression.build_name_graph(
        metric_names.get_leaf_entries(Landing(spark, data_dir).metric_tree)
    )


def metric_compress_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each application's names into wildcard patterns by the lossy inner-vertex rule."""
    leaves_df = metric_names.get_leaf_entries(Landing(spark, data_dir).metric_tree)
    return compression.compress_strict(leaves_df)


def metric_compress_covering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each application's names into single-wildcard patterns that cover every name."""
    paths_df = metric_names.get_distinct_paths(Landing(spark, data_dir).metric_tree)
    return compression.compress_covering(paths_df)


def metric_compress_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests each compression method needs and the metrics the lossy one misses."""
    paths_df = metric_names.get_distinct_paths(Landing(spark, data_dir).metric_tree)
    return compression.measure_compression_coverage(paths_df)


def metric_wildcard_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric data that matches each configured path pattern."""
    landing = Landing(spark, data_dir)
    patterns_df = get_configured_patterns(landing.export_config)
    return wildcards.select_metric_data(landing.metric_docs, patterns_df)


def metric_silent_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metrics that are in the metric tree but have no landed data, and vice versa."""
    landing = Landing(spark, data_dir)
    return metric_names.reconcile_metric_paths(landing.metric_tree, landing.metric_docs)


def approx_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct metric path counts per application, per controller and overall."""
    return metric_names.estimate_name_counts(Landing(spark, data_dir).metric_tree)
