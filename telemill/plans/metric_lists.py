"""Build the lists of metric names and patterns that collectors poll for each application."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, collect_list, explode, lit, max_by

from telemill.operators import APPLICATION_KEY
from telemill.operators.compression import compress_strict
from telemill.operators.metric_names import walk_custom_metrics
from telemill.operators.relational import union_all
from telemill.plans.settings import path_catalogue
from telemill.runtime.sizing import broadcast_if_small


def build_metric_lists(
    applications: DataFrame,
    metric_tree: DataFrame,
    config: DataFrame,
    compressed: bool = True,
) -> DataFrame:
    """Return one row per application and `metric_name`, with its `origin`.

    Applications with `all_metrics` set get the custom metrics in their tree (`discovered`) and the
    path catalogue (`catalogue`). All others get the metrics listed in their rule (`configured`).
    Compressing the catalogue reduces collector requests but can drop paths; pass
    `compressed=False` to use the full catalogue.
    """
    all_metrics_apps = applications.where("all_metrics").select(APPLICATION_KEY)
    trees = metric_tree.join(
        broadcast_if_small(all_metrics_apps), APPLICATION_KEY, "left_semi"
    )
    full_catalogue = path_catalogue(config)
    entries = full_catalogue.selectExpr("pattern AS metric_path", "line_no AS entry_id")
    catalogue = compress_strict(entries, scope=()) if compressed else full_catalogue
    patterns = catalogue.agg(collect_list("pattern")).scalar()
    metrics_by_origin = {
        "configured": applications.where("NOT all_metrics").withColumn(
            "metric_name", explode(array_compact("metrics"))
        ),
        "catalogue": all_metrics_apps.withColumn("patterns", patterns).withColumn(
            "metric_name", explode("patterns")
        ),
        "discovered": walk_custom_metrics(trees).withColumnRenamed(
            "metric_path", "metric_name"
        ),
    }
    names = union_all(
        df.select(*APPLICATION_KEY, "metric_name", lit(origin).alias("origin"))
        for origin, df in metrics_by_origin.items()
    )
    preferred_origin = max_by("origin", col("origin") == "discovered")
    return names.groupBy(*APPLICATION_KEY, "metric_name").agg(
        preferred_origin.alias("origin")
    )
