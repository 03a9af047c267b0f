"""Read folders of JSON files, one service response per file, as landing tables.

Metadata that isn't in the response comes from `name=value` partition directories in its path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
)

from telemill.runtime.files import SharedPath
from telemill.runtime.scratch import materialize
from telemill.sources.landing import empty_frame
from telemill.sources.payloads import HTTP_OK
from telemill.sources.schemas import NODE, TIER

# Maps each JSON key of an application listing to its category, in listing order.
LISTING_KEYS = {
    "analyticsApplication": "analytics",
    "apiMonitoringApplications": "api",
    "apmApplications": "apm",
    "cloudMonitoringApplication": "cloud",
    "dbMonApplication": "database",
    "eumWebApplications": "web",
    "iotApplications": "iot",
    "mobileAppContainers": "mobile",
    "simApplication": "servers",
}
# These categories contain a single application instead of an array.
SINGLE_APP_CATEGORIES = {"analytics", "cloud", "database", "servers"}

# JSON schemas for each object type. Field order matches the landing table columns.
_APPLICATION_SCHEMA = "struct<id: bigint, name: string, active: boolean>"
_TIER_SCHEMA = (
    "id bigint, name string, type string, agentType string, numberOfNodes int"
)
_NODE_SCHEMA = """id bigint, name string, type string, tierId bigint, tierName string, machineId bigint,
    machineName string, machineOSType string, machineAgentVersion string, appAgentVersion string,
    agentType string, machineAgentPresent boolean, appAgentPresent boolean"""
_BASELINE_SCHEMA = """id bigint, applicationId bigint, name string, seasonality string, numberOfDays int,
    fixed boolean, allData boolean, defaultBaseline boolean"""
_SAVED_SEARCH_SCHEMA = "searchName string, limit bigint, adqlQueries array<string>"


def read_responses(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Read `raw_responses` from `<folder>/kind=/controller=/application=/<response id>.json`."""
    reader = spark.readStream if stream else spark.read
    files = reader.schema(
        "value string, kind string, controller string, application string"
    ).text(folder, wholetext=True, pathGlobFilter="*.json")
    response_id = "CAST(substring_index(_metadata.file_name, '.', 1) AS bigint)"
    return files.selectExpr(
        f"{response_id} AS response_id",
        f"{response_id} AS call_id",
        "1 AS attempt",
        "kind",
        "controller",
        "application",
        "_metadata.file_modification_time AS fetched_at",
        f"{HTTP_OK} AS http_status",
        "value AS payload",
    )


def read_app_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Read `app_listing` from three response types; `listing_id` is sequential per controller.

    The inputs are `<folder>/applications/controller=/`, `<folder>/tiers/controller=/app_id=/` and
    `<folder>/nodes/controller=/app_id=/`. Tiers and nodes are optional.
    """
    ddl_fields, categories = [], []
    for key, name in LISTING_KEYS.items():
        is_single = name in SINGLE_APP_CATEGORIES
        apps = col(f"answer.{key}")
        ddl_fields.append(
            f"{key} {_APPLICATION_SCHEMA}"
            if is_single
            else f"{key} array<{_APPLICATION_SCHEMA}>"
        )
        apps = array(apps) if is_single else apps
        categories.append(struct(lit(name).alias("name"), apps.alias("apps")))
    listing_window = Window.partitionBy("controller").orderBy("category_no", "position")
    applications = (
        _read_metadata_responses(
            spark, f"{folder}/applications", "controller string", ", ".join(ddl_fields)
        )
        .select(
            "controller", posexplode(array(*categories)).alias("category_no", "group")
        )
        .select("*", posexplode("group.apps").alias("position", "app"))
        .where("app.id IS NOT NULL")
        .withColumn("listing_id", row_number().over(listing_window).cast("bigint"))
        .selectExpr(
            "listing_id",
            "controller",
            "group.name AS category",
            "app.id AS app_id",
            "app.name AS app_name",
            "coalesce(app.active, false) AS active",
        )
    )
    listing = applications
    for name, json_ddl, landing_ddl in (
        ("tiers", _TIER_SCHEMA, TIER),
        ("nodes", _NODE_SCHEMA, NODE),
    ):
        responses = _read_metadata_responses(
            spark,
            f"{folder}/{name}",
            "controller string, app_id bigint",
            f"array<struct<{json_ddl}>>",
        )
        components = responses.withColumn(
            name, col("answer").cast(f"array<{landing_ddl}>")
        ).drop("answer")
        listing = listing.join(components, ["controller", "app_id"], "left")
    return listing.select(*applications.columns, "tiers", "nodes")


def read_baseline_defs(spark: SparkSession, folder: str) -> DataFrame:
    """Read `baseline_defs` from JSON arrays of definitions under `<folder>/controller=/`."""
    responses = _read_metadata_responses(
        spark, folder, "controller string", f"array<struct<{_BASELINE_SCHEMA}>>"
    )
    return responses.select("controller", inline("answer")).selectExpr(
        "id AS baseline_id",
        "controller",
        "applicationId AS app_id",
        "name AS baseline_name",
        "seasonality",
        "coalesce(numberOfDays, 0) AS number_of_days",
        "coalesce(fixed, false) AS is_fixed",
        "coalesce(allData, false) AS all_data",
        "coalesce(defaultBaseline, false) AS default_baseline",
    )


def with_saved_searches(config: DataFrame, folder: str) -> DataFrame:
    """Return the config with each controller's `searches` read from `<folder>/controller=/`.

    Searches without query text are kept so that settings validation reports them.
    """
    schema = f"array<struct<{_SAVED_SEARCH_SCHEMA}>>"
    saved_searches = _read_metadata_responses(
        config.sparkSession, folder, "controller string", schema
    ).select(
        col("controller").alias("source_name"),
        col("answer").cast(config.schema["searches"].dataType).alias("saved"),
    )
    joined = config.join(saved_searches, "source_name", "left")
    return joined.withColumn("searches", coalesce("saved", "searches")).drop("saved")


def _read_metadata_responses(
    spark: SparkSession, folder: str, partition_ddl: str, json_ddl: str
) -> DataFrame:
    """Read metadata responses, failing fast on malformed JSON as the whole export depends on them."""
    schema = f"value string, {partition_ddl}"
    response = from_json("value", json_ddl, {"mode": "FAILFAST"})
    if not any("=" in name for name in SharedPath(spark, folder).names()):
        return empty_frame(spark, schema).withColumn("answer", response).drop("value")
    files = spark.read.schema(schema).text(
        folder, wholetext=True, pathGlobFilter="*.{json,txt}"
    )
    return materialize(files.withColumn("answer", response).drop("value"))
