"""Read and update the control table, which tracks each source's export watermark.

A source is identified by controller, application and datatype; searches use the service's host
and the account. Sources match case-insensitively, and `_` and `%` are literals, not wildcards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    lower,
    struct,
    unix_millis,
    when,
)

from telemill.functions.times import format_command_date
from telemill.operators import APPLICATION_KEY
from telemill.operators.relational import filter_by_values

SOURCE_KEY_COLUMNS = [*APPLICATION_KEY, "datatype"]

METRIC_DATA = "MetricData"
EVENT_DATA = "EventData"
SEARCH_DATA = "AnalyticsData"


def source_key() -> Column:
    """Build the case-insensitive key of a source."""
    return expr(
        "struct(lower(controller), lower(application), lower(datatype)) AS source_key"
    )


def is_source(controller: str, application: str, datatype: str) -> Column:
    """Return whether a row matches the given source, ignoring case."""
    target_key = array(
        *(lower(lit(part)) for part in (controller, application, datatype))
    )
    return array(*map(lower, SOURCE_KEY_COLUMNS)) == target_key


def get_landed_watermarks(docs: DataFrame, datatype: str) -> DataFrame:
    """Build control rows with each application's latest fetch time as the watermark."""
    return docs.groupBy(*APPLICATION_KEY, lit(datatype).alias("datatype")).agg(
        unix_millis(F.max("fetched_at")).alias("lastruntimestamp")
    )


def upsert_control(
    control: DataFrame, updates: DataFrame, only_forward: bool = False
) -> DataFrame:
    """Upsert watermarks into the control rows; `change` is `updated`, `inserted` or `kept`.

    Existing rows keep their casing. If a source has several updates, the latest timestamp is
    used. It overwrites even a later stored watermark unless `only_forward` is set.
    """
    latest_updates = updates.groupBy(source_key()).agg(
        F.min(struct(*SOURCE_KEY_COLUMNS)).alias("spelling"),
        F.max("lastruntimestamp").alias("new_time"),
    )
    resolve_watermark = greatest if only_forward else coalesce
    change_type = (
        when(col("new_time").isNull(), "kept")
        .when(col("datatype").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        control.select("*", source_key())
        .join(latest_updates, "source_key", "full")
        .select(
            *(
                coalesce(column, f"spelling.{column}").alias(column)
                for column in SOURCE_KEY_COLUMNS
            ),
            resolve_watermark("new_time", "lastruntimestamp").alias("lastruntimestamp"),
            change_type.alias("change"),
        )
    )


def get_control_status(
    control: DataFrame,
    controller: str | None = None,
    application: str | None = None,
    datatype: str | None = None,
) -> DataFrame:
    """Filter control rows by exact match and add the watermark in command date format."""
    filtered = filter_by_values(
        control, controller=controller, application=application, datatype=datatype
    )
    return filtered.withColumn("last_run", format_command_date("lastruntimestamp"))
