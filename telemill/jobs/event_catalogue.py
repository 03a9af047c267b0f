"""Build the event type catalogue from landed events instead of maintaining it by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    lit,
    sort_array,
    trim,
    upper,
)

from telemill.operators.events import EVENT_KEY
from telemill.plans.settings import EVENT_TYPES, event_catalogue, with_section
from telemill.sinks.name_lists import escape_line, unescape_line


def summarize_event_types(event_docs: DataFrame) -> DataFrame:
    """Return the distinct event count and time range per trimmed, uppercased `event_type`."""
    return (
        event_docs.withColumn("event_type", upper(trim("event_type")))
        .where("event_type <> ''")
        .groupBy("event_type")
        .agg(
            count_distinct(*EVENT_KEY).alias("events"),
            F.min("event_time").alias("first_ms"),
            F.max("event_time").alias("last_ms"),
        )
    )


def write_event_catalogue(event_types: DataFrame, output_dir: str) -> None:
    """Write the `event_type` column to a new directory as text, one type per line."""
    event_types.orderBy("event_type").select(escape_line(col("event_type"))).write.text(
        output_dir
    )


def with_event_catalogue(config: DataFrame, path: str) -> DataFrame:
    """Return `config` with its event catalogue read from the text file or directory at `path`."""
    lines = config.sparkSession.read.text(path).select(
        unescape_line(col("value")).alias("line")
    )
    section = lines.agg(
        lit(EVENT_TYPES).alias("source_name"),
        lit("list").alias("kind"),
        sort_array(collect_list("line")).alias("text_lines"),
    )
    return with_section(config, EVENT_TYPES, section)


def compare_with_configured_types(
    event_types: DataFrame, config: DataFrame
) -> DataFrame:
    """Compare `summarize_event_types` output with `config`: types are `new`, `unseen` or `known`."""
    configured_types = (
        config.sparkSession.range(1)
        .select(event_catalogue(config).alias("lines"))
        .selectExpr("explode(array_distinct(lines)) AS event_type", "true AS written")
        .where("event_type <> ''")
    )
    status_expr = "if(written, if(events IS NULL, 'unseen', 'known'), 'new')"
    return event_types.join(configured_types, "event_type", "full").selectExpr(
        "event_type",
        f"{status_expr} AS status",
        "coalesce(events, 0) AS events",
        "first_ms",
        "last_ms",
    )
