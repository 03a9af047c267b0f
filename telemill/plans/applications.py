"""Resolve the applications to export and select their metrics, events and baselines."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    coalesce,
    col,
    exists,
    explode,
    inline,
    lit,
    lower,
    max_by,
    size,
    transform,
    try_reflect,
    when,
)

from telemill.functions import is_true, paths
from telemill.functions.text import parse_comma_list
from telemill.layouts import DEFAULT_TABLES
from telemill.operators import APPLICATION_KEY
from telemill.operators.relational import union_all
from telemill.plans.settings import get_controllers, event_catalogue

LISTED_APP_KEY = ["controller", "app_id"]
UNLISTED_APP_ID = -1
DEFAULT_GRANULARITY_MINUTES = 60
DEFAULT_SEVERITIES = ["INFO", "WARN", "ERROR"]


def resolve_applications(
    config: DataFrame,
    app_listing: DataFrame,
    include_iot: bool = False,
    default_tables: Mapping[str, str] = DEFAULT_TABLES,
) -> DataFrame:
    """Return one row per exported application, with its rule's settings and defaults applied.

    An explicitly named application is exported even if the controller does not list it, and all
    case variants of its name are excluded from regex matching. Every other active application uses
    the first regex rule that fully matches its name. An invalid regex matches nothing.
    """
    numbered_rules = transform(
        "app_rules", lambda rule, i: rule.withField("rule_no", i + 1)
    )
    named_rules = F.filter(numbered_rules, lambda rule: rule["name"].isNotNull())
    rules = get_controllers(config).select(
        "controller",
        "lag_minutes",
        F.filter(named_rules, lambda rule: ~is_true(rule["is_regex"])).alias(
            "explicit"
        ),
        F.filter(named_rules, lambda rule: is_true(rule["is_regex"])).alias(
            "expressions"
        ),
    )
    active_apps = app_listing.where(
        "active" if include_iot else "active AND category != 'iot'"
    )
    candidates = union_all(
        [
            active_apps.selectExpr(
                "controller", "app_name AS application", "app_id", "listing_id"
            ),
            rules.select("controller", explode("explicit.name").alias("application")),
        ]
    )
    return (
        candidates.groupBy(APPLICATION_KEY)
        .agg(
            coalesce(max_by("app_id", "listing_id"), lit(UNLISTED_APP_ID)).alias(
                "app_id"
            )
        )
        .join(rules, "controller")
        .select(
            *APPLICATION_KEY,
            "app_id",
            "lag_minutes",
            inline(F.slice(_matching_rules(), 1, 1)),
        )
        .drop("name", "is_regex")
        .withColumns(_settings_with_defaults(default_tables))
    )


def with_event_types(applications: DataFrame, config: DataFrame) -> DataFrame:
    """Filter to applications that export events and add an `event_types` array column.

    The array holds the catalogue's types, restricted to the include list if it is non-empty,
    minus those in the exclude list.
    """
    include_list = parse_comma_list("include_events")
    catalogue = col("event_catalogue")
    included = when(size(include_list) > 0, array_intersect(catalogue, include_list))
    selected = array_except(
        coalesce(included, catalogue), parse_comma_list("exclude_events")
    )
    return (
        applications.where("all_events")
        .withColumn("event_catalogue", event_catalogue(config))
        .withColumn("event_types", array_remove(selected, ""))
    )


def select_event_types(applications: DataFrame, config: DataFrame) -> DataFrame:
    """Return one row per application and selected event type, with its catalogue line number."""
    line_no = array_position("event_catalogue", col("event_type")).cast("int")
    return (
        with_event_types(applications, config)
        .withColumn("event_type", explode("event_types"))
        .select(*APPLICATION_KEY, "event_type", line_no.alias("line_no"))
    )


def select_baselines(
    applications: DataFrame, baseline_defs: DataFrame, name: str | None = None
) -> DataFrame:
    """Join each application to the baseline definitions to export for it.

    The application's rule selects either all baselines or only the default (the newest, if there
    are several). If `name` is given, baselines with exactly that name are selected instead.
    """
    is_selected = (
        should_export_baseline() if name is None else col("baseline_name") == name
    )
    return applications.join(with_default_flag(baseline_defs), LISTED_APP_KEY).where(
        is_selected
    )


def with_default_flag(baseline_defs: DataFrame) -> DataFrame:
    """Return listed applications' definitions, with at most one `is_default` per application."""
    default_id = F.max(when(col("default_baseline"), col("baseline_id")))
    is_default = col("baseline_id").eqNullSafe(
        default_id.over(Window.partitionBy(LISTED_APP_KEY))
    )
    listed_defs = baseline_defs.where(col("app_id") != UNLISTED_APP_ID)
    return listed_defs.withColumn("is_default", is_default)


def should_export_baseline() -> Column:
    """Return the export filter for `with_default_flag` rows joined to their application."""
    return col("is_default") | ~col("only_default_baseline")


def should_export_metric() -> Column:
    """Return the export filter for metric documents joined to their application."""
    matches_pattern = exists(
        "metrics", lambda pattern: paths.matches("metric_path", pattern)
    )
    return col("all_metrics") | is_true(matches_pattern)


def should_export_event() -> Column:
    """Return the export filter for events joined to the output of `with_event_types`."""
    matches_type = array_contains("event_types", col("event_type"))
    return matches_type & array_contains("severities", col("severity"))


def _matching_rules() -> Column:
    name = col("application")

    def matches_name(rule: Column) -> Column:
        # Unlike `rlike`, this returns null for an invalid regex instead of failing the job.
        java_method = [lit("java.util.regex.Pattern"), lit("matches")]
        return try_reflect(*java_method, rule["name"], name) == "true"

    has_explicit_rule = exists(
        "explicit", lambda rule: lower(rule["name"]) == lower(name)
    )
    return when(
        has_explicit_rule, F.filter("explicit", lambda rule: rule["name"] == name)
    ).when(name != "", F.filter("expressions", matches_name))


def _settings_with_defaults(default_tables: Mapping[str, str]) -> dict[str, Column]:
    granularity = when(col("granularity_minutes") > 0, col("granularity_minutes"))
    severities = when(
        size(parse_comma_list("severities")) > 0, parse_comma_list("severities")
    )
    return {
        "all_metrics": coalesce("all_metrics", lit(True)),
        "all_events": is_true("all_events"),
        "only_default_baseline": coalesce("only_default_baseline", lit(True)),
        "granularity_minutes": coalesce(granularity, lit(DEFAULT_GRANULARITY_MINUTES)),
        "severities": coalesce(severities, lit(DEFAULT_SEVERITIES)),
        **{
            f"{family}_table": lower(coalesce(f"{family}_table", lit(default)))
            for family, default in default_tables.items()
        },
    }
