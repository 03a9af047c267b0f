"""Exporter settings: the schedule and accessors for the `export_config` table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, posexplode

from telemill.errors import SettingsError
from telemill.functions.text import url_host
from telemill.sources.text_lists import parse_path_catalogue

EVENT_TYPES = "event_types"
RESERVED_WORDS = "reserved_words"
PATH_CATALOGUE = "path_catalogue"


@dataclass(frozen=True)
class Schedule:
    """Scheduling settings for incremental exports.

    A source without a control row starts with a lookback of `first_run_hours`. Windows are capped
    at `max_days` and lag behind the current time to allow for late-arriving data.
    """

    first_run_hours: int = 48
    max_days: int = 14
    default_lag_minutes: int = 5
    poll_minutes: float = 60
    list_refresh_hours: float = 12

    def __post_init__(self) -> None:
        if min(self.max_days, self.poll_minutes, self.list_refresh_hours) <= 0:
            raise SettingsError(
                "max_days, poll_minutes and list_refresh_hours must be positive"
            )


def get_controllers(config: DataFrame) -> DataFrame:
    """Return the controller sections, with the source name in `controller`."""
    return config.where("kind = 'controller'").withColumn(
        "controller", col("source_name")
    )


def get_accounts(config: DataFrame) -> DataFrame:
    """Return the search account sections, with the `account` name and the service `host`."""
    sections = config.where("kind = 'account'")
    return sections.withColumns(
        {"account": col("source_name"), "host": url_host("url")}
    )


def path_catalogue(config: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Return the path catalogue entries, optionally filtered to `groups`."""
    section = _get_section(config, PATH_CATALOGUE)
    lines = section.select(posexplode("text_lines").alias("position", "line"))
    return parse_path_catalogue(
        lines.selectExpr("position + 1 AS line_no", "line"), groups
    )


def reserved_words(config: DataFrame) -> Column:
    """Return the lowercased reserved words as an array column usable in any DataFrame."""
    return _list_array(config, RESERVED_WORDS, "lower(line)")


def event_catalogue(config: DataFrame) -> Column:
    """Return the event type catalogue's lines, trimmed and uppercased, as an array column."""
    return _list_array(config, EVENT_TYPES, "upper(trim(coalesce(line, '')))")


def get_rule_values(config: DataFrame, option: str) -> DataFrame:
    """Return the non-null values of an application rule option, in a column of the same name."""
    return config.select(explode(f"app_rules.{option}").alias(option)).dropna()


def get_configured_patterns(config: DataFrame) -> DataFrame:
    """Return the distinct metric patterns across all application rules."""
    patterns = get_rule_values(config, "metrics").select(
        explode("metrics").alias("pattern")
    )
    return patterns.where("pattern IS NOT NULL").distinct()


def with_section(config: DataFrame, name: str, section: DataFrame) -> DataFrame:
    """Upsert `section` into the configuration, replacing any section called `name`."""
    other_sections = config.where(col("source_name") != name)
    return other_sections.unionByName(section, allowMissingColumns=True)


def _get_section(config: DataFrame, name: str) -> DataFrame:
    return config.where(col("source_name") == name)


def _list_array(config: DataFrame, name: str, line_expr: str) -> Column:
    lines = _get_section(config, name).selectExpr(
        f"transform(text_lines, line -> {line_expr})"
    )
    return lines.scalar()
