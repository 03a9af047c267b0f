"""Table names that aren't derived from an application rule or a search."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

from telemill.errors import SettingsError
from telemill.layouts import (
    BASELINE,
    DEFAULT_TABLES,
    EVENT,
    METRIC,
    SEARCH,
    family_suffix,
)

# Auxiliary tables that jobs maintain in a target alongside the exported data.
SIDE_TABLES = (
    WINDOWS_TABLE := "export_windows",
    LOAD_HISTORY := "load_history",
    LANDED_FILES := "landed_files",
    LANDED_SERIES := "landed_series",
    REJECTED_VALUES := "rejected_metric_values",
    SEARCH_ERRORS := "search_errors",
    SEARCH_PROGRESS := "search_progress",
    QUARANTINE := "quarantined_responses",
    INGESTED_CALLS := "ingested_calls",
    FAILED_SEARCHES := "failed_search_answers",
    CALL_OUTCOMES := "call_outcomes",
    CALLS_TO_REPEAT := "calls_to_repeat",
    KNOWN_SERIES := "exported_series",
    EARLY_BASELINES := "early_baseline_docs",
    METRIC_LISTS := "metric_lists",
    PARKED_METRICS := "parked_metric_docs",
)
PARSED_TABLES = {
    METRIC: "parsed_metrics",
    BASELINE: "parsed_baselines",
    EVENT: "parsed_events",
    SEARCH: "parsed_search_cells",
}


@dataclass(frozen=True)
class TableNames:
    """A target's control table and the default tables used when an application rule sets none."""

    control: str = "run_control"
    metric: str = DEFAULT_TABLES[METRIC]
    baseline: str = DEFAULT_TABLES[BASELINE]
    event: str = DEFAULT_TABLES[EVENT]

    def __post_init__(self) -> None:
        if self.taken.count(self.control.lower()) > 1:
            raise SettingsError(f"the control table can't be called {self.control!r}")

    @property
    def defaults(self) -> dict[str, str]:
        return {family: getattr(self, family) for family in DEFAULT_TABLES}

    @property
    def taken(self) -> list[str]:
        """Reserved names that exported tables must not use."""
        return [self.control.lower(), *SIDE_TABLES, *PARSED_TABLES.values()]


def resolve_table_name_collision(
    name: Column, family: str, reserved_names: list[str]
) -> Column:
    """Return the configured table name, appending the family suffix if the name is reserved."""
    return when(
        name.isin(reserved_names), concat(name, lit(family_suffix(family)))
    ).otherwise(name)
