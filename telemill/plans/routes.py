"""Filter landed documents by the export configuration and route them to target tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from telemill.layouts import (
    BASELINE,
    DEFAULT_TABLES,
    EVENT,
    FAMILIES,
    METRIC,
    SEARCH,
    TARGET_TABLE,
    family_suffix,
)
from telemill.operators import APPLICATION_KEY
from telemill.operators.flatten import get_latest_series_names, drop_placeholders
from telemill.operators.relational import join_lookup
from telemill.plans.applications import (
    LISTED_APP_KEY,
    resolve_applications,
    should_export_baseline,
    should_export_event,
    should_export_metric,
    with_default_flag,
    with_event_types,
)
from telemill.plans.searches import resolve_searches, route_to_search_tables
from telemill.runtime.counters import observe_metrics
from telemill.runtime.scratch import materialize
from telemill.table_names import TableNames, resolve_table_name_collision


class ApplicationRouter:
    """Routes documents to target tables using the resolved applications, materialized once.

    The data can be skewed towards one application, so lookups use a broadcast join, or a salted
    join if the applications exceed the broadcast threshold. Applications whose rule is in
    `skipped_rules` (`source_name`, `item_no`) are excluded.
    """

    def __init__(
        self,
        config: DataFrame,
        app_listing: DataFrame,
        names: TableNames = TableNames(),
        skipped_rules: DataFrame | None = None,
    ):
        self._config = config
        self._taken = names.taken
        resolved = resolve_applications(
            config, app_listing, default_tables=names.defaults
        )
        if skipped_rules is not None:
            rule_keys = skipped_rules.selectExpr(
                "source_name AS controller", "item_no AS rule_no"
            )
            resolved = resolved.join(rule_keys, rule_keys.columns, "left_anti")
        resolved, observed_tables = observe_metrics(
            resolved,
            **{family: collect_set(f"{family}_table") for family in DEFAULT_TABLES},
        )
        self.applications = materialize(resolved)
        self._configured_tables: dict[str, list[str]] = observed_tables.values

    def tables(self, family: str) -> list[str]:
        """Return the applications' target tables for the metric, baseline or event family."""
        return sorted(
            self.stored_name(family, name) for name in self._configured_tables[family]
        )

    def stored_name(self, family: str, table: str) -> str:
        """Return a configured table's target name, adding the family suffix on a collision."""
        return (
            table + family_suffix(family)
            if table in self._names_before(family)
            else table
        )

    def metrics(self, metric_docs: DataFrame) -> DataFrame:
        """Return the metric documents to export."""
        return (
            self._with_metric_rules(metric_docs)
            .where(should_export_metric())
            .drop("metrics")
        )

    def series(self, metric_docs: DataFrame) -> DataFrame:
        """Return the series that have a document to export, each with its latest `metricname`."""
        return get_latest_series_names(
            self._with_metric_rules(metric_docs), should_export_metric()
        )

    def baselines(
        self, baseline_docs: DataFrame, baseline_defs: DataFrame
    ) -> DataFrame:
        """Return the baseline documents to export, with the baseline name in `baseline`."""
        rules = self._rules(
            self.applications, BASELINE, "app_id", "only_default_baseline"
        )
        definitions = with_default_flag(baseline_defs).selectExpr(
            *LISTED_APP_KEY, "baseline_id", "is_default", "baseline_name AS baseline"
        )
        with_rules = join_lookup(
            baseline_docs, rules, APPLICATION_KEY, spread_by="doc_id"
        )
        with_defs = join_lookup(
            with_rules,
            definitions,
            [*LISTED_APP_KEY, "baseline_id"],
            spread_by="doc_id",
        )
        return with_defs.where(should_export_baseline())

    def events(self, event_docs: DataFrame) -> DataFrame:
        """Return the event documents to export."""
        event_apps = with_event_types(self.applications, self._config)
        rules = self._rules(event_apps, EVENT, "event_types", "severities")
        return join_lookup(
            event_docs, rules, APPLICATION_KEY, spread_by="doc_id"
        ).where(should_export_event())

    def searches(self, search_pages: DataFrame, name_limit: int) -> DataFrame:
        """Return the result pages of the configured searches."""
        routed = route_to_search_tables(
            search_pages, resolve_searches(self._config, name_limit)
        )
        return routed.withColumn(TARGET_TABLE, self._table(SEARCH, col(TARGET_TABLE)))

    def _with_metric_rules(self, metric_docs: DataFrame) -> DataFrame:
        rules = self._rules(self.applications, METRIC, "all_metrics", "metrics")
        return join_lookup(
            drop_placeholders(metric_docs), rules, APPLICATION_KEY, "doc_id"
        )

    def _rules(self, applications: DataFrame, family: str, *columns: str) -> DataFrame:
        table = self._table(family, col(f"{family}_table"))
        routed = applications.withColumn(TARGET_TABLE, table)
        return routed.selectExpr(*APPLICATION_KEY, TARGET_TABLE, *columns)

    def _table(self, family: str, name: Column) -> Column:
        """Resolve collisions between configured names so that families never share a table."""
        return resolve_table_name_collision(name, family, self._names_before(family))

    def _names_before(self, family: str) -> list[str]:
        preceding = FAMILIES[: FAMILIES.index(family)]
        return self._taken + [
            name for other in preceding for name in self._configured_tables[other]
        ]
