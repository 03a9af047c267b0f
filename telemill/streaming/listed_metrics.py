"""Export the metrics on each application's metric list, refreshing the lists periodically."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, unix_millis
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.times import HOUR_MS
from telemill.jobs.loads import load_metrics
from telemill.layouts import METRIC, Layout
from telemill.operators import APPLICATION_KEY
from telemill.operators.metric_names import NAME
from telemill.operators.relational import join_lookup
from telemill.operators.wildcards import match_patterns
from telemill.plans.metric_lists import build_metric_lists
from telemill.plans.routes import ApplicationRouter
from telemill.plans.settings import Schedule
from telemill.runtime.counters import observe_metrics
from telemill.runtime.scratch import materialize
from telemill.sinks import Load, Marks, Warehouse
from telemill.sinks.folder_target import PART_COLUMN, PartRewrite
from telemill.sources.landing import Landing
from telemill.streaming.runner import StreamOptions, start_stream
from telemill.table_names import METRIC_LISTS, PARKED_METRICS

log = logging.getLogger(__name__)

_BUILT_AT_KEY = f"{METRIC_LISTS}/built_at"
_RELEASED_FOR_KEY = f"{PARKED_METRICS}/released_for"


def start_listed_export(
    metric_docs: DataFrame,
    landing: Landing,
    warehouse: Warehouse,
    options: StreamOptions,
    refresh_hours: float = Schedule.list_refresh_hours,
) -> StreamingQuery:
    """Export documents that match a path or pattern on their application's metric list.

    Lists are rebuilt after `refresh_hours` from the current settings, listing and metric tree in
    `landing`, so new metrics and applications don't require a restart. Routed documents that match
    no list are buffered in `PARKED_METRICS` and loaded after the first refresh that includes them.

    List age is based on document fetch times. If `metric_tree_times` exists, a refresh uses only
    the entries listed as of that time, so a replay reproduces the live run exactly.
    """

    def process_batch(batch: DataFrame, marks: Marks) -> None:
        docs, stats = observe_metrics(batch, fetched="unix_millis(max(fetched_at))")
        docs = materialize(docs)
        now_ms = stats["fetched"]
        built_at = warehouse.marks().get(_BUILT_AT_KEY)
        if now_ms is None:
            return
        routes = ApplicationRouter(
            landing.export_config, landing.app_listing, warehouse.names
        )
        if built_at is None or now_ms - built_at >= refresh_hours * HOUR_MS:
            _rebuild_lists(routes, landing, warehouse, now_ms)
        _load_listed_metrics(
            routes, routes.metrics(docs).select(docs.columns), warehouse, marks
        )

    return start_stream(metric_docs, warehouse, options, process_batch)


def _rebuild_lists(
    routes: ApplicationRouter, landing: Landing, warehouse: Warehouse, now_ms: int
) -> None:
    tree = landing.metric_tree
    if landing.has_parquet("metric_tree_times"):
        future_entries = landing.metric_tree_times.where(
            unix_millis("listed_at") > now_ms
        )
        tree = tree.join(future_entries, "entry_id", "left_anti")
    metric_lists = build_metric_lists(
        routes.applications, tree, landing.export_config, compressed=False
    )
    overwrite_load = Load.overwriting(
        METRIC_LISTS, Layout.like(metric_lists), metric_lists
    )
    warehouse.commit(overwrite_load, marks={_BUILT_AT_KEY: now_ms})


def _load_listed_metrics(
    routes: ApplicationRouter, docs: DataFrame, warehouse: Warehouse, marks: Marks
) -> None:
    """Load listed documents and buffer the rest, rechecking the buffer after each list refresh."""
    refresh_marks = {_RELEASED_FOR_KEY: warehouse.marks()[_BUILT_AT_KEY]}
    parts_to_rewrite: list[str] = []
    if warehouse.exists(PARKED_METRICS) and not warehouse.has_reached(refresh_marks):
        buffered = _join_metric_lists(warehouse.locate(PARKED_METRICS), warehouse)
        parts_to_rewrite = [
            part
            for (part,) in buffered.where("listed")
            .select(PART_COLUMN)
            .distinct()
            .collect()
        ]
        docs = docs.unionByName(warehouse.read_parts(PARKED_METRICS, parts_to_rewrite))
    flagged = _join_metric_lists(docs, warehouse)
    unlisted, stats = observe_metrics(
        flagged.where("listed IS NULL"), documents="count(*)"
    )
    layout = Layout.like(docs, time="fetched_at")
    load_metrics(
        warehouse,
        routes.metrics(flagged.where("listed")),
        routes.tables(METRIC),
        marks={**marks, **refresh_marks},
        also=[PartRewrite.of_parts(PARKED_METRICS, layout, unlisted, parts_to_rewrite)],
    )
    log.info("parked %d metric documents that are on no list", stats["documents"])


def _join_metric_lists(docs: DataFrame, warehouse: Warehouse) -> DataFrame:
    patterns = warehouse.read(METRIC_LISTS).withColumnRenamed("metric_name", "pattern")
    matched = match_patterns(docs.select(NAME).distinct(), patterns, APPLICATION_KEY)
    listed_paths = materialize(matched.select(NAME).distinct()).withColumn(
        "listed", lit(True)
    )
    return join_lookup(docs, listed_paths, NAME, spread_by="doc_id", how="left")
