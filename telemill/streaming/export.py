"""Streaming export that routes metric, baseline and event documents as they arrive."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from telemill.jobs.control import read_control, store_control
from telemill.jobs.loads import load_baselines, load_events, load_metrics
from telemill.jobs.preflight import check_settings
from telemill.layouts import BASELINE, EVENT, METRIC, Layout
from telemill.operators import APPLICATION_KEY, SERIES_KEY
from telemill.operators.control import (
    EVENT_DATA,
    METRIC_DATA,
    get_landed_watermarks,
    upsert_control,
)
from telemill.operators.relational import join_lookup, union_all
from telemill.plans.routes import ApplicationRouter
from telemill.runtime.counters import observe_metrics
from telemill.runtime.parallel import run_concurrently
from telemill.runtime.scratch import PartitionedDataset
from telemill.sinks import Load, Marks, Warehouse
from telemill.sinks.merge import collect_partition_days, stage_with_days
from telemill.sources.landing import FEEDS, Landing
from telemill.streaming.runner import StreamOptions, start_stream, get_step_markers
from telemill.table_names import EARLY_BASELINES, KNOWN_SERIES

STREAMED_FEEDS = {family: FEEDS[family] for family in (METRIC, BASELINE, EVENT)}


def start_export(
    config: DataFrame,
    landing: Landing,
    feed: Callable[[str], DataFrame],
    warehouse: Warehouse,
    options: StreamOptions,
) -> StreamingQuery:
    """Export all documents from the streams returned by `feed(name)`, regardless of timestamp.

    The three feeds share one query so that each batch processes metrics and baselines together.
    `landing` supplies the application listing and the baseline definitions. Settings are
    validated and resolved at startup, so changing them requires a restart.
    """
    streams = {family: feed(name) for family, name in STREAMED_FEEDS.items()}
    combined = union_all(
        stream.select(lit(family).alias("family"), struct("*").alias(family))
        for family, stream in streams.items()
    )
    settings = check_settings(config, landing.app_listing, warehouse)
    settings.require_event_catalogue()
    router = _BatchRouter(settings.routes, landing.baseline_defs, warehouse)
    return start_stream(combined, warehouse, options, router.apply)


class _BatchRouter:
    def __init__(
        self, routes: ApplicationRouter, baseline_defs: DataFrame, warehouse: Warehouse
    ):
        self._routes = routes
        self._baseline_defs = baseline_defs
        self._warehouse = warehouse

    def apply(self, batch: DataFrame, marks: Marks) -> None:
        """Load each family that isn't committed yet, then advance the source watermarks."""
        docs, metric_bands = self._stage(batch)
        baseline_loader = partial(self._baselines, metric_bands)
        loaders = {
            METRIC: self._metrics,
            BASELINE: baseline_loader,
            EVENT: self._events,
        }
        steps = [
            partial(loader, docs, get_step_markers(marks, family))
            for family, loader in loaders.items()
            if self._routes.tables(family)
            and not self._warehouse.has_reached(get_step_markers(marks, family))
        ]
        run_concurrently(self._warehouse.spark, steps)
        watermarks = get_landed_watermarks(docs[METRIC], METRIC_DATA).union(
            get_landed_watermarks(docs[EVENT], EVENT_DATA)
        )
        control = upsert_control(
            read_control(self._warehouse), watermarks, only_forward=True
        )
        store_control(self._warehouse, control, marks)

    def _stage(self, batch: DataFrame) -> tuple[dict[str, DataFrame], set[int]]:
        """Stage exported applications' documents by family and collect the metric id ranges (bands)."""
        common_columns = [
            coalesce(*(f"{family}.{name}" for family in STREAMED_FEEDS)).alias(name)
            for name in (*APPLICATION_KEY, "doc_id")
        ]
        keyed = batch.select("*", *common_columns, f"{METRIC}.metric_id")
        exported = join_lookup(
            keyed, self._routes.applications, APPLICATION_KEY, "doc_id", "left_semi"
        )
        band_expr = (
            f"if(family = '{METRIC}', {Layout.banded(keyed, 'metric_id').band}, NULL)"
        )
        exported, stats = observe_metrics(exported, bands=f"collect_set({band_expr})")
        partitions = PartitionedDataset(
            exported.select(batch.columns), "family", mixed=False
        )
        docs = {
            family: partitions[family].select(f"{family}.*")
            for family in STREAMED_FEEDS
        }
        return docs, set(stats["bands"])

    def _metrics(self, docs: Mapping[str, DataFrame], marks: Marks) -> None:
        routed = self._routes.metrics(docs[METRIC])
        load_metrics(self._warehouse, routed, self._routes.tables(METRIC), marks=marks)

    def _events(self, docs: Mapping[str, DataFrame], marks: Marks) -> None:
        routed = self._routes.events(docs[EVENT])
        load_events(self._warehouse, routed, self._routes.tables(EVENT), marks=marks)

    def _baselines(
        self, metric_bands: set[int], docs: Mapping[str, DataFrame], marks: Marks
    ) -> None:
        """Load baselines for exported series and buffer the rest until their series arrives.

        Buffered baselines are loaded once, by the batch in which their series first appears. Reads
        of both state tables are pruned to the metric id ranges affected by the batch.
        """
        warehouse = self._warehouse
        columns = docs[BASELINE].columns
        batch_series = self._routes.series(docs[METRIC])
        baselines = self._routes.baselines(docs[BASELINE], self._baseline_defs).select(
            columns
        )
        series_layout, baseline_layout = (
            Layout.banded(df, "metric_id") for df in (batch_series, baselines)
        )
        read_known_series = partial(
            warehouse.read_days, KNOWN_SERIES, like=batch_series
        )

        new_series = batch_series.join(
            read_known_series(metric_bands), SERIES_KEY, "left_anti"
        )
        new_series, new_bands = stage_with_days(new_series, series_layout)
        baseline_bands = (
            collect_partition_days(docs[BASELINE], baseline_layout) | new_bands
        )
        known_series = (
            read_known_series(baseline_bands)
            .unionByName(new_series)
            .withColumn("known", lit(True))
        )
        buffered = warehouse.read_days(EARLY_BASELINES, new_bands, like=baselines)
        flagged = join_lookup(
            baselines.unionByName(buffered), known_series, SERIES_KEY, "doc_id", "left"
        )
        partitions = PartitionedDataset(
            flagged, when(col("known"), "ready").otherwise("early"), mixed=False
        )
        load_baselines(
            warehouse,
            self._routes.baselines(partitions["ready"], self._baseline_defs),
            self._routes.tables(BASELINE),
            marks=marks,
            also=[
                Load.into(KNOWN_SERIES, series_layout, new_series),
                warehouse.replacing_days(
                    EARLY_BASELINES, baseline_layout, partitions["early"], new_bands
                ),
            ],
        )
