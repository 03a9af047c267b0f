"""Refresh the lists of metric names that collectors poll."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from telemill.plans.metric_lists import build_metric_lists
from telemill.sinks.name_lists import NameListStore

log = logging.getLogger(__name__)


def refresh_metric_lists(
    store: NameListStore,
    config: DataFrame,
    applications: DataFrame,
    metric_tree: DataFrame,
) -> int:
    """Rebuild the metric lists for the resolved `applications` and return the number of names."""
    name_count = store.write(build_metric_lists(applications, metric_tree, config))
    log.info("the metric lists hold %d names", name_count)
    return name_count
