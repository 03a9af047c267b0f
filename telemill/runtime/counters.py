"""Collect DataFrame metrics during an existing action, without an extra pass over the data."""

from __future__ import annotations

from functools import cached_property
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from telemill.functions.sql import quote_identifier


class ObservedMetrics:
    """Named aggregates of a DataFrame, available after an action has run on it.

    Counts observed in an action's final stage are exact. Counts observed before a shuffle can
    double-count retried tasks, so use them for reporting only.
    """

    def __init__(
        self, rows: DataFrame, aggregates: list[Column], observation: Observation
    ):
        self._rows = rows
        self._aggregates = aggregates
        self._observation = observation

    @cached_property
    def values(self) -> dict[str, Any]:
        try:
            return self._observation.get
        except Py4JJavaError:
            # AQE prunes stages with empty output along with their metrics, so recompute them.
            return self._rows.agg(*self._aggregates).first().asDict()

    def __getitem__(self, name: str) -> Any:
        return self.values[name]


def observe_metrics(
    rows: DataFrame, **metrics: Column | str
) -> tuple[DataFrame, ObservedMetrics]:
    """Return `rows` with the aggregates (Columns or SQL) attached, and a handle to read them."""
    observation = Observation()
    aggregates = [
        (
            F.expr(f"{expr} AS {quote_identifier(name)}")
            if isinstance(expr, str)
            else expr.alias(name)
        )
        for name, expr in metrics.items()
    ]
    return rows.observe(observation, *aggregates), ObservedMetrics(
        rows, aggregates, observation
    )
