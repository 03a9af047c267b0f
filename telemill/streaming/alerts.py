"""Alert on metric values that breach their default baseline, regardless of which arrives first."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from telemill.functions.times import HOUR_MS, period_start
from telemill.layouts import Layout
from telemill.operators import SERIES_KEY
from telemill.operators.baselines import (
    BASELINE_VALUE_COLUMNS,
    explode_by_hour,
    get_default_slices,
    is_breach,
    join_covering_slices,
)
from telemill.operators.relational import union_all
from telemill.operators.series import POINT_KEY, TIME_COLUMN, explode_point_versions
from telemill.sinks import Load, Marks, Warehouse
from telemill.sinks.merge import stage_with_days
from telemill.streaming.runner import StreamOptions, start_stream

_VALUE_COLUMNS = [*POINT_KEY, "value"]
_SLICE_COLUMNS = [
    *SERIES_KEY,
    "hour_ms",
    "slice_start",
    "slice_end",
    *BASELINE_VALUE_COLUMNS,
]
_ALERT_COLUMNS = [*_VALUE_COLUMNS, *BASELINE_VALUE_COLUMNS]


def start_baseline_alerts(
    metric_docs: DataFrame,
    baseline_docs: DataFrame,
    baseline_defs: DataFrame,
    warehouse: Warehouse,
    table: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Append each distinct breach to `table` once. Revised data does not retract earlier alerts.

    Join state is persisted in `<table>_values` and `<table>_slices`. Purge these tables to limit
    how long rows remain available to match late data from the other stream.
    """
    values = explode_point_versions(metric_docs, ["value"]).where("value IS NOT NULL")
    slices = get_default_slices(baseline_docs, baseline_defs).where(
        "baseline_deviation > 0"
    )
    combined = union_all(
        [
            values.select(
                *_VALUE_COLUMNS, period_start(TIME_COLUMN, HOUR_MS).alias("hour_ms")
            ),
            explode_by_hour(slices).select(_SLICE_COLUMNS),
        ]
    )
    return start_stream(
        combined, warehouse, options, partial(_match_batch, warehouse, table)
    )


def _match_batch(
    warehouse: Warehouse, table: str, batch: DataFrame, marks: Marks
) -> None:
    staged, days = stage_with_days(batch.distinct(), Layout.like(batch, time="hour_ms"))
    is_value = col("value").isNotNull()
    values = staged.where(is_value).select(_VALUE_COLUMNS)
    slices = staged.where(~is_value).select(_SLICE_COLUMNS)
    existing_values = warehouse.read_days(f"{table}_values", days, like=values)
    existing_slices = warehouse.read_days(f"{table}_slices", days, like=slices)

    # Existing values were already joined to existing slices in earlier batches.
    joined = join_covering_slices(
        values, slices.unionByName(existing_slices)
    ).unionByName(join_covering_slices(existing_values, slices))
    breaches = joined.where(is_breach()).select(_ALERT_COLUMNS).distinct()
    existing_alerts = warehouse.read_days(table, days, like=breaches)
    warehouse.commit(
        Load.of(
            table,
            breaches.join(existing_alerts, _ALERT_COLUMNS, "left_anti"),
            time=TIME_COLUMN,
        ),
        Load.of(f"{table}_values", values, time=TIME_COLUMN),
        Load.of(f"{table}_slices", slices, time="hour_ms"),
        marks=marks,
    )
