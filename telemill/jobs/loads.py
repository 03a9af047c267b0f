"""Flatten routed documents and append them to their tables, collecting counts in the same pass.

Backfills, scheduled exports and streams all load through these functions.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from telemill.jobs.cuts import Truncation, TruncationMonitor
from telemill.layouts import (
    BASELINE_LAYOUT,
    EVENT_LAYOUT,
    METRIC_LAYOUT,
    TARGET_TABLE,
    Field,
    Layout,
)
from telemill.operators.flatten import (
    IS_PLACEHOLDER,
    flatten_baselines,
    flatten_events,
    flatten_metrics,
)
from telemill.runtime.counters import observe_metrics
from telemill.sinks import Load, Marks, Target
from telemill.table_names import REJECTED_VALUES

log = logging.getLogger(__name__)

# Metric values that have no timestamp, with their source document and position.
REJECTED_VALUES_LAYOUT = Layout(
    (
        Field("doc_id", "bigint"),
        Field("value_no", "int"),
        *(
            column
            for column in METRIC_LAYOUT.fields
            if not column.name.startswith("starttime")
        ),
    )
)


@dataclass(frozen=True)
class LoadReport:
    """Load statistics for one family. `details` counts the rows that were not loaded, by reason."""

    family: str
    attempted: int = 0
    tables: Mapping[str, int] = field(default_factory=dict)
    details: Mapping[str, int] = field(default_factory=dict)
    seconds: float = 0.0
    cuts: Sequence[Truncation] = ()

    @property
    def loaded(self) -> int:
        return sum(self.tables.values())

    def __str__(self) -> str:
        counts = {"attempted": self.attempted, "loaded": self.loaded, **self.details}
        counts["cut_texts"] = sum(truncation.cut for truncation in self.cuts)
        summary = ", ".join(
            f"{count} {name.replace('_', ' ')}" for name, count in counts.items()
        )
        return f"{self.family}: {summary} in {self.seconds:.1f} s"


@dataclass(frozen=True)
class Audit:
    """Audit settings for a load.

    An audited load reports truncation per table. It also writes row counts, grouped by the SQL
    expressions in `keys`, to `table` in the same commit as the data.
    """

    table: str
    keys: Sequence[str]

    def tally(self, df: DataFrame, row_count: Column | None = None) -> Load:
        """Build the load of audit counts, weighting each row of `df` by `row_count` (default 1)."""
        weight = lit(1) if row_count is None else row_count
        keyed_df = df.select(*map(expr, self.keys), weight.alias("weight"))
        counts = keyed_df.groupBy(keyed_df.columns[:-1]).agg(
            F.sum("weight").alias("row_count")
        )
        return Load.of(self.table, counts)


def report_load(
    family: str,
    start_time: float,
    tables: Mapping[str, int],
    attempted: int,
    cuts: Sequence[Truncation] = (),
    **details: int,
) -> LoadReport:
    """Log and return a load report. `start_time` must be a `time.monotonic()` value."""
    report = LoadReport(
        family, attempted, tables, details, time.monotonic() - start_time, cuts
    )
    log.info("%s", report)
    return report


@dataclass(frozen=True)
class FamilyLoader:
    """Appends one family's documents to their tables.

    Rows produced by `flatten` are loaded if they match the SQL predicate `stored`. `details` holds
    named predicates for counting the remaining rows. Rows matching its `rejected` predicate are
    written to `REJECTED_VALUES` in the same pass.
    """

    layout: Layout
    flatten: Callable[[DataFrame], DataFrame]
    stored: str = "true"
    details: Mapping[str, str] = field(default_factory=dict)

    def __call__(
        self,
        target: Target,
        docs: DataFrame,
        tables: Collection[str],
        *,
        due: Column | None = None,
        marks: Marks | None = None,
        also: Sequence[Load] = (),
        audit: Audit | None = None,
    ) -> LoadReport:
        """Load the rows, filtered by `due` if given, in one commit with `also` and `marks`."""
        start_time = time.monotonic()
        df = self.flatten(docs) if due is None else self.flatten(docs).where(due)
        audit_loads = [audit.tally(df.where(self.stored))] if audit else []
        monitor = TruncationMonitor(
            target, self.layout, tables if audit else [None], self.stored
        )
        count_exprs = {
            name: f"count_if({condition})" for name, condition in self.details.items()
        }
        df, metrics = observe_metrics(
            df, attempted="count(*)", **count_exprs, **monitor.aggregates()
        )
        load = self._load(df, tables)
        written_counts = target.commit(load, *audit_loads, *also, marks=marks)
        if not load.layouts:
            return LoadReport(self.layout.family)
        return report_load(
            self.layout.family,
            start_time,
            {table: written_counts[table] for table in tables},
            metrics["attempted"],
            monitor.cuts(metrics),
            **{name: metrics[name] for name in count_exprs},
        )

    def _load(self, df: DataFrame, tables: Collection[str]) -> Load:
        layouts = dict.fromkeys(tables, self.layout)
        if "rejected" not in self.details:
            return Load(df.where(self.stored), layouts)
        is_rejected = expr(self.details["rejected"])
        routed_df = df.where(expr(self.stored) | is_rejected).withColumns(
            {
                TARGET_TABLE: when(is_rejected, REJECTED_VALUES).otherwise(
                    col(TARGET_TABLE)
                ),
                "doc_id": when(is_rejected, col("doc_id")),
                "value_no": when(is_rejected, col("value_no")),
            }
        )
        return Load(routed_df, {**layouts, REJECTED_VALUES: REJECTED_VALUES_LAYOUT})


load_metrics = FamilyLoader(
    METRIC_LAYOUT,
    flatten_metrics,
    stored=f"NOT {IS_PLACEHOLDER} AND starttimeinmillis IS NOT NULL",
    details={
        "skipped": IS_PLACEHOLDER,
        "rejected": f"NOT {IS_PLACEHOLDER} AND starttimeinmillis IS NULL",
    },
)
# The input documents must include the `metricname` and `baseline` columns.
load_baselines = FamilyLoader(
    BASELINE_LAYOUT,
    flatten_baselines,
    stored="has_value AND starttimeinmillis IS NOT NULL",
    details={"without_value": "NOT has_value"},
)
load_events = FamilyLoader(EVENT_LAYOUT, flatten_events)
