"""Track the strings that are truncated to fit their target columns during a load."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass

from telemill.functions.sql import literal, quote_identifier
from telemill.layouts import TARGET_TABLE, Layout
from telemill.runtime.counters import ObservedMetrics
from telemill.sinks import Target

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Truncation:
    """Truncation statistics for a column: `cut` of its `filled` (non-null) values exceeded `size`.

    If `table` is None, the statistics cover all tables in the load.
    """

    table: str | None
    column: str
    size: int
    filled: int
    cut: int
    longest: int
    example: str

    def __str__(self) -> str:
        qualified_name = (
            self.column if self.table is None else f"{self.table}.{self.column}"
        )
        example_text = f"{self.example!r} was stored as {self.example[: self.size]!r}"
        return f"{qualified_name}: {self.cut} of {self.filled} texts were cut; {example_text}"


class TruncationMonitor:
    """Builds aggregates that detect truncation in rows matching the SQL predicate `stored`."""

    def __init__(
        self,
        target: Target,
        layout: Layout,
        tables: Collection[str | None],
        stored: str = "true",
    ):
        sized_fields = (
            [] if target.keeps_cells_as_text else [f for f in layout.fields if f.size]
        )
        self._places = [(table, field) for table in tables for field in sized_fields]
        self._stored = stored

    def aggregates(self) -> dict[str, str]:
        agg_exprs = {}
        for i, (table, field) in enumerate(self._places):
            column = quote_identifier(field.name)
            predicate = self._stored
            if table is not None:
                predicate += f" AND {TARGET_TABLE} = {literal(table)}"
            too_long = f"octet_length({column}) > {field.size} AND length({column}) > {field.size}"
            oversized = f"if({too_long} AND {predicate}, {column}, NULL)"
            non_null_count = f"count_if({column} IS NOT NULL AND {predicate})"
            agg_exprs[f"cuts_{i}"] = (
                f"array({non_null_count}, count({oversized}), max(length({oversized})))"
            )
            agg_exprs[f"example_{i}"] = f"max({oversized})"
        return agg_exprs

    def cuts(self, metrics: ObservedMetrics) -> list[Truncation]:
        """Return statistics for the columns with truncated values, logging a warning for each."""
        column_stats = [
            Truncation(
                table,
                field.name,
                field.size,
                *metrics[f"cuts_{i}"],
                metrics[f"example_{i}"],
            )
            for i, (table, field) in enumerate(self._places)
        ]
        truncations = [stats for stats in column_stats if stats.cut]
        for truncation in truncations:
            log.warning("%s", truncation)
        return truncations
