"""Commit, delete and update logic shared by the Parquet warehouse and the CSV directory."""

from __future__ import annotations

import re
from abc import abstractmethod
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from telemill.errors import LoadError, UnknownTableError
from telemill.functions import is_true
from telemill.functions.sql import literal, quote_identifier
from telemill.layouts import TARGET_TABLE, Layout
from telemill.runtime.files import SharedPath
from telemill.runtime.parallel import run_concurrently
from telemill.sinks.manifest import Manifest, ManifestStore, StoredTable
from telemill.sinks.target import (
    Days,
    Load,
    Marks,
    Selection,
    Target,
    require_same_family,
)
from telemill.sources.landing import empty_frame
from telemill.table_names import TableNames

# Column added by `locate` to identify the part that contains each row.
PART_COLUMN = "_part"


@dataclass(frozen=True)
class PartRewrite(Load):
    """A load that replaces specific parts of its table.

    `grouped` means the rows are already clustered by day and can be written without a shuffle.
    """

    retires: frozenset[str] = frozenset()
    grouped: bool = False

    @classmethod
    def of_parts(
        cls,
        table: str,
        layout: Layout,
        df: DataFrame,
        parts: Collection[str],
        grouped: bool = False,
    ) -> PartRewrite:
        routed_df = df.withColumn(TARGET_TABLE, lit(table))
        return cls(
            routed_df, {table: layout}, retires=frozenset(parts), grouped=grouped
        )


@dataclass(frozen=True)
class WriteResult:
    """The row count and parts a load wrote for one table, with each part's first and last day."""

    rows: int = 0
    parts: Mapping[str, tuple[int, int]] = field(default_factory=dict)


class FolderTarget(Target):
    """Base class for targets that store tables as files under one folder.

    Files are immutable. Deletes and updates rewrite only the parts that contain matching rows.
    """

    # Parts committed by this process, keyed by folder. Only these parts are ever deleted.
    _committed: dict[str, set[str]] = {}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        names: TableNames = TableNames(),
        name_limit: int | None = None,
    ):
        super().__init__(spark, names, name_limit)
        self.folder = str(folder)
        self._root = SharedPath(spark, self.folder)
        self._manifests = ManifestStore(self._root / ".manifests", self._settle)
        self._own_parts = self._committed.setdefault(str(self._root), set())

    @abstractmethod
    def _write(self, load: Load) -> dict[str, WriteResult]:
        """Write the rows of a load to new parts."""

    @abstractmethod
    def _scan(self, layout: Layout, parts: Sequence[str]) -> DataFrame:
        """Read the given parts of one table."""

    @abstractmethod
    def _scan_located(self, layout: Layout, parts: Sequence[str]) -> DataFrame:
        """Read the given parts like `_scan`, adding `PART_COLUMN`."""

    @abstractmethod
    def _files(self, part: str) -> list[SharedPath]:
        """Return the files or folders that make up a part."""

    @abstractmethod
    def _parts_on_disk(self) -> Iterator[str]:
        """Yield every part under the folder, including uncommitted ones."""

    def _as_stored(self, layout: Layout) -> Layout:
        """Convert a layout to the form in which this target stores it."""
        return layout

    def _settle(self, manifest: Manifest) -> None:
        """Sync the files with a new manifest, for readers that bypass the manifest."""

    def table_names(self) -> list[str]:
        return sorted(self._manifests.current().tables)

    def layout(self, table: str) -> Layout:
        return self._stored(table).layout

    def layouts(self) -> dict[str, Layout]:
        return {
            name: table.layout
            for name, table in self._manifests.current().tables.items()
        }

    def marks(self) -> Marks:
        return dict(self._manifests.current().marks)

    def read(self, table: str) -> DataFrame:
        return self.read_parts(table, self.parts(table))

    def parts(self, table: str, days: Days | None = None) -> list[str]:
        """Return the table's parts, optionally pruned to those that overlap `days`."""
        return self._stored(table).parts_on(days)

    def read_parts(self, table: str, parts: Sequence[str]) -> DataFrame:
        layout = self.layout(table)
        return (
            self._scan(layout, parts) if parts else empty_frame(self.spark, layout.ddl)
        )

    def locate(self, table: str, days: Days | None = None) -> DataFrame:
        """Read the rows for `days`, adding `PART_COLUMN`. Rows from other days may be included."""
        layout = self.layout(table)
        parts = self.parts(table, days)
        if not parts:
            return empty_frame(self.spark, f"{layout.ddl}, {PART_COLUMN} string")
        return self._scan_located(layout, parts)

    def commit(self, *loads: Load, marks: Marks | None = None) -> dict[str, int]:
        rewrites = [self._as_rewrite(load) for load in loads if load.layouts]
        for rewrite in rewrites:
            self._check_types(rewrite)
        results = run_concurrently(
            self.spark, [partial(self._write, load) for load in rewrites]
        )
        row_counts: Counter[str] = Counter()
        with self._manifests.next_version() as manifest:
            for rewrite, results_by_table in zip(rewrites, results):
                for table, result in results_by_table.items():
                    _update_manifest(manifest, table, rewrite, result)
                    row_counts[table] += result.rows
            manifest.marks.update(marks or {})
        self._own_parts.update(manifest.added)
        return dict(row_counts)

    def delete(self, table: str, selection: Selection) -> int:
        matched_count, retained_df, parts = self._divide(table, selection)
        if matched_count:
            self.commit(
                PartRewrite.of_parts(
                    table, self.layout(table), retained_df, parts, grouped=True
                )
            )
        return matched_count

    def update(
        self, table: str, selection: Selection, assignments: Mapping[str, str]
    ) -> int:
        layout = self.layout(table)
        matched_count, _, parts = self._divide(table, selection)
        predicate = _build_predicate(selection)
        updated_columns = {
            name: when(predicate, expr(value).cast(layout.field(name).type)).otherwise(
                col(quote_identifier(name))
            )
            for name, value in assignments.items()
        }
        updated_df = self.read_parts(table, parts).withColumns(updated_columns)
        if matched_count:
            days_unchanged = layout.band is None and layout.time not in assignments
            self.commit(
                PartRewrite.of_parts(
                    table, layout, updated_df, parts, grouped=days_unchanged
                )
            )
        return matched_count

    def drop(self, table: str) -> None:
        parts = self._stored(table).parts
        with self._manifests.next_version() as manifest:
            del manifest.tables[table]
        self._remove(self._own_parts.intersection(parts))

    def vacuum(self) -> None:
        """Delete files written by this process that are no longer referenced by any table.

        Files from other runs are never deleted here; use `unused_files` to list them.
        """
        owned_parts = set(self._own_parts)
        self._remove(owned_parts - self._used_parts())
        self._manifests.expire()

    def unused_files(self) -> list[str]:
        """List unreferenced paths, which are safe to delete while no job is running."""
        orphaned_parts = sorted(set(self._parts_on_disk()) - self._used_parts())
        files = [file for part in orphaned_parts for file in self._files(part)]
        return [str(file) for file in files + self._manifests.outdated_files()]

    def _stored(self, table: str) -> StoredTable:
        try:
            return self._manifests.current().tables[table]
        except KeyError:
            raise UnknownTableError(f"there is no table {table!r}") from None

    def _used_parts(self) -> set[str]:
        return self._manifests.current().parts()

    def _remove(self, owned_parts: Collection[str]) -> None:
        for part in owned_parts:
            for file in self._files(part):
                file.remove()
        self._own_parts.difference_update(owned_parts)

    def _divide(
        self, table: str, selection: Selection
    ) -> tuple[int, DataFrame, list[str]]:
        """Return the matched row count, the unmatched rows in affected parts, and those parts.

        Finding matches reads only the predicate's columns. Parts in which every row matches
        are not scanned again.
        """
        part_counts_df = (
            self.locate(table, selection.days)
            .groupBy(PART_COLUMN)
            .agg(
                count("*").alias("held"),
                count_if(_build_predicate(selection)).alias("selected"),
            )
            .where("selected > 0")
        )
        part_counts = part_counts_df.collect()
        partially_matched_parts = [
            row[PART_COLUMN] for row in part_counts if row.selected < row.held
        ]
        retained_df = self.read_parts(table, partially_matched_parts).where(
            ~_build_predicate(selection)
        )
        return (
            sum(row.selected for row in part_counts),
            retained_df,
            [row[PART_COLUMN] for row in part_counts],
        )

    def _as_rewrite(self, load: Load) -> PartRewrite:
        if isinstance(load, PartRewrite):
            return load
        layouts = {
            table: self._as_stored(layout) for table, layout in load.layouts.items()
        }
        table, incoming_layout = next(iter(layouts.items()))
        if load.replaces is None or not self.exists(table):
            return PartRewrite(load.rows, layouts)
        if load.replaces.condition is None:
            return PartRewrite(
                load.rows, layouts, retires=frozenset(self._stored(table).parts)
            )
        _, retained_df, parts = self._divide(table, load.replaces)
        df = retained_df.unionByName(
            incoming_layout.fit(load.rows), allowMissingColumns=True
        )
        return PartRewrite.of_parts(
            table, self.layout(table).evolved_for(incoming_layout), df, parts
        )

    def _check_types(self, load: Load) -> None:
        tables = self._manifests.current().tables
        for table in load.layouts.keys() & tables.keys():
            require_same_family(table, tables[table].layout, load.layouts[table])
            for incoming in load.layouts[table].fields:
                existing = tables[table].layout.field(incoming.name)
                if existing is not None and existing.type != incoming.type:
                    raise LoadError(
                        f"{table}.{existing.name} is {existing.type}, not {incoming.type}"
                    )


def _update_manifest(
    manifest: Manifest, table: str, rewrite: PartRewrite, result: WriteResult
) -> None:
    incoming_layout = rewrite.layouts[table]
    existing = manifest.tables.get(table, StoredTable(incoming_layout))
    if not rewrite.retires.issubset(existing.parts):
        raise LoadError(f"{table!r} was changed by another job during the rewrite")
    retained_parts = {
        part: days
        for part, days in existing.parts.items()
        if part not in rewrite.retires
    }
    manifest.tables[table] = StoredTable(
        existing.layout.evolved_for(incoming_layout), retained_parts | result.parts
    )


def _build_predicate(selection: Selection) -> Column:
    condition = selection.condition or "true"
    if selection.parameters:
        literals = map(literal, selection.parameters)
        condition = re.sub(r"\?", lambda _: next(literals), condition)
    return is_true(expr(condition))
