"""The default target: Parquet tables partitioned by day."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from telemill.errors import CommandError, LoadError
from telemill.functions.sql import lookup_sql, quote_identifier
from telemill.layouts import TARGET_TABLE, Layout
from telemill.runtime.counters import observe_metrics
from telemill.runtime.files import SharedPath
from telemill.sinks.folder_target import (
    PART_COLUMN,
    FolderTarget,
    PartRewrite,
    WriteResult,
)
from telemill.sinks.lots import BUCKET_COLUMN, repartition_into_buckets
from telemill.sinks.target import Days, Load

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Minimum number of small files in a day partition before `tidy` compacts it.
COMPACTION_FILE_THRESHOLD = 8

# Spark streams shuffle writes for up to 200 partitions. Above that, it buffers rows in memory.
_BUCKETS = 200
# A task sorts all of its rows before writing unless it can keep one file open per day partition.
_MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 40


@dataclass(frozen=True)
class CompactionResult:
    """A table's data file count and total size before and after compaction."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int

    def __str__(self) -> str:
        return "{} files of {} bytes became {} files of {} bytes".format(*astuple(self))


@dataclass(frozen=True)
class _CompactionRewrite(PartRewrite):
    """A rewrite that produces at most `files[day]` files for each day, with one task per file."""

    files: Mapping[int, int] = field(default_factory=dict)


class Warehouse(FolderTarget):
    """Parquet tables under `<folder>/data/_write=<id>/_table=<name>/_day=<epoch day>`.

    Each load uses a single Spark write, regardless of how many tables it targets. A DataFrame
    returned by `read` is a snapshot that stays valid until `vacuum` is called.

    Writing sets `spark.sql.maxConcurrentOutputFileWriters` on the session if it is unset.
    """

    def read_together(self, tables: Sequence[str], layout: Layout) -> DataFrame:
        """Read several tables in a single scan instead of a union."""
        parts = [part for table in tables for part in self.parts(table)]
        if not parts:
            return super().read_together([], layout)
        table_expr = lookup_sql(
            {_table_folder_name(table): table for table in tables}, "_table"
        )
        return self._scan_with_folders(layout, parts, f"{table_expr} AS {TARGET_TABLE}")

    def days(self, table: str) -> set[int]:
        """Return the table's non-empty partition days or bands."""
        return set(self._stored(table).parts_by_day())

    def read_days(self, table: str, days: Days | None, like: DataFrame) -> DataFrame:
        """Read the given days. A missing table yields an empty DataFrame with `like`'s schema."""
        if not self.exists(table):
            return like.limit(0)
        return self.read_parts(table, self.parts(table, days))

    def replacing_days(
        self,
        table: str,
        layout: Layout,
        df: DataFrame,
        days: Days,
        grouped: bool = False,
    ) -> Load:
        """Build a `PartRewrite` that overwrites the given day partitions with `df`."""
        parts = self.parts(table, days) if self.exists(table) else ()
        return PartRewrite.of_parts(table, layout, df, parts, grouped)

    def file_sizes(self, table: str) -> list[int]:
        """Return the size in bytes of each of the table's data files."""
        return [
            size
            for part in self.parts(table)
            for size in (self._root / part).file_sizes()
        ]

    def compact(
        self, table: str, file_bytes: int = TARGET_FILE_BYTES
    ) -> CompactionResult:
        """Compact each day's small files into files of about `file_bytes`, without changing rows.

        Parts whose average file size is at least half the target size are skipped.
        """
        if file_bytes <= 0:
            raise CommandError("the file size must be positive")
        old_sizes = self.file_sizes(table)
        # Compacted data compresses better, so the new files may be small enough to compact again.
        while self._merge_small_files(table, file_bytes, fewest=2):
            pass
        new_sizes = self.file_sizes(table)
        return CompactionResult(
            len(old_sizes), sum(old_sizes), len(new_sizes), sum(new_sizes)
        )

    def tidy(self) -> None:
        for table, metadata in self._manifests.current().tables.items():
            if any(
                len(parts) >= COMPACTION_FILE_THRESHOLD
                for parts in metadata.parts_by_day().values()
            ):
                self._merge_small_files(
                    table, TARGET_FILE_BYTES, fewest=COMPACTION_FILE_THRESHOLD
                )

    def _merge_small_files(self, table: str, file_bytes: int, fewest: int) -> bool:
        """Compact days with at least `fewest` small files and return whether any were compacted."""
        parts_to_compact, files_per_day = [], {}
        for day, parts in self._stored(table).parts_by_day().items():
            sizes = {part: (self._root / part).file_sizes() for part in parts}
            small_parts = [
                part
                for part in parts
                if 2 * sum(sizes[part]) < file_bytes * len(sizes[part])
            ]
            small_file_sizes = [size for part in small_parts for size in sizes[part]]
            if len(small_file_sizes) >= fewest:
                parts_to_compact += small_parts
                files_per_day[day] = max(1, round(sum(small_file_sizes) / file_bytes))
        if parts_to_compact:
            df = self.read_parts(table, parts_to_compact).withColumn(
                TARGET_TABLE, lit(table)
            )
            layouts = {table: self.layout(table)}
            self.commit(
                _CompactionRewrite(
                    df,
                    layouts,
                    retires=frozenset(parts_to_compact),
                    files=files_per_day,
                )
            )
        return bool(parts_to_compact)

    def _write(self, load: Load) -> dict[str, WriteResult]:
        folders = {table: _table_folder_name(table) for table in load.layouts}
        count_exprs = {
            name: f"count_if(_table = '{name}')" for name in folders.values()
        }
        df, metrics = observe_metrics(
            _with_partition_columns(load, folders), rows_in="count(*)", **count_exprs
        )
        write_path = f"data/_write={uuid.uuid4().hex}"
        _enable_concurrent_writers(df.sparkSession)
        df.write.partitionBy("_table", "_day").parquet(str(self._root / write_path))
        if unrouted_count := metrics["rows_in"] - sum(
            metrics[name] for name in folders.values()
        ):
            raise LoadError(
                f"{unrouted_count} rows are bound for none of {list(folders)}"
            )

        def build_write_result(name: str) -> WriteResult:
            parts = self._below(f"{write_path}/_table={name}", "_day=")
            return WriteResult(
                metrics[name],
                {part: (_parse_partition_day(part),) * 2 for part in parts},
            )

        return {table: build_write_result(name) for table, name in folders.items()}

    def _scan(self, layout: Layout, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(layout.ddl).parquet(
            *(f"{self._root}/{p}" for p in parts)
        )

    def _scan_located(self, layout: Layout, parts: Sequence[str]) -> DataFrame:
        part_expr = "concat('data/_write=', _write, '/_table=', _table, '/_day=', _day)"
        return self._scan_with_folders(layout, parts, f"{part_expr} AS {PART_COLUMN}")

    def _scan_with_folders(
        self, layout: Layout, parts: Sequence[str], extra_expr: str
    ) -> DataFrame:
        """Read the layout's columns plus `extra_expr`, a SQL expression over partition columns."""
        reader = self.spark.read.schema(
            f"{layout.ddl}, _write string, _table string, _day string"
        )
        reader = reader.option("basePath", f"{self._root}/data")
        df = reader.parquet(*(f"{self._root}/{part}" for part in parts))
        return df.selectExpr(*map(quote_identifier, layout.names), extra_expr)

    def _files(self, part: str) -> list[SharedPath]:
        return [self._root / part]

    def _parts_on_disk(self) -> Iterator[str]:
        for write_path in self._below("data", "_write="):
            yield from self._below(write_path, "_temporary")
            for table_path in self._below(write_path, "_table="):
                yield from self._below(table_path, "_day=")

    def _below(self, folder: str, prefix: str) -> list[str]:
        names = (self._root / folder).names()
        return [f"{folder}/{name}" for name in names if name.startswith(prefix)]


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers unless the session already configures them.

    The setting is never reverted, as a write that another thread planned without a sort would fail.
    """
    if spark.conf.get(_MAX_OPEN_FILES_KEY, None) is None:
        spark.conf.set(_MAX_OPEN_FILES_KEY, _MAX_OPEN_FILES)


def _with_partition_columns(load: Load, folders: Mapping[str, str]) -> DataFrame:
    """Project rows to the layout, add `_table` and `_day`, and repartition them if needed."""
    layout = load.joint_layout
    folder_expr = lookup_sql(folders, TARGET_TABLE)
    df = layout.fit(
        load.rows, f"{folder_expr} AS _table", f"{layout.epoch_day} AS _day"
    )
    if isinstance(load, _CompactionRewrite):
        return repartition_into_buckets(df, layout, layout.names, load.files).drop(
            BUCKET_COLUMN
        )
    if isinstance(load, PartRewrite) and load.grouped:
        return df
    if layout.time is None and layout.band is None:
        return df.hint("rebalance")
    # AQE coalesces small partitions and splits those of a skewed table or day into even tasks.
    return df.hint("rebalance", _BUCKETS, "_table", "_day")


def _parse_partition_day(part: str) -> int:
    return int(part.rpartition("=")[2])


def _table_folder_name(table: str) -> str:
    digest = hashlib.sha256(table.encode()).hexdigest()
    return f"{re.sub('[^A-Za-z0-9]', '_', table)[:64]}-{digest[:12]}"
