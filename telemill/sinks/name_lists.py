"""Per-application lists of metric names to poll, stored as text files for the collectors."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from telemill.errors import LoadError
from telemill.functions.naming import file_name
from telemill.runtime.counters import observe_metrics
from telemill.runtime.files import SharedPath
from telemill.runtime.sizing import broadcast_if_small

# Escape sequences for characters that cannot appear in a line. The backslash must come first.
ESCAPES = (
    ("\\", r"\x5c"),
    ("\n", r"\x0a"),
    ("\r", r"\x0d"),
    ("\N{BYTE ORDER MARK}", r"\bom"),
)


class NameListStore:
    """Stores one name per line under `<folder>/refresh-<n>/list=<application>/origin=<origin>/`.

    Each refresh writes a full snapshot of all lists. Readers use the latest completed refresh,
    so they never see a mix of old and new names.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = SharedPath(spark, folder)

    def write(self, names_df: DataFrame) -> int:
        """Replace all lists with `names_df` (controller, application, metric_name, origin)."""
        lines_df = names_df.select(
            file_name("controller", "application").alias("list"),
            "origin",
            escape_line(col("metric_name")).alias("value"),
        )
        # Range partitioning keeps a short list in one file and splits a very long one across tasks.
        num_partitions = self._spark.sparkContext.defaultParallelism
        lines_df, metrics = observe_metrics(
            lines_df.repartitionByRange(num_partitions, *lines_df.columns),
            names="count(*)",
        )
        refresh_path = self._refresh(max(self._numbers(), default=0) + 1)
        lines_df.write.partitionBy("list", "origin").text(str(refresh_path))
        (refresh_path / "_COMPLETE").publish_text("")
        return metrics["names"]

    def read(self, applications_df: DataFrame) -> DataFrame:
        """Read the current metric names for `applications_df` (controller, application)."""
        refresh_paths = (
            self._refresh(version) for version in sorted(self._numbers(), reverse=True)
        )
        current_path = next(
            (path for path in refresh_paths if (path / "_COMPLETE").exists()), None
        )
        if current_path is None:
            raise LoadError(f"no metric lists have been written to {self._folder}")
        reader = self._spark.read.schema("value string, list string, origin string")
        lines_df = reader.text(str(current_path))
        if not any(name.startswith("list=") for name in current_path.names()):
            lines_df = lines_df.limit(0)
        app_lookup_df = applications_df.select(
            "controller",
            "application",
            file_name("controller", "application").alias("list"),
        )
        return lines_df.join(broadcast_if_small(app_lookup_df), "list").select(
            "controller",
            "application",
            unescape_line(col("value")).alias("metric_name"),
            "origin",
        )

    def _numbers(self) -> list[int]:
        matches = (
            re.fullmatch(r"refresh-(\d+)", name) for name in self._folder.names()
        )
        return [int(match[1]) for match in matches if match]

    def _refresh(self, version: int) -> SharedPath:
        return self._folder / f"refresh-{version:06d}"


def escape_line(text: Column) -> Column:
    """Escape text so that it is written as exactly one line."""
    return _replace_all(text, ESCAPES)


def unescape_line(line: Column) -> Column:
    """Reverse the escaping applied by `escape_line`."""
    return _replace_all(
        line, [(escape, character) for character, escape in reversed(ESCAPES)]
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(lambda acc, pair: replace(acc, *map(lit, pair)), replacements, text)
