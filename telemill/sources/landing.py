"""Readers for the landing folder, where the collectors write one table per feed."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, regexp_replace, unix_millis

from telemill.layouts import BASELINE, EVENT, METRIC, SEARCH
from telemill.runtime.files import SharedPath
from telemill.sources.schemas import TABLE_SCHEMAS

FEEDS = {
    METRIC: "metric_docs",
    BASELINE: "baseline_docs",
    EVENT: "event_docs",
    SEARCH: "search_pages",
}

# The source file path column, and the SQL expression that adds it to a scan.
FILE_COLUMN = "landed_file"
FILE_PATH_EXPR = f"_metadata.file_path AS {FILE_COLUMN}"


@dataclass(frozen=True)
class FileFeed:
    """A feed that supports reading a subset of the files at `location`.

    `read` returns the documents in the given files or folders, with `FILE_COLUMN` added. Raw
    response feeds also provide `stage`, which parses the files once into scratch storage and
    returns the same documents from there, along with the responses to quarantine.
    """

    location: str
    read: Callable[[Sequence[str]], DataFrame]
    stage: Callable[[Sequence[str]], tuple[DataFrame, DataFrame]] | None = None

    def listing(self, spark: SparkSession) -> DataFrame:
        """List each file's `FILE_COLUMN`, `version` and glob-escaped `path` without reading it."""
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        escaped_path = regexp_replace("path", r"[\\*?{}\[\]]", r"\\$0").alias("path")
        version = concat_ws(" ", "length", unix_millis("modificationTime")).alias(
            "version"
        )
        return reader.load(self.location).select(
            expr(FILE_PATH_EXPR), version, escaped_path
        )


class Landing:
    """Job input tables, loaded lazily on access.

    A table is read from `<folder>/<name>.parquet`, falling back to `<name>.jsonl` (one record per
    line) or `<name>.json` (an array of records, useful for hand-written settings). DataFrames and
    file feeds passed by keyword override the tables in the folder. If no folder is given, all
    other tables are empty.
    """

    metric_docs: DataFrame
    baseline_docs: DataFrame
    event_docs: DataFrame
    search_pages: DataFrame
    txn_records: DataFrame
    metric_tree: DataFrame
    metric_tree_times: DataFrame
    raw_responses: DataFrame
    app_listing: DataFrame
    baseline_defs: DataFrame
    run_control: DataFrame
    export_config: DataFrame
    target_columns: DataFrame

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        **tables: DataFrame | FileFeed,
    ):
        unknown_tables = sorted(tables.keys() - TABLE_SCHEMAS.keys())
        if unknown_tables:
            raise TypeError(f"unknown input tables: {unknown_tables}")
        self.spark = spark
        self.folder = folder
        self._feeds = {
            name: feed for name, feed in tables.items() if isinstance(feed, FileFeed)
        }
        vars(self).update(
            {name: tables[name] for name in tables.keys() - self._feeds.keys()}
        )

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if feed := self._feeds.get(name):
            return feed.read([feed.location]).drop(FILE_COLUMN)
        if self.folder is None:
            return empty_frame(self.spark, TABLE_SCHEMAS[name])
        return read_table(self.spark, self.folder, name)

    def file_feed(self, name: str) -> FileFeed | None:
        """Return a `FileFeed`, or None if Parquet statistics suffice or it isn't file-based."""
        if name in vars(self):
            return None
        if name in self._feeds:
            return self._feeds[name]
        if name in (FEEDS[METRIC], FEEDS[BASELINE]) and self.has_parquet(name):
            return self.parquet_files(name)
        return None

    def parquet_files(self, name: str) -> FileFeed:
        """Return a Parquet landing table as a file feed."""
        location = f"{self.folder}/{name}.parquet"
        return FileFeed(location, partial(_read_files, self.spark, name, location))

    def has_parquet(self, name: str) -> bool:
        location = f"{self.folder}/{name}.parquet"
        return self.folder is not None and SharedPath(self.spark, location).exists()

    def record_sets(self) -> dict[str, DataFrame]:
        """Return the searchable tables: `txn_records` and the folder's other `*_records` tables."""
        files = (
            [] if self.folder is None else SharedPath(self.spark, self.folder).names()
        )
        matches = (
            re.fullmatch(r"((?!txn_)\w+_records)\.parquet", file) for file in files
        )
        other_tables = {
            m[1]: self.spark.read.parquet(f"{self.folder}/{m[0]}") for m in matches if m
        }
        return {"txn_records": self.txn_records, **other_tables}

    def feed(self, name: str) -> DataFrame:
        """Read a table as a stream; see `read_feed`."""
        return read_feed(self.spark, self.folder, name)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current files of a landing table as a batch DataFrame."""
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    parquet_path = f"{folder}/{name}.parquet"
    if not SharedPath(spark, parquet_path).exists():
        for suffix in ("jsonl", "json"):
            path = f"{folder}/{name}.{suffix}"
            if SharedPath(spark, path).exists():
                return reader.json(path, multiLine=suffix == "json", mode="FAILFAST")
    return reader.parquet(parquet_path)


def _read_files(
    spark: SparkSession, name: str, location: str, paths: Sequence[str]
) -> DataFrame:
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    if SharedPath(spark, location).is_folder():
        # Set basePath so that Spark discovers any partition columns in the parent folders.
        reader = reader.option("basePath", location)
    return reader.parquet(*paths).selectExpr("*", FILE_PATH_EXPR)


def read_feed(
    spark: SparkSession, folder: str, name: str, max_bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Stream the Parquet files that arrive in the folder `<folder>/<name>.parquet`.

    A backlog is processed in micro-batches of about `max_bytes_per_batch`.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.parquet(f"{folder}/{name}.parquet")


def empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{ddl}>>)) LIMIT 0")


def literal_frame(
    spark: SparkSession, ddl: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a small metadata DataFrame. Unlike `createDataFrame`, this needs no Python workers."""
    query = "SELECT inline(from_json(:rows, :type))"
    return spark.sql(query, {"rows": json.dumps(rows), "type": f"array<struct<{ddl}>>"})
