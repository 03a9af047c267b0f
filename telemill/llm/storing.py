"""Materialize intermediate DataFrames and release their disk space as early as possible.

A corpus job shuffles roughly its full input several times. Each step is written to the shared
checkpoint directory so it survives executor loss, and its shuffle files are deleted immediately.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from telemill.runtime.scratch import create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage, clean up its shuffle files, and read the result back."""
    return _write_and_read_back(df, create_scratch_folder(df.sparkSession, "rows"))


def materialized_step(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a transformation to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        output_dir = create_scratch_folder(df.sparkSession, "rows")
        with scratch_scope():
            return _write_and_read_back(step(df, *args, **kwargs), output_dir)

    return wrapper


def _write_and_read_back(df: DataFrame, output_dir: str) -> DataFrame:
    spark = df.sparkSession
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(f"{output_dir}/data", compression="zstd")
    return spark.read.schema(df.schema).parquet(f"{output_dir}/data")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle cleanup, unless the user or another thread already enabled it."""
    if spark.conf.get(SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, "false")
