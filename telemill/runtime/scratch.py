"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and has accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from telemill.errors import SettingsError
from telemill.functions import ColumnOrName, as_column
from telemill.functions.sql import literal
from telemill.runtime.files import SharedPath
from telemill.runtime.sizing import estimate_input_bytes

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
REPARTITION_THRESHOLD_BYTES = 64 * 1024 * 1024

_scoped_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise SettingsError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="telemill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory scoped to the enclosing `scratch_scope`, or else the session."""
    scratch_dir = SharedPath(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_folder()
    scope = _scoped_paths.get()
    if scope is None:
        scratch_dir.remove_at_exit()
    else:
        scope.append(scratch_dir)
    return str(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch directories created in the block so they don't accumulate in long runs."""
    created_dirs: list[SharedPath] = []
    token = _scoped_paths.set(created_dirs)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for scratch_dir in created_dirs:
            scratch_dir.remove()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to temporary Parquet files and return a DataFrame that reads them."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'rows')}/data"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class PartitionedDataset:
    """A materialized DataFrame partitioned by a string key, so lookups read only one partition.

    Large inputs are first rebalanced by key to avoid writing one file per task and key value. Pass
    `mixed=False` to skip this shuffle if each task already holds only a few key values.
    """

    def __init__(self, rows: DataFrame, key: ColumnOrName, mixed: bool = True):
        keyed_df = rows.withColumn("_split", md5(as_column(key).cast("binary")))
        if mixed and estimate_input_bytes(rows) > REPARTITION_THRESHOLD_BYTES:
            keyed_df = keyed_df.hint("rebalance", "_split")
        self._stored = materialize(keyed_df, partition_by=["_split"])

    def __getitem__(self, value: str) -> DataFrame:
        return self._stored.where(f"_split = md5(binary({literal(value)}))").drop(
            "_split"
        )

    def all(self) -> DataFrame:
        return self._stored.drop("_split")
