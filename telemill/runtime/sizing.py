"""Size-aware helpers for broadcasting, partitioning and collecting DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from telemill.errors import LoadError

BROADCAST_BYTES = 4 * 1024 * 1024
MAX_COLLECT_ROWS = 200_000
# Compressed arrays grow to roughly 100 times their on-disk size when exploded and sorted.
NESTED_BYTES_PER_TASK = 2 * 1024 * 1024
MAX_TASKS = 20_000

_UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk size of all inputs to `rows`, treating unknown sizes as very large.

    The sizes come from Spark's existing file listing, so this triggers no job or file I/O.
    """
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        sources.apply(i).computeStats().sizeInBytes() for i in range(sources.size())
    )
    return sum(int(str(size)) for size in sizes)


def broadcast_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if the input size is at most `max_bytes`; otherwise let Spark decide.

    Input size only bounds DataFrames that filter, project, explode or aggregate their input, so
    `materialize` join results first. Above the threshold, the join shuffles and AQE splits any
    skewed partitions.
    """
    return broadcast(rows) if estimate_input_bytes(rows) <= max_bytes else rows


def estimate_sort_partitions(exploded_df: DataFrame) -> int:
    """Estimate a partition count for sorting exploded rows that keeps per-task data bounded.

    AQE sizes partitions by compressed shuffle bytes, a poor estimate of the memory needed for
    consecutive sorts. Falls back to `spark.sql.shuffle.partitions` if the input size is unknown.
    """
    spark = exploded_df.sparkSession
    input_bytes = estimate_input_bytes(exploded_df)
    if input_bytes >= _UNKNOWN_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(-(-input_bytes // NESTED_BYTES_PER_TASK), MAX_TASKS)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def collect_bounded(
    rows: DataFrame, description: str, max_rows: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect planning metadata, such as column names, to the driver.

    Raises `LoadError` instead of truncating if there are more than `max_rows` rows.
    """
    collected_rows = rows.limit(max_rows + 1).collect()
    if len(collected_rows) > max_rows:
        raise LoadError(f"more than {max_rows} {description}")
    return collected_rows
