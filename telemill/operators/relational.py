"""Relational operators that preserve parallelism on skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from telemill.functions import ColumnOrName
from telemill.runtime.scratch import materialize
from telemill.runtime.sizing import (
    BROADCAST_BYTES,
    broadcast_if_small,
    estimate_input_bytes,
)

ROWS_PER_SALT = 50_000
# Keys beyond this limit each hold under 1/10,000 of the rows and are joined without salting.
MAX_SALTED_KEYS = 10_000


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row when sorted by `order`.

    Spark also applies the one-row-per-key limit before the shuffle, so each task shuffles only
    one row even for a heavily duplicated key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", row_number).where("_place = 1").drop("_place")


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by `keys`, keeping the last row when sorted by `order`."""
    return keep_first(rows, keys, [desc(column) for column in order])


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join skewed `rows` to a lookup table with one or a few rows per key (inner, left or semi).

    The lookup is broadcast if it is small enough, before or after materialization. Otherwise hot
    keys are detected by row count and salted: their rows are distributed by a hash of the
    `spread_by` column, and the matching lookup rows are replicated for each salt value.
    """
    if estimate_input_bytes(lookup_df) > BROADCAST_BYTES:
        lookup_df = materialize(lookup_df)
    if estimate_input_bytes(lookup_df) <= BROADCAST_BYTES:
        return rows.join(broadcast(lookup_df), list(keys), how)
    hot_keys = (
        rows.groupBy(*keys)
        .agg(ceil(count("*") / ROWS_PER_SALT).alias("_salts"))
        .where("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = broadcast_if_small(materialize(hot_keys))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_rows = add_salt(rows, pmod(xxhash64(spread_by), num_salts))
    replicated_lookup = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_by_values(rows: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter for each given column, skipping filters set to None."""
    for column, value in filters.items():
        if value is not None:
            rows = rows.where(col(column) == value)
    return rows
