"""Split each day's rows into buckets that a single task can process and write as one file."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from telemill.functions.sql import lookup_sql, quote_identifier
from telemill.layouts import Layout
from telemill.runtime.sizing import collect_bounded

BUCKET_COLUMN = "_lot"
ROWS_PER_LOT = 1_000_000


def count_rows_per_day(rows: DataFrame, layout: Layout) -> dict[int, int]:
    """Return the row count for each non-empty day or band."""
    return dict(collect_bounded(rows.groupBy(expr(layout.epoch_day)).count(), "days"))


def repartition_by_row_count(
    rows: DataFrame, layout: Layout, keys: Sequence[str]
) -> DataFrame:
    """Run a counting pass, then repartition into buckets of up to roughly `ROWS_PER_LOT` rows."""
    buckets_per_day = {
        day: -(-count // ROWS_PER_LOT)
        for day, count in count_rows_per_day(rows, layout).items()
    }
    return repartition_into_buckets(rows, layout, keys, buckets_per_day or {0: 1})


def repartition_into_buckets(
    rows: DataFrame,
    layout: Layout,
    keys: Sequence[str],
    buckets_per_day: Mapping[int, int],
) -> DataFrame:
    """Hash each day's rows by `keys` into that day's buckets, with one partition per bucket.

    Windows and aggregations whose keys include `BUCKET_COLUMN` need no further shuffle.
    """
    offsets = dict(
        zip(buckets_per_day, accumulate(buckets_per_day.values(), initial=0))
    )
    offset, num_buckets = (
        expr(lookup_sql(mapping, layout.epoch_day))
        for mapping in (offsets, buckets_per_day)
    )
    bucket_id = offset + pmod(xxhash64(*map(quote_identifier, keys)), num_buckets)
    return rows.withColumn(BUCKET_COLUMN, bucket_id.cast("int")).repartitionById(
        sum(buckets_per_day.values()), BUCKET_COLUMN
    )
