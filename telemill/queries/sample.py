"""Constants and helpers for running the built-in queries on March 2025 sample data."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from telemill.jobs.control import store_control
from telemill.runtime.scratch import create_scratch_folder
from telemill.sinks import Warehouse
from telemill.sources.landing import Landing


def march_date(day: int) -> datetime:
    """Return midnight UTC on the given day of March 2025."""
    return datetime(2025, 3, day, tzinfo=timezone.utc)


NOW = march_date(31)
CONTROLLER = "alder.apm.example"
APPLICATION_NAME = "storefront-prod"


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty, session-scoped warehouse."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"))


def create_warehouse_with_control(landing: Landing) -> Warehouse:
    """Create a temporary warehouse seeded with the landed control table."""
    warehouse = create_temp_warehouse(landing.spark)
    store_control(warehouse, landing.run_control)
    return warehouse


def split_by_fetch_time(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split `df` into two batches: rows fetched before `cutoff` and rows fetched at or after it."""
    is_before_cutoff = col("fetched_at") < cutoff
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)
