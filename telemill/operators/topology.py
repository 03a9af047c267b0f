"""Build a controller's topology of applications, tiers and nodes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from telemill.operators import APPLICATION_KEY
from telemill.operators.relational import keep_first, keep_last, union_all


def build_application_topology(app_listing: DataFrame) -> DataFrame:
    """Return one row per node, per tier without nodes, and per application with neither.

    A node whose tier isn't listed has null tier columns.
    """
    app_keys = ["controller", "app_id"]
    listings = keep_last(app_listing, app_keys, ["listing_id"])
    tiers = _explode_tiers(listings, app_keys).withColumn("listed_tier", col("tier_id"))
    tiers_and_nodes = tiers.join(
        _explode_nodes(listings, app_keys), [*app_keys, "tier_id"], "full"
    )
    return listings.join(tiers_and_nodes, app_keys, "left").select(
        *app_keys,
        "app_name",
        col("listed_tier").alias("tier_id"),
        "tier_name",
        "node_id",
        "node_name",
        "machine_name",
    )


def map_entities_to_tiers(app_listing: DataFrame) -> DataFrame:
    """Map each `TIER` or `NODE` entity to its tier, per application name."""
    renamed_df = app_listing.withColumnRenamed("app_name", "application")
    listings = keep_last(renamed_df, APPLICATION_KEY, ["listing_id"])
    tiers = _explode_tiers(listings, APPLICATION_KEY)
    nodes = _explode_nodes(listings, APPLICATION_KEY).join(
        tiers, [*APPLICATION_KEY, "tier_id"]
    )
    tier_columns = [*APPLICATION_KEY, "tier_id", "tier_name"]
    return union_all(
        [
            tiers.selectExpr(
                *tier_columns, "'TIER' AS entity_type", "tier_id AS entity_id"
            ),
            nodes.selectExpr(
                *tier_columns, "'NODE' AS entity_type", "node_id AS entity_id"
            ),
        ]
    )


def _explode_tiers(listings: DataFrame, app_keys: Sequence[str]) -> DataFrame:
    return _explode_members(listings, app_keys, "tiers").selectExpr(
        *app_keys, "id AS tier_id", "name AS tier_name"
    )


def _explode_nodes(listings: DataFrame, app_keys: Sequence[str]) -> DataFrame:
    return _explode_members(listings, app_keys, "nodes").selectExpr(
        *app_keys, "tier_id", "id AS node_id", "name AS node_name", "machine_name"
    )


def _explode_members(
    listings: DataFrame, app_keys: Sequence[str], array_column: str
) -> DataFrame:
    """Explode an array, dropping null ids and keeping the first element per application and id."""
    elements = listings.select(
        *app_keys, posexplode(array_column).alias("position", "member")
    )
    valid_elements = elements.select(*app_keys, "position", "member.*").where(
        "id IS NOT NULL"
    )
    return keep_first(valid_elements, [*app_keys, "id"], ["position"])
