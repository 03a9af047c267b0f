"""Distributed connected components for graphs too large for a single machine.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
components in MapReduce and beyond" (SoCC 2014). It needs few iterations, even for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from telemill.llm.storing import materialize, materialized_step
from telemill.operators.relational import join_lookup


@materialized_step
def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Root nodes have no output row of their own.
    """
    endpoints = links.columns
    edges = links.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialize(edges.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return not (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
        .where("least < node AND degree > 1")
        .count()
    )


@materialized_step
def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return (
        join_lookup(edges, min_neighbours, ["low"], spread_by="high", how="left")
        .select("high", coalesce("least", "low").alias("low"))
        .distinct()
    )


@materialized_step
def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    return (
        join_lookup(edges, min_neighbours, ["high"], spread_by="low")
        .selectExpr("if(low = least, high, low) AS high", "least AS low")
        .distinct()
    )
