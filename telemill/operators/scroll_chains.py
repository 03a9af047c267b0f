"""Resolve the scroll cursor chains of paginated searches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from telemill.operators.relational import keep_first, union_all
from telemill.operators.search_pages import result_row_count
from telemill.runtime.counters import observe_metrics
from telemill.runtime.scratch import materialize


def resolve_scroll_chains(search_pages: DataFrame) -> DataFrame:
    """Return each paginated fetch's page ids in cursor order, row count and final status.

    `status` is `complete`, `error`, `loop`, `broken` (a page is missing) or `no_start`. If several
    pages were requested with the same cursor, only the first is kept.
    """
    pages = materialize(_link_pages(search_pages))
    end_status = (
        when(col("failed"), "error")
        .when(~col("more_data"), "complete")
        .when(col("next_page").isNotNull(), "loop")
        .otherwise("broken")
    )
    in_chain = col("place").isNotNull()
    valid_row_count = when(in_chain & ~col("failed"), col("rows")).otherwise(0)
    ordered_pages = sort_array(collect_list(when(in_chain, struct("place", "page_id"))))
    return (
        pages.join(_places(pages), "page_id", "left")
        .groupBy("fetch_id")
        .agg(
            ordered_pages["page_id"].alias("page_ids"),
            F.sum(valid_row_count).alias("row_count"),
            coalesce(max_by(end_status, "place"), lit("no_start")).alias("status"),
        )
    )


def _link_pages(search_pages: DataFrame) -> DataFrame:
    """Return each page's metadata, without the payload, and the id of its next page."""
    is_failed = col("error_text").isNotNull()
    page_metadata = search_pages.where("scroll_mode").select(
        "fetch_id",
        "page_id",
        "sent_scroll_id",
        "more_data",
        is_failed.alias("failed"),
        when(~is_failed & col("more_data"), col("scroll_id")).alias("cursor"),
        result_row_count().alias("rows"),
    )
    pages = keep_first(page_metadata, ["fetch_id", "sent_scroll_id"], ["page_id"])
    next_pages = pages.selectExpr(
        "fetch_id", "sent_scroll_id AS cursor", "page_id AS next_page"
    )
    links = pages.join(next_pages, ["fetch_id", "cursor"]).select(
        "page_id", "next_page"
    )
    return pages.join(links, "page_id", "left")


def _places(pages: DataFrame) -> DataFrame:
    """Compute each page's zero-based position in its chain using pointer jumping.

    `ahead` points to the page `stride` links later. Each iteration resolves the pages one stride
    past those already resolved and doubles the stride, so a chain of n pages takes log2(n)
    iterations and is never traversed in a single task. A page revisited through a cycle keeps its
    earliest position.
    """
    initial_position = when(col("sent_scroll_id").isNull(), lit(0).cast("bigint"))
    state = pages.select(
        "page_id", col("next_page").alias("ahead"), initial_position.alias("place")
    )
    stride, prev_resolved_count = 1, None
    while True:
        next_hops = state.selectExpr("page_id AS ahead", "ahead AS beyond").dropna()
        updates = [
            state.select("page_id", "place").dropna(),
            state.selectExpr("ahead AS page_id", f"place + {stride} AS place").dropna(),
            state.join(next_hops, "ahead").selectExpr("page_id", "beyond AS ahead"),
        ]
        updates_by_page = union_all(updates).groupBy("page_id")
        state, metrics = observe_metrics(
            updates_by_page.agg(
                F.max("ahead").alias("ahead"), F.min("place").alias("place")
            ),
            placed=count("place"),
            leading_on=count_if(col("place").isNotNull() & col("ahead").isNotNull()),
        )
        state = materialize(state)
        if metrics["leading_on"] == 0 or metrics["placed"] == prev_resolved_count:
            return state.select("page_id", "place")
        stride = stride * 2
        prev_resolved_count = metrics["placed"]
