"""Tests for running search queries over records and loading the results into tables."""

import pytest
from pyspark.sql.functions import array, from_json, inline, lit

from telemill.jobs.control import read_control, store_control
from telemill.jobs.export import run_export
from telemill.jobs.search_text import run_searches
from telemill.operators.scroll_chains import resolve_scroll_chains
from telemill.operators.sql_text import run_search
from telemill.queries.sample import NOW, march_date
from telemill.queries.searches import search_text_run
from telemill.queries.sql import build_equivalent_sql
from tests.builders import (
    march_epoch_ms,
    make_control_rows,
    make_df,
    make_landing,
    make_search_page,
    make_config_tables,
    collect_sorted,
)
from tests.comparison import assert_same_result, connect_duckdb


@pytest.fixture
def records(spark):
    def make_record(request_id, name, tiers, day=3, account="acme"):
        return {
            "request_id": request_id,
            "account": account,
            "transaction_name": name,
            "event_timestamp": march_date(day),
            "response_time_ms": 10 * request_id,
            "segments": [
                {"tier": tier, "duration_ms": ms} for ms, tier in enumerate(tiers)
            ],
        }

    rows = [make_record(1, "a", ["web", "db", "web"]), make_record(2, "a", ["web"])]
    rows.append(make_record(3, "order by", []))
    out_of_scope_rows = [
        make_record(4, "a", [], day=16),
        make_record(5, "a", [], account="other"),
    ]
    return make_df(spark, "txn_records", [*rows, *out_of_scope_rows])


@pytest.fixture
def one_request(spark):
    segments = [
        {"tier": tier, "duration_ms": ms}
        for tier, ms in (("web", 10), ("db", 10), ("db", 5))
    ]
    return make_df(
        spark, "txn_records", [{"response_time_ms": 100, "segments": segments}]
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("SELECT transaction_name, count(*) FROM t", [("a", 4), ("order by", 1)]),
        ("select segments.tier, count(*) from t;", [(None, 3), ("db", 1), ("web", 2)]),
        (
            'SELECT account, max(request_id) FROM t WHERE transaction_name = "order by"',
            [("acme", 3)],
        ),
        (
            "SELECT account, avg(response_time_ms) m FROM t HAVING m < 50 ORDER BY m",
            [("acme", 25)],
        ),
        (
            "SELECT account, count(*) FROM t GROUP BY account",
            [("acme", 4), ("other", 1)],
        ),
        ("SELECT request_id FROM t", [1, 2, 3, 4, 5]),
        ("SELECT request_id FROM t ORDER BY response_time_ms DESC LIMIT 3", [3, 4, 5]),
        ("SELECT account, var_pop(request_id) FROM t", [("acme", 1.25), ("other", 0)]),
        ("SELECT count(*) FROM t WHERE extract(day FROM event_timestamp) < 6", [4]),
    ],
)
def test_search_query_returns_expected_rows(spark, records, text, expected):
    assert collect_sorted(run_search(spark, text, {"t": records})) == expected


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("sum(segments.duration_ms) AS s FROM t", {"s": [25]}),
        ("sum(segments.duration_ms) FROM t", {"sum(segments.duration_ms)": [25]}),
        ("sum(segments.duration_ms) s FROM t WHERE segments.tier = 'db'", {"s": [15]}),
        (
            "count(*), sum(response_time_ms) s FROM t WHERE segments.tier IN ('web', 'db')",
            {"count(*)": [1], "s": [100]},
        ),
        (
            "segments.tier, count(*), sum(segments.duration_ms) / sum(response_time_ms) r FROM t",
            {"segments.tier": ["db", "web"], "count(*)": [1, 1], "r": [0.15, 0.1]},
        ),
        (
            "count(*) n FROM t WHERE segments.tier = 'web' AND segments.duration_ms = 5",
            {"n": [0]},
        ),
        (
            "segments.tier FROM t WHERE segments.duration_ms = 5",
            {"segments.tier": ["db"]},
        ),
    ],
)
def test_dot_notation_resolves_fields_in_array_of_structs(
    spark, one_request, text, expected
):
    result_df = run_search(spark, f"SELECT {text}", {"t": one_request})
    assert (
        dict(zip(result_df.columns, map(list, zip(*sorted(result_df.collect())))))
        == expected
    )


def test_filter_on_array_field_preserves_full_record(spark, one_request):
    result_df = run_search(
        spark, "SELECT * FROM t WHERE segments.tier = 'db'", {"t": one_request}
    )
    assert result_df.collect() == one_request.collect()


@pytest.mark.parametrize(("limit", "loaded"), [(None, 25_000), (0, 25_000), (10, 10)])
def test_truncates_only_at_configured_limit_and_reports_dropped_rows(
    spark, warehouse, limit, loaded
):
    config = make_config_tables(["SELECT id FROM many ORDER BY id DESC"])
    config["export_config"][1]["searches"][0]["row_limit"] = limit
    constant_columns = {"account": lit("acme"), "event_timestamp": lit(march_date(30))}
    source_tables = {"many": spark.range(25_000).withColumns(constant_columns)}
    outcome = run_searches(
        make_landing(spark, **config).export_config, source_tables, warehouse, NOW
    )
    assert (
        collect_sorted(warehouse.read("analytics_sales"), "id")
        == list(range(25_000))[-loaded:]
    )
    assert sum(outcome.over_limit.values()) == 25_000 - loaded


def test_searches_filter_by_account_and_window_and_load_typed_tables(
    spark, records, warehouse
):
    queries = [
        "SELECT segments.tier, count(*) FROM txn_records",
        "SELECT * FROM txn_records",
    ]
    config_df = make_landing(spark, **make_config_tables(queries)).export_config
    store_control(
        warehouse, make_df(spark, "run_control", make_control_rows(march_epoch_ms(2)))
    )
    outcome = run_searches(
        config_df, {"txn_records": records.union(records)}, warehouse, NOW
    )

    assert (outcome.skipped, outcome.failed) == ([], {})
    counts_df = warehouse.read("analytics_sales")
    assert collect_sorted(counts_df, "segments_tier", "count") == [
        (None, 1),
        ("db", 1),
        ("web", 2),
    ]
    assert set(collect_sorted(counts_df, "starttimestamp", "endtimestamp")) == {
        (march_date(2), march_date(16))
    }
    assert (
        collect_sorted(warehouse.read("analytics_search2"), "event_timestamp")
        == [march_date(3)] * 3
    )
    assert march_epoch_ms(16) in collect_sorted(
        read_control(warehouse), "lastruntimestamp"
    )


def test_skipped_and_failed_searches_stay_pending_while_others_load(
    spark, records, warehouse
):
    queries = [
        f"SELECT request_id FROM {name}" for name in ("txn_records", "later", "mended")
    ]
    config_df = make_landing(spark, **make_config_tables(queries)).export_config
    store_control(
        warehouse, make_df(spark, "run_control", make_control_rows(march_epoch_ms(2)))
    )
    source_tables = {"txn_records": records, "mended": records.drop("request_id")}
    outcome = run_searches(config_df, source_tables, warehouse, NOW)
    assert outcome.skipped == [("acme", "Search 2")]
    assert list(outcome.failed) == [("acme", "Search 3")]
    assert outcome.load.tables == {"analytics_sales": 3}
    assert set(collect_sorted(read_control(warehouse), "lastruntimestamp")) == {
        march_epoch_ms(2)
    }

    outcome = run_searches(
        config_df,
        {**source_tables, "later": records, "mended": records},
        warehouse,
        NOW,
    )
    assert list(outcome.load.tables.values()) == [1, 3, 3]
    assert collect_sorted(warehouse.read("analytics_sales"), "request_id") == [
        1,
        2,
        3,
        4,
    ]
    assert march_epoch_ms(16) in collect_sorted(
        read_control(warehouse), "lastruntimestamp"
    )


def test_export_loads_pages_only_for_pending_searches(spark, records, warehouse):
    pages = [
        make_search_page({"n": "integer"}, [["7"]], search_name=name)
        for name in ("Sales", "Search 2")
    ]
    queries = ["SELECT count(*) n FROM txn_records", "SELECT count(*) n FROM elsewhere"]
    landing = make_landing(spark, **make_config_tables(queries), search_pages=pages)
    store_control(
        warehouse, make_df(spark, "run_control", make_control_rows(march_epoch_ms(2)))
    )
    run_searches(landing.export_config, {"txn_records": records}, warehouse, NOW)
    run_export(landing.export_config, landing, warehouse, NOW, families=["search"])
    stored_counts = [
        collect_sorted(warehouse.read(f"analytics_{name}"), "n")
        for name in ("sales", "search2")
    ]
    assert stored_counts == [[3], [7]]


def test_configured_search_on_sample_data_matches_equivalent_sql(spark, sample_dir):
    result_schema = "application string, segments_tier string, count_c bigint"
    stored_df = search_text_run(spark, sample_dir).where(
        "target_table = 'analytics_tier_load'"
    )
    counts_df = stored_df.select(inline(array(from_json("result", result_schema))))
    assert not counts_df.isEmpty()
    assert_same_result(
        counts_df,
        connect_duckdb(sample_dir).sql(build_equivalent_sql("tier_load_search")),
    )


@pytest.mark.parametrize(
    ("last_cursor", "status"), [("c70", "loop"), ("lost", "broken")]
)
def test_long_scroll_chain_is_fully_resolved(spark, last_cursor, status):
    sent_cursors = [None, *(f"c{i}" for i in range(1, 150))]
    page_ids = [(i * 37) % 151 for i in range(150)]
    pagination_fields = {"scroll_mode": True, "more_data": True}
    pages = [
        make_search_page(
            {},
            [[]],
            page_id=page_id,
            sent_scroll_id=sent_cursor,
            scroll_id=next_cursor,
            **pagination_fields,
        )
        for page_id, sent_cursor, next_cursor in zip(
            page_ids, sent_cursors, [*sent_cursors[1:], last_cursor]
        )
    ]
    assert collect_sorted(
        resolve_scroll_chains(make_df(spark, "search_pages", pages))
    ) == [(1, page_ids, 150, status)]
