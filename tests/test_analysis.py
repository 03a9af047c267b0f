"""Test estimates against exact values, forecasts against held-out data, and operator edge cases."""

import math
import random
from collections import defaultdict

import pytest

from telemill.jobs.models import FORECASTS, backtest_forecasts
from telemill.operators.baselines import find_breach_episodes
from telemill.operators.compression import compress_covering
from telemill.operators.metric_names import (
    NAME,
    get_distinct_paths,
    get_leaf_entries,
    walk_tree,
)
from telemill.operators.quantiles import exact_percentile
from telemill.operators.requests import get_slowest_requests
from telemill.operators.rollup import ROLLED_UP_MEASURES, roll_up
from telemill.operators.series import get_metric_points
from telemill.operators.wildcards import match_patterns
from telemill.queries.metric_names import approx_name_counts
from telemill.queries.sample import march_date
from telemill.queries.searches import approx_response_percentiles
from telemill.sources.landing import Landing
from tests.awkward import generate_edge_case_tables, write_landing
from tests.builders import (
    OWNER,
    march_epoch_ms,
    make_df,
    make_metric_doc,
    collect_sorted,
)


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, spark, data_root, tmp_path):
    if request.param == "large":
        return str(data_root / "sf0.1")
    return write_landing(
        tmp_path,
        generate_edge_case_tables(seed=2) if request.param == "awkward" else {},
    )


def test_approx_name_counts_are_within_five_percent(spark, data_dir):
    paths_by_scope = defaultdict(list, {("all", None, None): []})
    leaves = get_leaf_entries(Landing(spark, data_dir).metric_tree)
    for controller, app, path in collect_sorted(leaves, *NAME):
        paths_by_scope["application", controller, app].append(path)
        paths_by_scope["controller", controller, None].append(path)
        paths_by_scope["all", None, None].append(path)
    estimates = {
        row[:3]: row[3:] for row in collect_sorted(approx_name_counts(spark, data_dir))
    }
    assert estimates.keys() == paths_by_scope.keys()
    for scope, (entry_count, estimate) in estimates.items():
        assert entry_count == len(paths_by_scope[scope])
        assert estimate == pytest.approx(
            len(set(paths_by_scope[scope])), rel=0.05, abs=2
        )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    latencies = defaultdict(list)
    columns = ["request_id", "account", "transaction_name", "response_time_ms"]
    for _, account, name, ms in set(
        collect_sorted(Landing(spark, data_dir).txn_records, *columns)
    ):
        if ms is not None and ms >= 0:
            latencies[account, name].append(ms)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(approx_response_percentiles(spark, data_dir))
    }
    assert actual.keys() == latencies.keys()
    for group, (count, *estimates) in actual.items():
        assert count == len(latencies[group]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in latencies[group]
            assert (
                sum(ms < estimate for ms in latencies[group])
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(ms <= estimate for ms in latencies[group])
                >= (quantile - 0.005) * count - 1
            )


def test_covering_patterns_match_every_name(spark, data_dir):
    names = get_distinct_paths(Landing(spark, data_dir).metric_tree)
    matched = match_patterns(
        names, compress_covering(names), ["controller", "application"]
    )
    assert names.join(matched, NAME, "left_anti").isEmpty()


def test_forecasts_beat_the_mean_on_the_held_out_week(spark, sample_dir, warehouse):
    report = backtest_forecasts(
        warehouse, Landing(spark, sample_dir).metric_docs, march_date(24)
    )
    assert report.series >= 20 and report.error_ratio <= 0.7


def test_forecasts_ignore_future_values_and_skip_short_series(spark, warehouse):
    def get_predictions(future_value):
        seasonal = {
            march_epoch_ms(1, hour): hour % 24 - 5
            for hour in range(23 * 24)
            if hour % 24 != 7
        }
        history = {**seasonal, march_epoch_ms(2, 3): 10**12, march_epoch_ms(3, 3): None}
        held_out = {
            march_epoch_ms(25, 3): future_value,
            march_epoch_ms(25, 7): future_value,
            march_epoch_ms(25, 8): None,
        }
        short_history = {march_epoch_ms(1, step / 2): 1 for step in range(400)}
        docs = [
            make_metric_doc(history | held_out),
            make_metric_doc(short_history | held_out, metric_id=2),
        ]
        backtest_forecasts(
            warehouse, make_df(spark, "metric_docs", docs), march_date(24)
        )
        return collect_sorted(warehouse.read(FORECASTS), "metric_id", "predicted")

    assert get_predictions(0) == get_predictions(999) == [(1, -2.0), (1, 7.0)]


@pytest.mark.parametrize("limit", [1, 70, 1000])
def test_slowest_requests_are_exact_with_ties_and_duplicates(spark, limit):
    records = generate_edge_case_tables(seed=2)["txn_records"]
    latencies = {row["request_id"]: row["response_time_ms"] for row in records}
    ranked = sorted(
        (-ms, key) for key, ms in latencies.items() if ms is not None and ms >= 0
    )
    actual = get_slowest_requests(make_df(spark, "txn_records", records), limit)
    expected = [(rank, key) for rank, (_, key) in enumerate(ranked[:limit], start=1)]
    assert collect_sorted(actual, "place", "request_id") == expected


def test_walk_tree_has_no_depth_limit(spark):
    entries = [
        {
            "entry_id": depth,
            **OWNER,
            "parent_path": "|".join("f" * depth),
            "entry_name": "f",
        }
        | {"entry_type": "folder" if depth < 250 else "leaf"}
        for depth in range(251)
    ]
    assert collect_sorted(
        walk_tree(make_df(spark, "metric_tree", entries)), "depth"
    ) == [251]
    assert walk_tree(
        make_df(spark, "metric_tree", entries[:99] + entries[100:])
    ).isEmpty()


def test_breach_episodes_are_merged_across_days(spark):
    rng = random.Random(3)
    hours = [step / 2 for step in range(2000) if 400 < step < 600 or rng.random() < 0.8]
    scores = {
        hour: 9.0 if 200 < hour < 300 else rng.choice([-4.0, 5.0, 3.0])
        for hour in hours
    }
    expected = []
    for prev_hour, hour in zip([None, *hours], hours):
        if abs(scores[hour]) > 3:
            if not (
                expected and expected[-1][-1] == prev_hour and hour - prev_hour <= 1
            ):
                expected.append([])
            expected[-1].append(hour)

    ddl = """controller string, application string, metric_id bigint,
             start_time_in_millis bigint, score double"""
    rows = [
        {"start_time_in_millis": march_epoch_ms(1, hour), "score": score}
        for hour, score in scores.items()
    ]
    actual = collect_sorted(
        find_breach_episodes(make_df(spark, ddl, rows)), "first_ms", "last_ms", "points"
    )
    assert actual == [
        (march_epoch_ms(1, episode[0]), march_epoch_ms(1, episode[-1]), len(episode))
        for episode in expected
    ]


def test_rollup_stddev_is_numerically_stable_for_large_values(spark):
    doc = make_metric_doc(
        {march_epoch_ms(1, step / 4): 10**15 + step for step in range(3)}
    )
    points = get_metric_points(make_df(spark, "metric_docs", [doc]), ROLLED_UP_MEASURES)
    rollups = roll_up(points, granularities=[45, 60])
    assert collect_sorted(rollups, "standarddeviation") == pytest.approx(
        [math.sqrt(2 / 3)] * 2
    )


@pytest.mark.parametrize("percent", [1, 50, 99, 100])
def test_exact_percentiles_across_buckets(spark, percent):
    rng = random.Random(percent)
    counts = {rng.randint(-(10**6), 10**6): rng.randint(1, 4) for _ in range(300)}
    sorted_values = sorted(
        value for value, count in counts.items() for _ in range(count)
    )
    rows = [
        {"key": 1, "value": value, "records": count} for value, count in counts.items()
    ]
    histogram = make_df(spark, "key int, value bigint, records bigint", rows)
    expected = sorted_values[math.ceil(len(sorted_values) * percent / 100) - 1]
    assert collect_sorted(
        exact_percentile(histogram, ["key"], "value", percent), "value"
    ) == [expected]
