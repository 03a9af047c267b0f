"""Tests for the physical plan properties that determine whether the jobs scale."""

import json
import re
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from telemill.errors import LoadError
from telemill.functions.times import HOUR_MS
from telemill.jobs import incremental
from telemill.jobs.answers import export_responses
from telemill.operators import relational
from telemill.operators.responses import get_first_successful_responses
from telemill.operators.series import get_metric_points
from telemill.plans.routes import ApplicationRouter
from telemill.queries import analysis, metric_names, planning, searches
from telemill.queries.sample import march_date
from telemill.runtime import sizing
from telemill.runtime.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from telemill.runtime.sizing import broadcast_if_small, collect_bounded
from telemill.sinks import lots
from telemill.sources.landing import Landing
from telemill.sources.payloads import explode_documents, with_documents
from telemill.table_names import LANDED_FILES, LANDED_SERIES, QUARANTINE
from tests.builders import (
    OWNER,
    march_epoch_ms,
    make_df,
    make_metric_doc,
    make_config_tables,
    collect_sorted,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def temporary_spark_conf(spark, options):
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in options:
            spark.conf.unset(name)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the physical plan of each DataFrame subsequently written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet
    lock = Lock()

    def spy_parquet(writer, path):
        with lock:
            plans.append(plan_of(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


@pytest.mark.parametrize(
    "query",
    [
        analysis.event_metric_impact,
        analysis.late_arrival_report,
        analysis.metric_breach_episodes,
        analysis.metric_gaps,
        analysis.metric_rollup,
        metric_names.metric_catalogue_expand,
        metric_names.metric_compress_coverage,
        metric_names.metric_tree_walk,
        metric_names.metric_wildcard_select,
        planning.event_type_select,
        searches.search_column_names,
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "Python",
        "InPandas",
    ):
        assert operator not in plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (analysis.metric_rollup, 1),
        (analysis.metric_baseline_deviation, 2),
        (analysis.metric_breach_episodes, 4),
    ],
)
def test_version_deduplication_adds_no_extra_shuffle(
    spark, sample_dir, plan_of, query, shuffles
):
    with temporary_spark_conf(spark, NO_AUTOMATIC_BROADCAST):
        assert plan_of(query(spark, sample_dir)).count("hashpartitioning") == shuffles


def test_documents_are_routed_without_a_shuffle(spark, sample_dir, plan_of):
    landing = Landing(spark, sample_dir)
    with temporary_spark_conf(spark, NO_AUTOMATIC_BROADCAST):
        router = ApplicationRouter(landing.export_config, landing.app_listing)
        for routed_df in (
            router.metrics(landing.metric_docs),
            router.events(landing.event_docs),
        ):
            assert "BroadcastHashJoin" in plan_of(routed_df)
            assert "hashpartitioning" not in plan_of(routed_df)


def test_skips_broadcast_when_size_is_over_limit_or_unknown(spark, sample_dir, plan_of):
    tree_df = Landing(spark, sample_dir).metric_tree
    unknown_size_df = spark.sparkContext.emptyRDD().toDF("entry_id bigint")
    with temporary_spark_conf(spark, NO_AUTOMATIC_BROADCAST):
        for right_df in (
            broadcast_if_small(tree_df, max_bytes=1000),
            broadcast_if_small(unknown_size_df),
        ):
            assert "Broadcast" not in plan_of(
                tree_df.join(right_df, "entry_id", "left_semi")
            )


def test_deduplicates_versions_before_shuffle_and_prunes_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        get_metric_points(Landing(spark, sample_dir).metric_docs).select("value")
    )
    assert "row_number(), 1, Partial" in plan
    assert "metric_path" not in plan and "standard_deviation" not in plan


def test_selects_first_successful_responses_without_shuffling_payloads(
    spark, sample_dir, plan_of
):
    with temporary_spark_conf(spark, NO_AUTOMATIC_BROADCAST):
        plan = plan_of(
            get_first_successful_responses(
                Landing(spark, sample_dir).raw_responses, "event"
            )
        )
    exchange_inputs = re.findall(r"Exchange\nInput .*", plan)
    assert exchange_inputs and not any(
        "payload" in columns for columns in exchange_inputs
    )
    assert "EqualTo(kind,event)" in plan


def test_payload_is_parsed_once(spark, sample_dir, plan_of):
    docs_df = explode_documents(
        with_documents(Landing(spark, sample_dir).raw_responses, "metric")
    )
    assert plan_of(docs_df.where("metric_id > 0")).count("from_json(") == 1


def test_export_cycle_parses_new_responses_once(
    spark, warehouse, tmp_path, written_plans
):
    # Both payloads, including the malformed one, are synthetic.
    metric = {
        "metricId": 1,
        "metricValues": [{"startTimeInMillis": march_epoch_ms(9), "value": 7}],
    }
    payloads = {1: json.dumps([metric]), 2: "["}
    calls = [
        {"call_id": call_id, **OWNER, "payload": payload}
        for call_id, payload in payloads.items()
    ]
    (tmp_path / "calls/metric").mkdir(parents=True)
    (tmp_path / "calls/metric/1.jsonl").write_text("\n".join(map(json.dumps, calls)))
    config_df = make_df(spark, "export_config", make_config_tables()["export_config"])
    export_responses(config_df, str(tmp_path), warehouse, march_date(10))

    assert len(re.findall(r"\(\d+\) Scan json", "".join(written_plans))) == 1
    assert collect_sorted(warehouse.read("default_metrics"), "value") == [7]
    assert collect_sorted(warehouse.read(QUARANTINE), "call_id") == [2]
    assert collect_sorted(warehouse.read(LANDED_FILES), "first_ms", "last_ms") == [
        (march_epoch_ms(9), march_epoch_ms(9))
    ]
    assert collect_sorted(warehouse.read(LANDED_SERIES), "metric_id") == [1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_key_is_salted_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 100)
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    lookup_df = spark.range(25_000).selectExpr("id AS key", "-id AS found")
    no_broadcast_or_aqe = {
        **NO_AUTOMATIC_BROADCAST,
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_spark_conf(spark, no_broadcast_or_aqe):
        joined_df = relational.join_lookup(skewed_df, lookup_df, ["key"], "id", how)
        assert collect_sorted(joined_df) == collect_sorted(
            skewed_df.join(lookup_df, "key", how)
        )
        rows_per_partition = collect_sorted(
            joined_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert max(rows_per_partition) < 0.2 * sum(rows_per_partition)


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(LoadError, match="more than 2 things"):
        collect_bounded(spark.range(3), "things", max_rows=2)


def test_scratch_data_uses_shared_folder_and_is_deleted_on_scope_exit(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    with scratch_scope():
        scratch_folder = Path(
            create_scratch_folder(spark, "test").removeprefix("file:")
        )
        assert all(
            shared_folder in file for file in materialize(spark.range(3)).inputFiles()
        )
        assert scratch_folder.exists()
    assert not scratch_folder.exists() and Path(shared_folder).exists()


def test_rollup_partition_count_scales_with_input_size(spark, sample_dir, monkeypatch):
    input_bytes = sizing.estimate_input_bytes(Landing(spark, sample_dir).metric_docs)
    for num_tasks in (
        factor * spark.sparkContext.defaultParallelism for factor in (2, 3)
    ):
        monkeypatch.setattr(
            sizing, "NESTED_BYTES_PER_TASK", -(-input_bytes // num_tasks)
        )
        assert (
            analysis.metric_rollup(spark, sample_dir).rdd.getNumPartitions()
            == num_tasks
        )


def test_sort_falls_back_to_shuffle_partitions_when_size_is_unknown(spark):
    df = spark.sparkContext.emptyRDD().toDF("id bigint")
    assert sizing.estimate_sort_partitions(df) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def count_shuffles(plans):
    return sum(len(re.findall(r"\(\d+\) Exchange", plan)) for plan in plans)


@pytest.mark.parametrize("patched_values", [0, 1, 100])
def test_rollup_refresh_shuffles_once_per_table_regardless_of_patched_days(
    spark, warehouse, written_plans, monkeypatch, patched_values
):
    monkeypatch.setattr(incremental, "PATCHED_VALUES", patched_values)
    monkeypatch.setattr(lots, "ROWS_PER_LOT", 3)
    values = {
        march_epoch_ms(1): 9,
        march_epoch_ms(1, 0.5): 2,
        march_epoch_ms(1, 1): 3,
        march_epoch_ms(2): 4,
    }
    initial_docs = [
        make_metric_doc(values, metric_id=metric_id) for metric_id in (1, 2)
    ]
    late_docs = [
        make_metric_doc(
            {
                march_epoch_ms(1): 1,
                march_epoch_ms(2, 0.5): 5,
                march_epoch_ms(2, 1): 6,
                march_epoch_ms(3): 7,
            }
        )
    ]
    for docs in (initial_docs, late_docs):
        written_plans.clear()
        incremental.refresh_rollup(
            warehouse, "hours", make_df(spark, "metric_docs", docs), HOUR_MS
        )
        assert count_shuffles(written_plans) == 2
    assert collect_sorted(
        warehouse.read("hours"), "metric_id", "bucket_ms", "points", "value_max"
    ) == [
        (1, march_epoch_ms(1), 2, 2),
        (1, march_epoch_ms(1, 1), 1, 3),
        (1, march_epoch_ms(2), 2, 5),
        (1, march_epoch_ms(2, 1), 1, 6),
        (1, march_epoch_ms(3), 1, 7),
        (2, march_epoch_ms(1), 2, 9),
        (2, march_epoch_ms(1, 1), 1, 3),
        (2, march_epoch_ms(2), 1, 4),
    ]


def test_upsert_shuffles_once_and_splits_only_large_day_partitions(
    spark, warehouse, written_plans, monkeypatch
):
    monkeypatch.setattr(lots, "ROWS_PER_LOT", 40)
    for value in (1, 2):
        docs = [
            make_metric_doc({march_epoch_ms(1): value}, metric_id=metric_id)
            for metric_id in range(60)
        ]
        docs.append(make_metric_doc({march_epoch_ms(2): value}))
        written_plans.clear()
        incremental.upsert_points(
            warehouse, "points", make_df(spark, "metric_docs", docs)
        )
        assert count_shuffles(written_plans) == 1
    assert collect_sorted(warehouse.read("points"), "value") == [2] * 61
    assert len(warehouse.file_sizes("points")) == 3 + 1
