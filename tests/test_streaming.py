"""Tests for streaming jobs with out-of-order data, replayed batches and configuration changes."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from telemill.functions.times import utc_datetime
from telemill.jobs.control import read_control
from telemill.jobs.incremental import upsert_points
from telemill.layouts import IDS_PER_BAND
from telemill.queries.sample import march_date
from telemill.queries.sql import build_equivalent_sql
from telemill.queries.streams import stream_metric_list_refresh
from telemill.sources.landing import Landing
from telemill.streaming.alerts import start_baseline_alerts
from telemill.streaming.export import start_export
from telemill.streaming.listed_metrics import start_listed_export
from telemill.streaming.loads import start_event_dedup, start_rollup
from telemill.streaming.request_counts import start_request_counts
from telemill.streaming.runner import StreamOptions
from telemill.table_names import EARLY_BASELINES, KNOWN_SERIES, PARKED_METRICS
from tests.builders import (
    OWNER,
    march_epoch_ms,
    make_baseline_doc,
    make_event_doc,
    make_df,
    make_landing,
    make_metric_doc,
    make_config_tables,
    collect_sorted,
)
from tests.comparison import connect_duckdb


class LandingFolder:
    """A landing folder that tests populate with streaming input."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.once = StreamOptions(f"{folder}/checkpoint", once=True)

    def feed(self, table):
        Path(self.folder, f"{table}.parquet").mkdir(parents=True, exist_ok=True)
        return Landing(self.spark, self.folder).feed(table)

    def land(self, **tables):
        for table, rows in tables.items():
            make_df(self.spark, table, rows).write.parquet(
                f"{self.folder}/{table}.parquet", "append"
            )

    def run(self, start_query, **tables):
        self.land(**tables)
        start_query(self.once).awaitTermination()


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "inbox"))


def make_request(request_id, hour, delay_minutes=0):
    event_time = utc_datetime(march_epoch_ms(1, hour))
    received_at = event_time + timedelta(minutes=delay_minutes)
    timestamps = {"event_timestamp": event_time, "received_at": received_at}
    return {"request_id": request_id, "account": "acme", **timestamps}


def test_baselines_are_buffered_until_metric_arrives_and_watermark_is_monotonic(
    spark, inbox, warehouse
):
    landing = make_landing(spark, **make_config_tables())
    start_query = partial(
        start_export, landing.export_config, landing, inbox.feed, warehouse
    )
    early_baselines = [
        make_baseline_doc({march_epoch_ms(1): 1}),
        make_baseline_doc({march_epoch_ms(1): 9}, metric_id=9),
    ]
    inbox.run(start_query, baseline_docs=early_baselines)
    assert warehouse.read("default_baselines").isEmpty()
    unconfigured_doc = make_metric_doc({march_epoch_ms(5): 9}, application="other")
    inbox.run(
        start_query,
        metric_docs=[make_metric_doc({march_epoch_ms(5): 1}), unconfigured_doc],
    )
    late_doc = make_metric_doc({march_epoch_ms(1): 2}, fetched_at=march_date(2))
    inbox.run(
        start_query,
        metric_docs=[late_doc],
        baseline_docs=[make_baseline_doc({march_epoch_ms(2): 2})],
    )

    assert collect_sorted(warehouse.read("default_baselines"), "value") == [1, 2]
    assert collect_sorted(warehouse.read(EARLY_BASELINES), "metric_id") == [9]
    assert collect_sorted(warehouse.read("default_metrics"), "value") == [1, 2]
    assert collect_sorted(read_control(warehouse), "lastruntimestamp") == [
        march_epoch_ms(30)
    ]


def test_export_batch_materializes_only_exported_documents_and_evaluates_baselines_once(
    spark, inbox, warehouse, monkeypatch
):
    landing = make_landing(spark, **make_config_tables())
    start_query = partial(
        start_export, landing.export_config, landing, inbox.feed, warehouse
    )
    inbox.run(
        start_query,
        baseline_docs=[
            make_baseline_doc({march_epoch_ms(1): n}, metric_id=n) for n in (1, 2)
        ],
    )
    early_baseline_files = set(warehouse.read(EARLY_BASELINES).inputFiles())
    inbox.land(
        metric_docs=[
            make_metric_doc({march_epoch_ms(1): 1}),
            make_metric_doc({march_epoch_ms(1): 9}, application="other"),
        ]
    )
    inputs_per_write = []
    written_apps = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        inputs_per_write.append(set(writer._df.inputFiles()))
        original_parquet(writer, path)
        if "metric" in writer._df.columns:
            written_apps.extend(
                collect_sorted(spark.read.parquet(path), "metric.application")
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    inbox.run(start_query)
    assert (
        written_apps,
        sum(early_baseline_files <= files for files in inputs_per_write),
    ) == (["shop"], 1)
    assert collect_sorted(warehouse.read("default_baselines"), "value") == [1]
    assert collect_sorted(warehouse.read(EARLY_BASELINES), "metric_id") == [2]


def test_export_preserves_duplicates_and_handles_nulls_and_empty_documents(
    spark, inbox, warehouse
):
    landing = make_landing(spark, **make_config_tables())
    start_query = partial(
        start_export, landing.export_config, landing, inbox.feed, warehouse
    )
    inbox.run(
        start_query,
        metric_docs=[make_metric_doc({march_epoch_ms(1): 9}, application=None)],
    )
    assert read_control(warehouse).isEmpty()
    null_name_doc = make_metric_doc({march_epoch_ms(1): 1}, metric_name=None)
    null_id_doc = make_metric_doc({march_epoch_ms(1): 2}, metric_id=None)
    empty_doc = make_metric_doc({}, metric_id=IDS_PER_BAND, fetched_at=march_date(31))
    inbox.run(
        start_query, metric_docs=[null_name_doc, null_name_doc, null_id_doc, empty_doc]
    )
    duplicate_baseline = make_baseline_doc({march_epoch_ms(1): 3})
    other_baseline = make_baseline_doc({march_epoch_ms(1): 4}, metric_id=IDS_PER_BAND)
    null_key_baselines = [
        make_baseline_doc({march_epoch_ms(1): 5}, metric_id=None),
        make_baseline_doc({march_epoch_ms(1): 9}, controller=None),
    ]
    inbox.run(
        start_query,
        baseline_docs=[
            duplicate_baseline,
            duplicate_baseline,
            other_baseline,
            make_baseline_doc({}),
            *null_key_baselines,
        ],
    )

    assert collect_sorted(warehouse.read("default_metrics"), "value") == [1, 1, 2]
    baselines = collect_sorted(
        warehouse.read("default_baselines"), "metricname", "value"
    )
    assert baselines == [(None, 3), (None, 3), ("m", 4)]
    assert collect_sorted(warehouse.read(EARLY_BASELINES), "metric_id") == [None]
    assert collect_sorted(read_control(warehouse), "lastruntimestamp") == [
        march_epoch_ms(31)
    ]


def test_dedup_keeps_earliest_fetched_event_regardless_of_arrival_order(
    inbox, warehouse
):
    start_query = partial(
        start_event_dedup, inbox.feed("event_docs"), warehouse, "events"
    )
    for day in (20, 2, 25):
        inbox.run(
            start_query,
            event_docs=[
                make_event_doc(
                    march_epoch_ms(day), event_id=1, fetched_at=march_date(day)
                )
            ],
        )
    assert collect_sorted(warehouse.read("events"), "event_time") == [march_epoch_ms(2)]


@pytest.mark.parametrize("job", ["export", "event dedup"])
def test_parts_read_per_batch_stay_constant_as_history_grows(
    spark, inbox, warehouse, monkeypatch, job
):
    landing = make_landing(spark, **make_config_tables())
    start_query = partial(
        start_export, landing.export_config, landing, inbox.feed, warehouse
    )
    if job == "event dedup":
        start_query = partial(
            start_event_dedup, inbox.feed("event_docs"), warehouse, "events"
        )
    original_parts = warehouse.parts
    parts_per_batch = []

    def spy_parts(table, days=None):
        parts_per_batch[-1].update(matched_parts := original_parts(table, days))
        return matched_parts

    monkeypatch.setattr(warehouse, "parts", spy_parts)
    for day in range(1, 6):
        parts_per_batch.append(set())
        ids = [day * IDS_PER_BAND, (day + 1) * IDS_PER_BAND]
        inbox.run(
            start_query,
            metric_docs=[make_metric_doc({march_epoch_ms(day): 1}, metric_id=ids[0])],
            baseline_docs=[
                make_baseline_doc({march_epoch_ms(day): 1}, metric_id=ids[1])
            ],
            event_docs=[
                make_event_doc(march_epoch_ms(day + offset), event_id=ids[offset])
                for offset in (0, 1)
            ],
        )
    assert len(parts_per_batch[1]) == len(parts_per_batch[-1]) > 0


def test_rollup_uses_latest_revision_regardless_of_arrival_order(inbox, warehouse):
    start_query = partial(start_rollup, inbox.feed("metric_docs"), warehouse, "hours")
    for day, value in ((2, 100), (4, 5), (3, 50)):
        doc = make_metric_doc(
            {march_epoch_ms(1): value, march_epoch_ms(1, day / 10): 1},
            fetched_at=march_date(day),
        )
        inbox.run(start_query, metric_docs=[doc])
    assert collect_sorted(
        warehouse.read("hours"), "points", "value_max", "value_sum"
    ) == [(4, 5, 8)]


def test_upsert_is_idempotent_and_order_independent(spark, warehouse):
    old_doc = make_metric_doc(
        {march_epoch_ms(1): 1, march_epoch_ms(2): 1}, fetched_at=march_date(2)
    )
    new_doc = make_metric_doc(
        {march_epoch_ms(2): None, march_epoch_ms(3): 2}, fetched_at=march_date(3)
    )
    for table, docs in {
        "forward": [old_doc, new_doc, new_doc],
        "backward": [new_doc, old_doc],
    }.items():
        for doc in docs:
            upsert_points(warehouse, table, make_df(spark, "metric_docs", [doc]))
        stored_points = collect_sorted(
            warehouse.read(table), "start_time_in_millis", "value"
        )
        assert stored_points == [
            (march_epoch_ms(1), 1),
            (march_epoch_ms(2), None),
            (march_epoch_ms(3), 2),
        ]


def test_alerts_once_per_breach_whether_metric_or_baseline_arrives_first(
    spark, inbox, warehouse
):
    streams = inbox.feed("metric_docs"), inbox.feed("baseline_docs")
    definitions_df = make_landing(spark, **make_config_tables()).baseline_defs
    start_query = partial(
        start_baseline_alerts, *streams, definitions_df, warehouse, "alerts"
    )
    metric_doc = make_metric_doc({march_epoch_ms(1): 20})
    baseline_doc = make_baseline_doc({march_epoch_ms(9): 10})
    inbox.run(start_query, metric_docs=[metric_doc], baseline_docs=[baseline_doc])
    metric_doc = make_metric_doc(
        {march_epoch_ms(9): 30, march_epoch_ms(9, 0.5): 13, march_epoch_ms(9, 1): 99}
    )
    baseline_doc = make_baseline_doc({march_epoch_ms(1): 10})
    for _ in range(2):
        inbox.run(start_query, metric_docs=[metric_doc], baseline_docs=[baseline_doc])
        assert collect_sorted(warehouse.read("alerts"), "value") == [20, 30]


def test_request_counts_deduplicate_across_batches(inbox, warehouse):
    start_query = partial(
        start_request_counts, inbox.feed("txn_records"), warehouse, "counts"
    )
    inbox.run(start_query, txn_records=[make_request(1, 0, 65), make_request(2, 240)])
    inbox.run(start_query, txn_records=[make_request(1, 0, 65), make_request(3, 0, 66)])
    counts = collect_sorted(warehouse.read("counts"), "hour_ms", "on_time", "late")
    assert counts == [(march_epoch_ms(1), 1, 1), (march_epoch_ms(11), 1, 0)]


def test_new_metrics_are_discovered_on_next_refresh_without_restart(
    spark, inbox, warehouse
):
    def make_metric_tree(*leaves):
        entries = [("", "Custom Metrics", "folder")]
        entries += [("Custom Metrics", leaf, "leaf") for leaf in leaves]
        columns = ["parent_path", "entry_name", "entry_type"]
        rows = [
            {"entry_id": entry_id, **OWNER, **dict(zip(columns, entry))}
            for entry_id, entry in enumerate(entries)
        ]
        return make_df(spark, "metric_tree", rows)

    def simulate_poll(hour):
        fetch_metadata = {"fetched_at": utc_datetime(march_epoch_ms(1, hour))}
        docs = [
            make_metric_doc(
                {march_epoch_ms(1, hour): hour}, metric_path=path, **fetch_metadata
            )
            for path in paths
        ]
        inbox.land(metric_docs=docs)
        query.processAllAvailable()

    paths = ["Custom Metrics|old", "Custom Metrics|new"]
    landing = make_landing(spark, **make_config_tables())
    landing.metric_tree = make_metric_tree("old")
    options = StreamOptions(inbox.once.checkpoint, poll_minutes=0)
    query = start_listed_export(inbox.feed("metric_docs"), landing, warehouse, options)
    try:
        simulate_poll(0)
        landing.metric_tree = make_metric_tree("old", "new")
        simulate_poll(11)
        assert (
            collect_sorted(warehouse.read(PARKED_METRICS), "metric_path")
            == [paths[1]] * 2
        )
        simulate_poll(12)
    finally:
        query.stop()
    exported_df = warehouse.read("default_metrics").selectExpr(
        "right(metricpath, 3)", "value"
    )
    assert collect_sorted(exported_df) == [
        (leaf, hour) for leaf in ("new", "old") for hour in (0, 11, 12)
    ]
    assert warehouse.read(PARKED_METRICS).isEmpty()


def test_every_routed_metric_value_is_loaded_or_parked(spark, sample_dir):
    counts = collect_sorted(
        stream_metric_list_refresh(spark, sample_dir), "row_count", "parked"
    )
    loaded_count, parked_count = map(sum, zip(*counts))
    assert loaded_count + parked_count == len(
        connect_duckdb(sample_dir).sql(build_equivalent_sql("routed_metrics"))
    )
    assert loaded_count > parked_count > 0
