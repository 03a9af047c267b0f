"""Tests for the JSON response and text list readers. All payloads, valid or malformed, are synthetic."""

import json

import pytest

from telemill.jobs.answers import export_responses
from telemill.jobs.ingest import record_call_outcomes, ingest_responses
from telemill.layouts import EVENT, METRIC, SEARCH
from telemill.operators.topology import build_application_topology
from telemill.plans.settings import PATH_CATALOGUE, path_catalogue
from telemill.queries.sample import march_date
from telemill.sources import service_files
from telemill.sources.payloads import with_documents
from telemill.sources.text_lists import read_list_section
from telemill.streaming.loads import start_metric_load
from telemill.streaming.runner import StreamOptions
from telemill.table_names import (
    CALLS_TO_REPEAT,
    FAILED_SEARCHES,
    PARSED_TABLES,
    QUARANTINE,
)
from tests.builders import (
    OWNER,
    march_epoch_ms,
    make_df,
    make_landing,
    make_config_tables,
    collect_sorted,
)

VALID_PAYLOADS = [
    "[]",
    " [{}]\n",
    '[{"metricName": null, "other": [1]}]',
    '[{"metricValues": [null]}]',
]
INVALID_PAYLOADS = [
    *(
        None,
        "",
        "null",
        "{}",
        "[",
        "[7]",
        "[null]",
        "[[]]",
        "[] x",
        "[],[]",
        "[]]}",
        "[{'a': 1}]",
    ),
    '[{"metricId":1}]],"x":[1',
    '[{"metricId":1}]],"end":1} junk',
    '[],[{"metricName": "forged"}]]}',
    '[{"metricId": "1"}]',
    '[{"metricId": 1.5}]',
    '[{"metricId": 9223372036854775808}]',
    '[{}, {"metricName": 1}]',
    '[{"metricValues": {}}]',
    '[{"metricValues": [{"standardDeviation": "NaN"}]}]',
]


def make_responses(spark, kind, *payloads, status=200):
    common_fields = {"attempt": 1, "kind": kind, "http_status": status, **OWNER}
    rows = [
        {"response_id": i, "call_id": i, "payload": payload, **common_fields}
        for i, payload in enumerate(payloads)
    ]
    return make_df(spark, "raw_responses", rows)


def write_file(folder, name, content):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=1)
    )


def test_only_well_typed_arrays_of_objects_are_accepted(spark):
    parsed_df = with_documents(
        make_responses(spark, METRIC, *VALID_PAYLOADS, *INVALID_PAYLOADS), METRIC
    )
    assert collect_sorted(
        parsed_df.where("documents IS NOT NULL"), "payload"
    ) == sorted(VALID_PAYLOADS)


def test_quarantines_malformed_responses_and_records_failed_searches(spark, warehouse):
    responses_df = make_responses(
        spark, SEARCH, '[{"results": [[1]]}, {"error": "timed out"}]', "<html>"
    )
    assert ingest_responses(warehouse, responses_df, SEARCH).loaded == 1
    assert ingest_responses(warehouse, responses_df, SEARCH).loaded == 0
    assert collect_sorted(warehouse.read(QUARANTINE), "payload") == ["<html>"]
    assert collect_sorted(warehouse.read(FAILED_SEARCHES), "doc_no", "error_text") == [
        (2, "timed out")
    ]


def test_calls_without_valid_response_are_recorded_for_retry(spark, warehouse):
    http_ok_df = make_responses(spark, EVENT, "[]", "[")
    http_error_df = make_responses(spark, EVENT, "", "", "", status=503).where(
        "call_id = 2"
    )
    record_call_outcomes(warehouse, http_ok_df.union(http_error_df))
    calls_to_retry = collect_sorted(
        warehouse.read(CALLS_TO_REPEAT), "call_id", "outcome"
    )
    assert calls_to_retry == [(1, "rejected"), (2, "gave_up")]
    assert collect_sorted(warehouse.read(QUARANTINE), "payload") == ["["]


@pytest.mark.parametrize("stream", [False, True])
def test_reads_responses_from_folder(spark, warehouse, tmp_path, stream):
    folder = tmp_path / "answers"
    table = PARSED_TABLES[METRIC]
    partition_folder = folder / "kind=metric/controller=c.example/application=a%2Fb"
    write_file(
        partition_folder,
        "1.json",
        [{"metricValues": [{"startTimeInMillis": 5, "value": 7}]}],
    )
    write_file(partition_folder, "2.json", "[{")
    responses_df = service_files.read_responses(spark, str(folder), stream)
    if stream:
        options = StreamOptions(str(tmp_path / "checkpoint"), once=True)
        start_metric_load(responses_df, warehouse, table, options).awaitTermination()
    else:
        ingest_responses(warehouse, responses_df, METRIC)
    assert collect_sorted(warehouse.read(table), "application", "value") == [("a/b", 7)]
    assert collect_sorted(warehouse.read(QUARANTINE), "response_id") == [2]


def test_builds_topology_from_application_tier_and_node_responses(spark, tmp_path):
    listing = {
        "apmApplications": [{"id": 2, "name": "shop", "active": True}, None],
        "dbMonApplication": {"id": 1, "name": "db"},
    }
    write_file(tmp_path, "applications/controller=c/all.json", listing)
    write_file(
        tmp_path, "tiers/controller=c/app_id=2/all.json", [{"id": 5, "name": "web"}]
    )
    write_file(
        tmp_path,
        "nodes/controller=c/app_id=2/all.json",
        [{"id": 6, "tierId": 5, "name": "web-1"}],
    )
    listing_df = service_files.read_app_listing(spark, str(tmp_path))

    assert listing_df.dtypes == make_df(spark, "app_listing", []).dtypes
    applications = collect_sorted(listing_df, "listing_id", "category", "active")
    assert applications == [(1, "apm", True), (2, "database", False)]
    topology = collect_sorted(
        build_application_topology(listing_df), "app_name", "tier_name", "node_name"
    )
    assert topology == [("db", None, None), ("shop", "web", "web-1")]


def test_reads_baseline_definitions_and_saved_searches(spark, tmp_path):
    definition = {"id": 1, "applicationId": 2, "defaultBaseline": True}
    write_file(tmp_path, "baselines/controller=c.example/all.json", [definition])
    saved_searches = [{"searchName": "s", "adqlQueries": ["q"]}]
    write_file(tmp_path, "saved/controller=c.example/all.json", saved_searches)

    definitions_df = service_files.read_baseline_defs(spark, f"{tmp_path}/baselines")
    assert definitions_df.dtypes == make_df(spark, "baseline_defs", []).dtypes
    assert collect_sorted(definitions_df, "app_id", "default_baseline", "all_data") == [
        (2, True, False)
    ]

    config_df = make_landing(spark, **make_config_tables()).export_config
    config_df = service_files.with_saved_searches(config_df, f"{tmp_path}/saved")
    assert collect_sorted(config_df, "searches.queries") == [
        None,
        [["SELECT 1"]],
        [["q"]],
    ]


def test_export_runs_end_to_end_from_response_folder(
    spark, warehouse, tmp_path, caplog
):
    folder = tmp_path / "answers"
    event = {
        "id": 2**62,
        "eventTime": march_epoch_ms(9, 1),
        "type": "RESTART",
        "severity": "INFO",
    }
    payloads = {1: json.dumps([event]), 2: "["}
    calls = [
        {"call_id": call_id, **OWNER, "payload": payload}
        for call_id, payload in payloads.items()
    ]
    write_file(folder, "calls/event/1.jsonl", "\n".join(map(json.dumps, calls)))
    write_file(folder, "lists/event_types/all.txt", "restart\n")
    write_file(
        folder, "searches/controller=c.example/all.json", [{"searchName": "Draft"}]
    )
    listing = {"apmApplications": [{"id": 1, "name": "shop", "active": True}]}
    write_file(folder, "applications/controller=c.example/all.json", listing)
    config = make_config_tables(name="sh.*", is_regex=True)["export_config"]
    config = make_df(
        spark, "export_config", [{**config[0], "all_saved_searches": True}]
    )

    for day in (10, 11):
        export_responses(config, str(folder), warehouse, march_date(day))
    assert collect_sorted(warehouse.read("default_events"), "id") == [2**62]
    assert collect_sorted(warehouse.read(QUARANTINE), "call_id") == [2]
    assert "'Draft': no_text" in caplog.text


def write_event_calls(folder, name, *calls):
    """Write a JSON Lines file from (call ID, list of event IDs or malformed payload) pairs."""
    lines = []
    for call_id, payload in calls:
        if isinstance(payload, list):
            payload = json.dumps(
                [
                    {"id": event_id, "eventTime": march_epoch_ms(9)}
                    for event_id in payload
                ]
            )
        lines.append(json.dumps({"call_id": call_id, "payload": payload}))
    write_file(folder, f"calls/event/{name}.jsonl", "\n".join(lines))


def test_reads_path_catalogue_from_file(spark, tmp_path):
    write_file(
        tmp_path,
        "paths.csv",
        'group,path\r\nhosts,"A|*,a note, too\r\n\r\nweb,B\r\nweb,\r\n',
    )
    config_df = read_list_section(spark, PATH_CATALOGUE, f"{tmp_path}/paths.csv")
    assert collect_sorted(path_catalogue(config_df)) == [
        (2, "hosts", '"A|*'),
        (4, "web", "B"),
    ]
    assert collect_sorted(path_catalogue(config_df, ["web"]), "pattern") == ["B"]
