"""Test the admin commands, both as functions and through the CLI."""

import json
import shlex

import pytest

from telemill.cli import main
from telemill.errors import CommandError
from telemill.jobs import commands
from telemill.jobs.control import read_control, store_control
from telemill.jobs.inspection import select_rows
from telemill.queries.sample import march_date
from telemill.sinks import Warehouse
from telemill.sources.schemas import TABLE_SCHEMAS
from tests.awkward import write_landing
from tests.builders import (
    march_epoch_ms,
    make_control_rows,
    make_event_doc,
    make_df,
    make_metric_doc,
    make_config_tables,
    collect_sorted,
)

NOON = "2025-03-02_12:00:00_UTC"


def test_set_last_run_requires_all_filters_and_never_inserts(spark, warehouse):
    store_control(warehouse, make_df(spark, "run_control", make_control_rows(0)))
    with pytest.raises(CommandError):
        commands.set_last_run(warehouse, NOON, "c.example", None, "MetricData")
    assert commands.set_last_run(warehouse, NOON, "c.example", "sh%", "MetricData") == 0
    assert (
        commands.set_last_run(warehouse, NOON, "c.example", "SHOP", "MetricData") == 1
    )
    assert collect_sorted(read_control(warehouse), "lastruntimestamp") == [
        0,
        0,
        0,
        march_epoch_ms(2, 12),
    ]


def test_cli_end_to_end(spark, tmp_path, capsys):
    tables = {
        **make_config_tables(),
        "run_control": make_control_rows(march_epoch_ms(2)),
        "metric_docs": [
            make_metric_doc(
                {march_epoch_ms(3): 1, march_epoch_ms(20): 2, march_epoch_ms(21): 3}
            )
        ],
        "event_docs": [make_event_doc(march_epoch_ms(3))],
    }
    write_landing(tmp_path, tables)
    options = f"--landing {tmp_path} --target parquet:{tmp_path}/out --now 2025-03-25_00:00:00_UTC"
    source_filters = "--controller c.example --application shop"

    def run_cli(command, exit_code=0):
        assert main(shlex.split(f"{options} {command}"), spark) == exit_code
        return "".join(capsys.readouterr())

    run_cli("validate")
    run_cli("import-control")
    assert str(march_epoch_ms(16)) in run_cli("show plan")
    run_cli("run --catch-up")
    assert "up to date" in run_cli("run")
    assert "2025-03-24_23:55:00_UTC" in run_cli("--type EventData show status")
    assert "default_metrics" in run_cli("show tables")
    assert "default_metrics" not in run_cli("--application other show tables")
    assert "triggeredentityname" in run_cli("show columns")

    run_cli(f"{source_filters} reload since 2025-03-10_00:00:00_UTC")
    run_cli(f"{source_filters} purge default_metrics newer than {NOON}", exit_code=2)
    run_cli("purge default_metrics older than 2025-03-10_00:00:00_UTC")
    run_cli("delete from default_metrics where value = 3")
    run_cli(
        """update default_metrics set value = value + 40, frequency = "'[NULL]'" """
    )
    output = run_cli(
        r"select value, frequency, count(\\*) from default_metrics group by all"
    )
    assert "42\tnull\t1\n" in output
    assert run_cli("sql 'select * from range(1500)'").count("\n") == 1501
    assert run_cli("--rows 2 select * from range(1500)") == "id\n0\n1\n"
    run_cli("compact default_metrics")
    assert "_table=default_metrics" not in run_cli("show unused")

    assert "needs a controller" in run_cli(f"set last run {NOON}", exit_code=2)
    run_cli(f"{source_filters} --type EventData set last run {NOON}")
    assert NOON in run_cli("show status")
    assert "DEPLOY\tknown" in run_cli(f"build-catalogue {tmp_path}/types")
    run_cli(f"--event-catalogue {tmp_path}/types validate")
    assert "1 rows" in run_cli("delete from default_events")
    run_cli("drop table default_events")
    assert not Warehouse(spark, tmp_path / "out").exists("default_events")


def test_cli_runs_stream_refresh_lists_search_and_ingest_jobs(spark, tmp_path):
    request = {"request_id": 1, "account": "acme", "event_timestamp": march_date(24)}
    response = {"response_id": 1, "call_id": 1, "kind": "event", "http_status": 200}
    tables = {
        **make_config_tables(
            ["SELECT count(*) FROM txn_records"], all_metrics=False, metrics=["A|*"]
        ),
        "metric_docs": [make_metric_doc({march_epoch_ms(3): 1})],
        "txn_records": [request],
        "raw_responses": [{**response, "payload": '[{"id": 1}]'}],
    }
    for name in TABLE_SCHEMAS:
        make_df(spark, name, tables.get(name, [])).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    options = f"--landing {tmp_path} --target parquet:{tmp_path}/out --now 2025-03-25_00:00:00_UTC"
    jobs = [f"stream {tmp_path}/progress --once", f"refresh-lists {tmp_path}/lists"]
    for command in (*jobs, "search", "ingest event"):
        assert main(shlex.split(f"{options} {command}"), spark) == 0

    warehouse = Warehouse(spark, tmp_path / "out")
    assert collect_sorted(warehouse.read("default_metrics"), "value") == [1]
    assert collect_sorted(warehouse.read("analytics_sales"), "count") == [1]
    assert collect_sorted(warehouse.read("parsed_events"), "id") == [1]
    assert [file.read_text() for file in tmp_path.glob("lists/**/*.txt")] == ["A|*\n"]


def test_cli_validates_handwritten_json_config(spark, tmp_path, capsys):
    sections = [{"source_name": "c.example", "kind": "controller", "lag_minutes": -1}]
    (tmp_path / "export_config.json").write_text(json.dumps(sections, indent=2))
    assert main(["--landing", str(tmp_path), "validate"], spark) == 2
    assert "negative_lag" in capsys.readouterr().out
