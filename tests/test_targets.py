"""Tests for the contract shared by all targets and for target-specific behaviour."""

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from telemill.errors import LoadError
from telemill.functions.times import DAY_MS
from telemill.jobs import commands
from telemill.jobs.inspection import column_catalogue
from telemill.layouts import TARGET_TABLE, Field, Layout
from telemill.sinks import (
    Load,
    Selection,
    Warehouse,
)
from telemill.sinks.folder_target import FolderTarget
from telemill.sinks.merge import build_upsert_load
from telemill.sinks.name_lists import NameListStore
from telemill.sinks.warehouse import COMPACTION_FILE_THRESHOLD
from tests.builders import OWNER, march_epoch_ms, make_df, collect_sorted
from tests.comparison import connect_duckdb

NOTES = Layout((Field("ms", "bigint"), Field("note", "string", 20)), time="ms", key=())
TEXTS = [None, "", " ", "null", 'a,"b"\\', "l1\r\nl2\rl3\n", "🙂" * 20, "note"]


def make_notes_df(spark, *rows):
    return make_df(spark, NOTES.ddl, [{"ms": ms, "note": note} for ms, note in rows])


class TestWarehouse:
    @pytest.fixture
    def by_day(self, spark, tmp_path):
        warehouse = Warehouse(spark, tmp_path)
        notes_df = make_notes_df(
            spark,
            *((march_epoch_ms(day, hour), "x") for day in (1, 2, 3) for hour in (0, 12))
        )
        warehouse.commit(Load.into("notes", NOTES, notes_df))
        return warehouse

    def test_delete_rewrites_only_partially_matched_partition(self, by_day):
        day1_part, day2_part, day3_part = by_day.parts("notes")
        assert by_day.delete("notes", Selection("ms < ?", (march_epoch_ms(2, 6),))) == 3
        unchanged_part, rewritten_part = by_day.parts("notes")
        assert unchanged_part == day3_part and rewritten_part not in (
            day1_part,
            day2_part,
        )

    def test_upsert_rewrites_only_parts_with_replaced_rows(self, spark, by_day):
        day1_part, day2_part, day3_part = by_day.parts("notes")
        keyed_layout = Layout(NOTES.fields, time="ms", key=("ms",))
        updates_df = make_notes_df(
            spark,
            (march_epoch_ms(1), "a"),
            (march_epoch_ms(2), "z"),
            (march_epoch_ms(3, 1), "new"),
        )
        by_day.commit(
            build_upsert_load(
                by_day, "notes", keyed_layout, updates_df, first_by=["note"]
            )
        )
        assert day1_part not in by_day.parts("notes") and {day2_part, day3_part} < set(
            by_day.parts("notes")
        )
        assert collect_sorted(by_day.read("notes"), "note") == [
            "a",
            "new",
            "x",
            "x",
            "x",
            "x",
            "x",
        ]

    def test_compaction_merges_only_fragmented_partitions_and_is_idempotent(
        self, spark, by_day, tmp_path
    ):
        day1_part, _, day3_part = by_day.parts("notes")
        by_day.commit(
            Load.into(
                "notes", NOTES, make_notes_df(spark, (march_epoch_ms(2, 1), "late"))
            )
        )
        rows_before = collect_sorted(by_day.read("notes"))
        assert by_day.compact("notes", file_bytes=100).files_after == 4
        outcome = commands.compact_table(by_day, "NOTES")
        compacted_parts = by_day.parts("notes")
        assert (outcome.files_before, outcome.files_after) == (4, 3)
        assert {day1_part, day3_part} < set(compacted_parts) and len(
            list(tmp_path.rglob("*.parquet"))
        ) == 3
        by_day.compact("notes")
        assert (
            by_day.parts("notes") == compacted_parts
            and collect_sorted(by_day.read("notes")) == rows_before
        )

    def test_maintenance_bounds_part_and_manifest_counts_across_loads(
        self, spark, warehouse
    ):
        for i in range(COMPACTION_FILE_THRESHOLD + 1):
            warehouse.commit(Load.into("notes", NOTES, make_notes_df(spark, (i, "x"))))
            warehouse.tidy()
            warehouse.vacuum()
        assert len(warehouse.parts("notes")) == 2
        assert collect_sorted(warehouse.read("notes"), "ms") == list(
            range(COMPACTION_FILE_THRESHOLD + 1)
        )
        assert len(list(Path(warehouse.folder).glob(".manifests/*.json"))) == 2

    def test_cleanup_removes_only_files_written_by_current_run(
        self, spark, by_day, tmp_path, monkeypatch
    ):
        day1_path, *other_paths = (tmp_path / part for part in by_day.parts("notes"))
        with monkeypatch.context() as new_process_patch:
            new_process_patch.setattr(FolderTarget, "_committed", {})
            next_run_warehouse = Warehouse(spark, tmp_path)
        next_run_warehouse.delete("notes", Selection("ms < ?", (march_epoch_ms(2),)))
        next_run_warehouse.vacuum()
        assert (
            day1_path.exists() and str(day1_path) in next_run_warehouse.unused_files()
        )
        assert not set(map(str, other_paths)) & set(next_run_warehouse.unused_files())

        by_day.vacuum()
        assert not day1_path.exists() and all(part.exists() for part in other_paths)
        Warehouse(spark, tmp_path).drop("notes")
        assert not list(tmp_path.rglob("*.parquet"))

    def test_rewrite_fails_on_concurrent_modification(self, spark, by_day):
        stale_load = by_day.replacing_days(
            "notes",
            NOTES,
            make_notes_df(spark, (march_epoch_ms(1), "y")),
            {march_epoch_ms(1) // DAY_MS},
        )
        by_day.delete("notes", Selection("ms = ?", (march_epoch_ms(1),)))
        with pytest.raises(LoadError, match="changed by another job"):
            by_day.commit(stale_load)

    def test_table_name_cannot_cause_path_traversal(self, spark, warehouse, tmp_path):
        warehouse.commit(Load.into("../ü b/.", NOTES, make_notes_df(spark, (1, "x"))))
        assert collect_sorted(warehouse.read("../ü b/.")) == [(1, "x")]
        assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]

    def test_rows_for_an_undeclared_table_fail_the_load(self, spark, warehouse):
        notes_df = make_notes_df(spark, (1, "x")).withColumn(
            TARGET_TABLE, lit("elsewhere")
        )
        with pytest.raises(LoadError, match="1 rows are bound for none"):
            warehouse.commit(Load(notes_df, {"notes": NOTES}))

    def test_rejects_column_type_change(self, spark, by_day):
        with pytest.raises(LoadError, match="is bigint, not string"):
            by_day.commit(Load.of("notes", make_df(spark, "ms string", [{"ms": "x"}])))


def test_name_lists_round_trip_special_characters_and_overwrite_on_refresh(
    spark, tmp_path
):
    store = NameListStore(spark, tmp_path)
    owners_df = make_df(spark, "controller string, application string", [OWNER])
    ddl = "controller string, application string, metric_name string, origin string"
    for names in (["\N{BYTE ORDER MARK}a"], ["", "a\nb\r", "\\x0a", "ü"], []):
        rows = [
            {**OWNER, "metric_name": name, "origin": "configured"} for name in names
        ]
        names_df = make_df(spark, ddl, rows)
        assert store.write(names_df) == len(names)
        assert collect_sorted(store.read(owners_df), "metric_name") == sorted(names)
