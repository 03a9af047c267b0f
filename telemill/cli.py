"""The command line: run exports, and inspect and correct what they loaded."""

from __future__ import annotations

import argparse
import csv
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime, timezone
from functools import cached_property
from typing import TypeVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from telemill import __version__
from telemill.errors import CommandError, TelemillError
from telemill.functions.times import COMMAND_DATE_FORMAT, epoch_ms, utc_datetime
from telemill.jobs import commands, inspection
from telemill.jobs.answers import build_response_landing
from telemill.jobs.control import read_control, store_control
from telemill.jobs.event_catalogue import (
    compare_with_configured_types,
    summarize_event_types,
    with_event_catalogue,
    write_event_catalogue,
)
from telemill.jobs.export import Exporter, export_periodically
from telemill.jobs.ingest import ingest_responses
from telemill.jobs.metric_lists import refresh_metric_lists
from telemill.jobs.rewind import reload_exported
from telemill.jobs.search_text import run_searches
from telemill.layouts import FAMILIES
from telemill.operators import APPLICATION_KEY
from telemill.operators.catalogue import audit_columns
from telemill.operators.control import SOURCE_KEY_COLUMNS, get_control_status
from telemill.plans.routes import ApplicationRouter
from telemill.plans.settings import Schedule
from telemill.plans.validation import find_run_problems
from telemill.plans.windows import get_export_sources, plan_catch_up
from telemill.runtime.scratch import materialize
from telemill.runtime.session import build_session
from telemill.sinks import Target, Warehouse, open_target
from telemill.sinks.folder_target import FolderTarget
from telemill.sinks.name_lists import NameListStore
from telemill.sinks.warehouse import TARGET_FILE_BYTES
from telemill.sources.landing import Landing
from telemill.sources.service_files import read_responses
from telemill.streaming.export import start_export
from telemill.streaming.runner import StreamOptions
from telemill.table_names import TableNames

# Read credentials from environment variables so they don't appear in process listings.
CREDENTIAL_VARIABLES = {"user": "TELEMILL_DB_USER", "password": "TELEMILL_DB_PASSWORD"}
FILTERS = [*APPLICATION_KEY, "type"]

Kind = TypeVar("Kind", bound=Target)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 on a handled error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("telemill").setLevel(logging.INFO)
    try:
        _reject_unsupported_filters(args)
        args.handler(CommandRunner(spark or build_session(), args))
    except (TelemillError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    return 0


class CommandRunner:
    """Holds the parsed CLI arguments and provides a handler method for each command."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @cached_property
    def target(self) -> Target:
        env_vars = CREDENTIAL_VARIABLES.items()
        credentials = {
            key: os.environ[name] for key, name in env_vars if name in os.environ
        }
        naming_options = {
            "names": self.table_names,
            "name_limit": self.args.name_length,
        }
        return open_target(
            self.spark, self._required("target"), credentials, **naming_options
        )

    @cached_property
    def table_names(self) -> TableNames:
        return TableNames(
            *(getattr(self.args, f"{role}_table") for role in asdict(TableNames()))
        )

    @cached_property
    def landing(self) -> Landing:
        return self._open_landing()

    @cached_property
    def now(self) -> datetime:
        if self.args.now is None:
            return datetime.now(timezone.utc)
        return utc_datetime(commands.parse_date(self.spark, self.args.now))

    @cached_property
    def schedule(self) -> Schedule:
        names = ("first_run_hours", "max_days", "poll_minutes")
        return Schedule(**{name: getattr(self.args, name) for name in names})

    def run(self) -> None:
        if self.args.forever:
            for _ in export_periodically(self._new_exporter, self.args.poll_minutes):
                pass
        exporter = self._new_exporter()
        if not (exporter.catch_up if self.args.catch_up else exporter.run)(self.now):
            print("every source is up to date")
        exporter.clean_up()

    def stream(self) -> None:
        if self.args.answers:
            raise CommandError("a stream reads landed tables, not --answers")
        options = StreamOptions(
            self.args.checkpoint, self.args.once, self.args.poll_minutes
        )
        landing = self.landing
        warehouse = self._target_of_kind(Warehouse, "parquet:")
        query = start_export(
            landing.export_config, landing, landing.feed, warehouse, options
        )
        query.awaitTermination()

    def search(self) -> None:
        records = self.landing.record_sets()
        run_searches(
            self.landing.export_config, records, self.target, self.now, self.schedule
        )

    def ingest(self) -> None:
        input_dir = self.args.files
        responses = (
            read_responses(self.spark, input_dir)
            if input_dir
            else self.landing.raw_responses
        )
        ingest_responses(self.target, responses, self.args.kind)

    def refresh_lists(self) -> None:
        store = NameListStore(self.spark, self.args.folder)
        config = self.landing.export_config
        refresh_metric_lists(
            store, config, self._applications(), self.landing.metric_tree
        )

    def build_catalogue(self) -> None:
        event_types = materialize(summarize_event_types(self.landing.event_docs))
        write_event_catalogue(event_types, self.args.folder)
        self._print(
            compare_with_configured_types(
                event_types, self.landing.export_config
            ).orderBy("event_type")
        )

    def validate(self) -> None:
        problems = find_run_problems(self.landing.export_config)
        if not problems.isEmpty():
            self._print(problems.orderBy(problems.columns))
            raise CommandError("the settings have problems")

    def import_control(self) -> None:
        commands.require_no_open_cycle(self.target)
        store_control(
            self.target, Landing(self.spark, self._required("landing")).run_control
        )

    def show_plan(self) -> None:
        sources = get_export_sources(self._applications(), self.landing.export_config)
        control = read_control(self.target)
        windows = plan_catch_up(sources, control, epoch_ms(self.now), self.schedule)
        self._print(windows.orderBy(*SOURCE_KEY_COLUMNS, "window_no"))

    def show_status(self) -> None:
        filters = self.args.controller, self.args.application, self.args.type
        self._print(
            get_control_status(read_control(self.target), *filters).orderBy(
                SOURCE_KEY_COLUMNS
            )
        )

    def show_tables(self) -> None:
        statistics = inspection.table_statistics(
            self.target,
            self.landing.export_config,
            self.args.controller,
            self.args.application,
        )
        self._print(statistics.orderBy(statistics.columns))

    def show_columns(self) -> None:
        columns = audit_columns(inspection.column_catalogue(self.target))
        self._print(columns.orderBy("table_name", "ordinal"))

    def show_unused(self) -> None:
        for path in self._target_of_kind(
            FolderTarget, "parquet: or csv:"
        ).unused_files():
            print(path)

    def sql(self) -> None:
        tokens = self.args.words
        statement = " ".join(
            tokens if self.args.command == "sql" else [self.args.command, *tokens]
        )
        if statement.lstrip().lower().startswith(("update", "delete", "drop")):
            print(f"{commands.execute(self.target, statement)} rows")
        else:
            self._print(
                inspection.format_null_columns(
                    inspection.select_rows(self.target, statement)
                )
            )

    def purge(self) -> None:
        commands.purge(
            self.target, self.args.table, self.args.direction, self.args.date
        )

    def compact(self) -> None:
        warehouse = self._target_of_kind(Warehouse, "parquet:")
        print(commands.compact_table(warehouse, self.args.table, self.args.file_bytes))

    def set_last_run(self) -> None:
        source_key = self.args.controller, self.args.application, self.args.type
        if not commands.set_last_run(self.target, self.args.date, *source_key):
            print("no control row matches; nothing was changed")

    def reload(self) -> None:
        application_key = self._required("controller"), self._required("application")
        reload_exported(self.target, self.landing, application_key, self.args.date)

    def _open_landing(self) -> Landing:
        landing = Landing(self.spark, self._required("landing"))
        if self.args.answers:
            landing = build_response_landing(landing.export_config, self.args.answers)
        if catalogue_path := self.args.event_catalogue:
            landing.export_config = with_event_catalogue(
                landing.export_config, catalogue_path
            )
        return landing

    def _new_exporter(self) -> Exporter:
        landing = self._open_landing()
        skip_refused = self.args.skip_refused
        config = landing.export_config
        return Exporter(
            config, landing, self.target, self.schedule, skip_refused=skip_refused
        )

    def _applications(self) -> DataFrame:
        router = ApplicationRouter(
            self.landing.export_config, self.landing.app_listing, self.table_names
        )
        return router.applications

    def _required(self, option: str) -> str:
        if getattr(self.args, option) is None:
            raise CommandError(f"this command needs --{option}")
        return getattr(self.args, option)

    def _target_of_kind(self, target_type: type[Kind], description: str) -> Kind:
        if not isinstance(self.target, target_type):
            raise CommandError(f"this command needs a {description} target")
        return self.target

    def _print(self, df: DataFrame) -> None:
        """Print the DataFrame as TSV, fetching one partition at a time."""
        output_df = df.toDF(*(f"cell_{i}" for i in range(len(df.columns))))
        output_df = (
            output_df if self.args.rows is None else output_df.limit(self.args.rows)
        )
        string_columns = [
            coalesce(col(name).cast("string"), lit("null"))
            for name in output_df.columns
        ]
        writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(output_df.select(string_columns).toLocalIterator())


def _reject_unsupported_filters(args: argparse.Namespace) -> None:
    """Raise if the command doesn't support a supplied filter.

    Otherwise a purge intended for one application would silently affect all of them.
    """
    supported_filters = {
        CommandRunner.show_status: FILTERS,
        CommandRunner.set_last_run: FILTERS,
        CommandRunner.show_tables: APPLICATION_KEY,
        CommandRunner.reload: APPLICATION_KEY,
    }
    for name in FILTERS:
        if getattr(args, name) is not None and name not in supported_filters.get(
            args.handler, ()
        ):
            raise CommandError(f"this command can't be limited by --{name}")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="telemill",
        description=__doc__,
        epilog=f"Dates are written {COMMAND_DATE_FORMAT}.",
    )
    add_option = parser.add_argument
    add_option("--version", action="version", version=__version__)
    add_option("--landing", help="folder of the landed tables and the settings")
    add_option(
        "--answers",
        help="folder of the services' JSON answers, instead of landed tables",
    )
    add_option(
        "--event-catalogue", metavar="PATH", help="event types to export, one per line"
    )
    add_option("--target", help="parquet:<folder>, csv:<folder> or jdbc:<vendor>:...")
    add_option("--controller", help="only this controller")
    add_option("--application", help="only this application")
    add_option(
        "--type", help="only this datatype: MetricData, EventData or AnalyticsData"
    )
    add_option(
        "--now", metavar="DATE", help="export up to this date instead of the present"
    )
    add_option(
        "--first-run-hours",
        type=int,
        default=Schedule.first_run_hours,
        help="first backfill",
    )
    add_option("--max-days", type=int, default=Schedule.max_days, help="longest window")
    add_option(
        "--poll-minutes",
        type=float,
        default=Schedule.poll_minutes,
        help="pause between polls",
    )
    add_option("--rows", type=int, help="print only so many rows")
    for role, name in asdict(TableNames()).items():
        add_option(
            f"--{role}-table", default=name, metavar="NAME", help=f"instead of {name}"
        )
    add_option(
        "--name-length", type=int, help="longest column name to make for search results"
    )
    add_option(
        "--skip-refused",
        action="store_true",
        help="skip rules whose table names are refused",
    )

    subparsers = parser.add_subparsers(required=True, metavar="command")
    run_mode = _add_command(
        subparsers, "run", CommandRunner.run, "export one cycle"
    ).add_mutually_exclusive_group()
    run_mode.add_argument(
        "--catch-up", action="store_true", help="repeat until all is up to date"
    )
    run_mode.add_argument(
        "--forever", action="store_true", help="repeat every --poll-minutes"
    )
    stream = _add_command(
        subparsers,
        "stream CHECKPOINT",
        CommandRunner.stream,
        "export documents as they land",
    )
    stream.add_argument("--once", action="store_true", help="stop when caught up")
    _add_command(
        subparsers,
        "search",
        CommandRunner.search,
        "run the searches over the landed request records",
    )
    ingest = _add_command(
        subparsers,
        "ingest",
        CommandRunner.ingest,
        "parse raw JSON answers into flat tables",
    )
    ingest.add_argument("kind", choices=FAMILIES)
    ingest.add_argument(
        "--files", help="folder of JSON files to read instead of the landed table"
    )
    _add_command(
        subparsers,
        "refresh-lists FOLDER",
        CommandRunner.refresh_lists,
        "rebuild the metric name lists",
    )
    _add_command(
        subparsers,
        "build-catalogue FOLDER",
        CommandRunner.build_catalogue,
        "list landed event types",
    )
    _add_command(subparsers, "validate", CommandRunner.validate, "check the settings")
    _add_command(
        subparsers,
        "import-control",
        CommandRunner.import_control,
        "adopt the landed control table",
    )

    show = subparsers.add_parser("show", help="report on the target").add_subparsers(
        required=True
    )
    _add_command(
        show,
        "status",
        CommandRunner.show_status,
        "how far each source has been exported",
    )
    _add_command(
        show, "plan", CommandRunner.show_plan, "the windows still to be exported"
    )
    _add_command(
        show, "tables", CommandRunner.show_tables, "row counts and time ranges"
    )
    _add_command(show, "columns", CommandRunner.show_columns, "every table's columns")
    _add_command(show, "unused", CommandRunner.show_unused, "files that can be deleted")

    _add_command(subparsers, "select ...", CommandRunner.sql, "query the tables in SQL")
    _add_command(
        subparsers,
        "update ...",
        CommandRunner.sql,
        "change rows: TABLE set ... [where ...]",
    )
    _add_command(
        subparsers,
        "delete ...",
        CommandRunner.sql,
        "remove rows: from TABLE [where ...]",
    )
    _add_command(
        subparsers, "drop ...", CommandRunner.sql, "remove a table: table NAME"
    )
    _add_command(
        subparsers,
        "sql ...",
        CommandRunner.sql,
        "any of these four, written as one text",
    )
    _add_command(
        subparsers,
        "purge TABLE DIRECTION than DATE",
        CommandRunner.purge,
        "remove older or newer rows",
    )
    compact = _add_command(
        subparsers,
        "compact TABLE",
        CommandRunner.compact,
        "merge a table's small files",
    )
    compact.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="size to aim for"
    )
    _add_command(
        subparsers,
        "set last run DATE",
        CommandRunner.set_last_run,
        "move one source's last run",
    )
    _add_command(
        subparsers,
        "reload since DATE",
        CommandRunner.reload,
        "redo one application's metrics",
    )
    return parser


def _add_command(
    subparsers: argparse._SubParsersAction, usage: str, handler: Callable, summary: str
) -> argparse.ArgumentParser:
    """Register a subcommand.

    In `usage`, uppercase tokens are positional arguments and `...` captures all remaining ones.
    """
    name, *tokens = usage.split()
    parser = subparsers.add_parser(
        name, help=summary, description=f"{usage}: {summary}"
    )
    parser.set_defaults(handler=handler, command=name)
    for token in tokens:
        if token == "...":
            parser.add_argument("words", nargs=argparse.REMAINDER)
        elif token.isupper():
            parser.add_argument(token.lower(), metavar=token)
        else:
            parser.add_argument(
                f"_{token}", choices=[token], type=str.lower, metavar=token
            )
    return parser
