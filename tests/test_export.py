"""Test the export cycle: time windows, control rows and recovery from interruption at any point."""

import os
from functools import partial
from itertools import islice

import pytest

from telemill import Exporter, Landing
from telemill.jobs.commands import set_last_run
from telemill.jobs.export import export_periodically
from telemill.plans.applications import resolve_applications, select_baselines
from tests.builders import (
    march_epoch_ms,
    make_baseline_doc,
    make_control_rows,
    make_event_doc,
    make_landing,
    make_metric_doc,
    make_search_page,
    make_config_tables,
)

LAG_MS = 5 * 60_000
FIRST_WINDOW = [("baseline", 1), ("event", 1), ("metric", 4), ("search", 2)]


def landed(spark, **rule_overrides):
    """Build landing data before, inside, after and on both boundaries of the 2-16 March window."""
    duplicated_doc = make_metric_doc(
        {
            march_epoch_ms(2) - 1: 1,
            march_epoch_ms(2): 2,
            march_epoch_ms(16) - 1: 3,
            march_epoch_ms(16): 4,
            march_epoch_ms(30, 12): 5,
        }
    )
    return make_landing(
        spark,
        **make_config_tables(**rule_overrides),
        run_control=make_control_rows(march_epoch_ms(2)),
        metric_docs=[
            duplicated_doc,
            duplicated_doc,
            make_metric_doc({march_epoch_ms(3): 9}, application="unconfigured"),
        ],
        baseline_docs=[
            make_baseline_doc(
                {march_epoch_ms(3): 1, march_epoch_ms(4): None, march_epoch_ms(20): 1}
            )
        ],
        event_docs=[
            make_event_doc(march_epoch_ms(3)),
            make_event_doc(march_epoch_ms(16)),
            make_event_doc(march_epoch_ms(3), severity="DEBUG"),
        ],
        search_pages=[
            make_search_page({"n": "integer"}, [["1"], ["x"]]),
            make_search_page({}, None, error_text="failed"),
        ],
    )


def test_periodic_export_continues_after_failures(spark, warehouse, tmp_path, caplog):
    missing_landing = Landing(spark, str(tmp_path / "missing"))
    cycles = export_periodically(
        lambda: Exporter(missing_landing.export_config, missing_landing, warehouse), 0
    )
    assert list(islice(cycles, 2)) == [{}, {}]
    assert caplog.text.count("the export failed") == 2


def test_selects_baselines_by_name(spark):
    landing = landed(spark)
    applications = resolve_applications(landing.export_config, landing.app_listing)
    select_by_name = partial(select_baselines, applications, landing.baseline_defs)
    counts = [select_by_name(name).count() for name in ("daily", "Daily")]
    assert counts == [1, 0]
