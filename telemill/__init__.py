"""Telemill: export and analyse application monitoring data with Spark."""

from telemill.jobs.export import Exporter, run_export
from telemill.plans.settings import Schedule
from telemill.sinks import Target, Warehouse
from telemill.sources.landing import Landing
from telemill.table_names import TableNames

__version__ = "0.2.0"

__all__ = [
    "Exporter",
    "Landing",
    "Schedule",
    "TableNames",
    "Target",
    "Warehouse",
    "run_export",
]
