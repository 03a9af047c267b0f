"""Export sinks: a Parquet warehouse, a CSV directory or a SQL database."""

from telemill.sinks.target import Load, Marks, Selection, Target
from telemill.sinks.warehouse import Warehouse

__all__ = [
    "Load",
    "Marks",
    "Selection",
    "Target",
    "Warehouse",
]
