"""Table layouts: schemas with declared column sizes, and their schema evolution rules."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from telemill.functions.sql import quote_identifier
from telemill.functions.times import DAY_MS

METRIC = "metric"
BASELINE = "baseline"
EVENT = "event"
SEARCH = "search"
FAMILIES = (METRIC, BASELINE, EVENT, SEARCH)
OTHER = "other"

IDS_PER_BAND = 2**20
BANDS = 1024


def family_suffix(family: str) -> str:
    """Return the suffix for a configured table name that collides with an earlier family's."""
    return f"__{family}"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `size` is the maximum text length in code points. `required` marks the column as non-null in
    well-formed rows; it is compared against catalogues but never fails a load. `label` is the
    search result field that populates the column.
    """

    name: str
    type: str
    size: int | None = None
    required: bool = False
    label: str | None = None

    @property
    def header(self) -> str:
        """The column's CSV header, with commas replaced for readers that split naively."""
        return (self.label or self.name).replace(",", "_")

    def widened_for(self, other: Field) -> Field:
        """Return this field widened to fit `other`, inheriting its label if none is set."""
        is_unbounded = self.size is None or other.size is None
        size = None if is_unbounded else max(self.size, other.size)
        return replace(self, size=size, label=self.label or other.label)


@dataclass(frozen=True)
class Layout:
    """A table schema.

    `time` names the event-time column and `key` the unique key columns, if any. Tables looked up
    by id set `band` instead: a SQL expression for a bucket number used in place of the day.
    """

    fields: tuple[Field, ...]
    family: str = OTHER
    time: str | None = None
    key: tuple[str, ...] = ()
    band: str | None = None

    @classmethod
    def like(
        cls, df: DataFrame, time: str | None = None, key: Iterable[str] = ()
    ) -> Layout:
        """Create a layout that matches the schema of `df`."""
        return cls(
            tuple(Field(*column) for column in df.dtypes), time=time, key=tuple(key)
        )

    @classmethod
    def banded(cls, df: DataFrame, id_column: str) -> Layout:
        """Create a layout that buckets `df` by controller and id range.

        Controllers assign ids sequentially, so a single batch touches only a few buckets.
        """
        band = f"pmod(xxhash64(controller, {quote_identifier(id_column)} DIV {IDS_PER_BAND}), {BANDS})"
        return replace(cls.like(df), band=band)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Layout:
        fields = tuple(Field(**field) for field in data["fields"])
        return cls(**{**data, "fields": fields, "key": tuple(data["key"])})

    def to_dict(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def labelled(self) -> list[Field]:
        """The columns that come from search result fields."""
        return [field for field in self.fields if field.label is not None]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote_identifier(field.name)} {field.type}" for field in self.fields
        )

    def field(self, name: str) -> Field | None:
        return next((field for field in self.fields if field.name == name), None)

    def with_fields(self, fields: Iterable[Field]) -> Layout:
        return replace(self, fields=tuple(fields))

    def unsized(self) -> Layout:
        """Return this layout without text length limits."""
        return self.with_fields(replace(field, size=None) for field in self.fields)

    def evolved_for(self, other: Layout) -> Layout:
        """Add and widen columns to accommodate `other`; never drop, narrow, reorder or retype."""
        widened = [
            field.widened_for(other.field(field.name) or field) for field in self.fields
        ]
        added = [field for field in other.fields if self.field(field.name) is None]
        return self.with_fields(widened + added)

    def fit(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Cast `df` to this layout, truncating non-key text, and append the SQL `extra_exprs`."""

        def build_select_expr(field: Field) -> str:
            value = f"CAST({quote_identifier(field.name)} AS {field.type})"
            if field.size is not None and field.name not in self.key:
                # Most values fit, and a byte-length check avoids counting characters or copying.
                within_limit = f"octet_length({value}) <= {field.size}"
                value = (
                    f"if({within_limit}, {value}, substring({value}, 1, {field.size}))"
                )
            return f"{value} AS {quote_identifier(field.name)}"

        return df.selectExpr(*map(build_select_expr, self.fields), *extra_exprs)

    @property
    def time_ms(self) -> str:
        """SQL expression for a row's time in epoch milliseconds; null without a time column."""
        if self.time is None:
            return "CAST(NULL AS bigint)"
        is_timestamp = self.field(self.time).type == "timestamp"
        return (
            f"unix_millis({quote_identifier(self.time)})"
            if is_timestamp
            else quote_identifier(self.time)
        )

    @property
    def epoch_day(self) -> str:
        """SQL expression for a row's UTC epoch day (0 if it has no time), or `band` if set."""
        day = f"coalesce(({self.time_ms} - pmod({self.time_ms}, {DAY_MS})) div {DAY_MS}, 0)"
        return self.band or day


def _text_field(name: str, size: int, required: bool = True) -> Field:
    return Field(name, "string", size, required)


def _required_field(name: str, type_name: str = "bigint") -> Field:
    return Field(name, type_name, required=True)


# Exported table layouts. Downstream consumers depend on these column names and sizes.
_SOURCE_FIELDS = (_text_field("controller", 50), _text_field("application", 50))
_MEASURE_FIELDS = (
    _text_field("frequency", 50),
    _required_field("userange", "boolean"),
    _required_field("metricid"),
    _required_field("starttimeinmillis"),
    _required_field("occurrences"),
    _required_field("currentvalue"),
    _required_field("min"),
    _required_field("max"),
    _required_field("count"),
    _required_field("sum"),
    _required_field("value"),
    _required_field("standarddeviation", "double"),
    _required_field("starttimestamp", "timestamp"),
)

METRIC_LAYOUT = Layout(
    (
        *_SOURCE_FIELDS,
        _text_field("metricname", 200),
        _text_field("metricpath", 200),
        *_MEASURE_FIELDS,
    ),
    family=METRIC,
    time="starttimeinmillis",
)
BASELINE_LAYOUT = Layout(
    (
        *_SOURCE_FIELDS,
        _text_field("metricname", 200),
        _text_field("baseline", 200),
        *_MEASURE_FIELDS,
    ),
    family=BASELINE,
    time="starttimeinmillis",
)
EVENT_LAYOUT = Layout(
    (
        *_SOURCE_FIELDS,
        _required_field("id"),
        _required_field("eventtime"),
        _text_field("type", 50),
        _text_field("subtype", 50, required=False),
        _text_field("severity", 20),
        _text_field("summary", 120, required=False),
        _required_field("triggeredentityid"),
        _text_field("triggeredentityname", 120, required=False),
        _text_field("triggeredentitytype", 120),
        _required_field("eventtimestamp", "timestamp"),
    ),
    family=EVENT,
    time="eventtime",
)

# Every search table starts with the window bounds; other columns are inferred from the results.
SEARCH_LAYOUT = Layout(
    (
        _required_field("starttimestamp", "timestamp"),
        _required_field("endtimestamp", "timestamp"),
    ),
    family=SEARCH,
    time="starttimestamp",
)
SEARCH_TEXT_SIZE = 120

CONTROL_LAYOUT = Layout(
    (
        _text_field("controller", 120),
        _text_field("application", 120),
        _text_field("datatype", 50),
        _required_field("lastruntimestamp"),
    ),
    key=("controller", "application", "datatype"),
)

FAMILY_LAYOUTS = {
    layout.family: layout
    for layout in (METRIC_LAYOUT, BASELINE_LAYOUT, EVENT_LAYOUT, SEARCH_LAYOUT)
}
DEFAULT_TABLES = {
    METRIC: "default_metrics",
    BASELINE: "default_baselines",
    EVENT: "default_events",
}

# Routing column that holds each row's destination table. No table column can start with `_`.
TARGET_TABLE = "_target_table"
