"""Builders for small test inputs. All names and values are synthetic."""

import itertools
import uuid

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from telemill.functions.times import HOUR_MS, epoch_ms
from telemill.queries.sample import march_date
from telemill.sources.landing import Landing
from telemill.sources.schemas import TABLE_SCHEMAS

OWNER = {"controller": "c.example", "application": "shop"}

_ids = itertools.count(1)


def march_epoch_ms(day, hour=0):
    """Return the epoch milliseconds for a day and hour in March 2025."""
    return epoch_ms(march_date(day)) + round(hour * HOUR_MS)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts. `schema` is a DDL string or a landing table name."""
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def memory_database_url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def make_landing(spark, **tables):
    return Landing(
        spark, **{name: make_df(spark, name, rows) for name, rows in tables.items()}
    )


def collect_sorted(df, *columns):
    """Collect rows as sorted tuples, or as scalars if there is only one column."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if table.num_columns == 1 else sorted_rows


def make_metric_doc(values, **overrides):
    """Build a metric document. `values` maps timestamps to metric values."""
    data_points = [
        {"start_time_in_millis": time_ms, "value": value, "count": 1, "sum": value}
        for time_ms, value in values.items()
    ]
    defaults = {
        "metric_id": 1,
        "metric_name": "m",
        "metric_path": "A|m",
        "frequency": "SIXTY_MIN",
    }
    return {
        **_make_delivery_fields(),
        **defaults,
        "metric_values": data_points,
        **overrides,
    }


def make_baseline_doc(values, **overrides):
    """Build a baseline document of hourly slices with stddev 1. None gives an empty slice."""
    slices = [
        {
            "start_time": time_ms,
            "metric_value": value and {"value": value, "standard_deviation": 1.0},
        }
        for time_ms, value in values.items()
    ]
    defaults = {"metric_id": 1, "baseline_id": 1, "granularity_minutes": 60}
    return {
        **_make_delivery_fields(),
        **defaults,
        "data_timeslices": slices,
        **overrides,
    }


def make_event_doc(time_ms, **overrides):
    event = {
        "event_id": next(_ids),
        "event_time": time_ms,
        "event_type": "DEPLOY",
        "severity": "INFO",
    }
    return {**_make_delivery_fields(), **event, **overrides}


def make_search_page(fields, results, **overrides):
    """Build a page of search results. `fields` maps labels to types."""
    return {
        "page_id": next(_ids),
        "fetch_id": 1,
        "account": "acme",
        "search_name": "Sales",
        "window_start": march_date(2),
        "window_end": march_date(3),
        "fetched_at": march_date(3),
        "scroll_mode": False,
        "more_data": False,
        "result_fields": [
            {"label": label, "type": field_type} for label, field_type in fields.items()
        ],
        "results": results,
        **overrides,
    }


def make_config_tables(searches=("SELECT 1",), **rule_overrides):
    """Build the config, listing and baseline tables to export one application and one account."""
    rules = [{"name": OWNER["application"], "all_events": True, **rule_overrides}]
    controller = {"url": "https://c.example", "client_id": "key@c", "app_rules": rules}
    names = ["Sales", *(f"Search {number}" for number in range(2, len(searches) + 1))]
    search_configs = [
        {"name": name, "queries": [query]} for name, query in zip(names, searches)
    ]
    app_key = {"controller": OWNER["controller"], "app_id": 1}
    return {
        "export_config": [
            {"source_name": OWNER["controller"], "kind": "controller", **controller},
            {
                "source_name": "acme",
                "kind": "account",
                "url": "https://s",
                "searches": search_configs,
            },
            {"source_name": "event_types", "kind": "list", "text_lines": ["DEPLOY"]},
        ],
        "app_listing": [
            {
                **app_key,
                "listing_id": 1,
                "category": "apm",
                "app_name": "shop",
                "active": True,
            }
        ],
        "baseline_defs": [
            {
                **app_key,
                "baseline_id": 1,
                "baseline_name": "daily",
                "default_baseline": True,
            }
        ],
    }


def make_control_rows(last_run):
    """Build run control rows for the sources in `make_config_tables`.

    One row uses different casing, and one extra row matches no source.
    """
    sources = [
        ("C.EXAMPLE", "Shop", "metricdata"),
        ("c.example", "shop", "EventData"),
        ("s", "acme", "AnalyticsData"),
        ("c.example", "sho_", "MetricData"),
    ]
    columns = ["controller", "application", "datatype", "lastruntimestamp"]
    return [dict(zip(columns, (*source, last_run))) for source in sources]


def _make_delivery_fields():
    return {"doc_id": next(_ids), **OWNER, "fetched_at": march_date(30)}
