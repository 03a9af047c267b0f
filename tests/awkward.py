"""Generate small landing tables that satisfy the table contracts but are full of edge cases.

All data is synthetic, including the deliberately corrupted payloads. Values are drawn from
small pools, so that keys collide, timestamps fall on boundaries and names differ only in case.
"""

import json
import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from telemill.functions.times import HOUR_MS, MINUTE_MS, epoch_ms, utc_datetime
from telemill.operators.flatten import PLACEHOLDER_NAME
from telemill.queries.sample import APPLICATION_NAME, CONTROLLER, march_date
from telemill.sources.schemas import TABLE_SCHEMAS

LONG_TEXT = "🙂" * 49 + "x"
CONTROLLERS = [CONTROLLER, CONTROLLER, CONTROLLER, "birch"]
APPLICATIONS = [APPLICATION_NAME] * 6 + ["Storefront-Prod", "Süd", "SÜD", "a_%"]
APPLICATIONS += [LONG_TEXT + "1", LONG_TEXT + "2"]
WORDS = ["Custom Metrics", "A", "A", "B", "*", "a*", ""]
WORDS += ["Metrics", "Latency (ms)", "é\\x0a\n", "A|B"]
PATHS = ["A|Latency (ms)"] * 4 + [
    "A|B|Latency (ms)",
    "A||",
    "|A",
    "A",
    "",
    "A|*",
    "A|" + "🙂" * 210,
]
TEXTS = ["", " ", "null", "[NULL]", 'a,"b"\\', "l1\r\nl2\rl3\n", '\\"', "#"]
TEXTS += ["🙂" * 130, "controller"]
LABELS = [
    *(
        "basket.id",
        "basket_id",
        "eventTimestamp",
        "quantity",
        "amount",
        "order",
        "giftWrap",
    ),
    *("coupon code", "Order", "startTimestamp", "", "x" * 31, "x" * 32),
    *("`'{0}", "a,b", "a_b", "größe"),
]
CELLS = [
    *(
        "1",
        "-0",
        "007",
        "9223372036854775808",
        "2.5",
        "1e999",
        "1E-7",
        "1.",
        "+1",
        "1\n",
        "true",
    ),
    *("false", "TRUE", "2025-03-09T02:30:00.123Z", "2025-02-30T00:00:00.000Z", *TEXTS),
]
EVENT_TYPES = [
    "RELEASE_ROLLED_OUT",
    "RELEASE_ROLLED_OUT",
    "REQUEST_HUNG",
    "request_hung",
    " X",
    "",
]
SEARCHES = ["Basket Details", "Basket Details", "a.b", "a_b", "Order", "9 / ü:*"]
ACCOUNTS = ["east", "east", "West@", "unconfigured"]


def write_landing(output_dir, tables):
    """Write lists of dicts as Parquet landing tables. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, f"{output_dir}/{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed):
    generator = _EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in TABLE_SCHEMAS}


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_probability=0.1):
        return None if self.random() < null_probability else value

    def pick(self, values):
        return self.maybe(self.choice(values))

    def flag(self):
        return self.choice([True, True, False, None])

    def some(self, factory, max_size=5):
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_size))]
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def time_ms(self):
        offsets = [
            0,
            0,
            1,
            -1,
            MINUTE_MS,
            10 * MINUTE_MS,
            -30 * MINUTE_MS,
            HOUR_MS,
            -HOUR_MS,
        ]
        day = self.choice([10, 10, 10, 15, 21, 24, 30, 31])
        return epoch_ms(march_date(day)) + self.choice([*offsets, 12 * HOUR_MS])

    def moment(self):
        day = march_date(self.choice([2, 10, 11, 15, 16, 20, 21, 30]))
        return day + timedelta(
            microseconds=self.choice([0, 0, 1, -1, 300_000_000, 300_000_001])
        )

    def owner(self):
        return {
            "controller": self.choice(CONTROLLERS),
            "application": self.choice(APPLICATIONS),
        }

    def delivery(self, doc_id):
        return {"doc_id": doc_id, **self.owner(), "fetched_at": self.moment()}

    def value(self):
        numbers = [0, 1, 2, 7, -5, 100, 2**40]
        return {
            "start_time_in_millis": self.maybe(self.time_ms()),
            **{
                key: self.pick(numbers)
                for key in ("occurrences", "current", "min", "max", "sum")
            },
            "use_range": self.flag(),
            "count": self.pick([0, 1, 3, 3, -1]),
            "value": self.pick(numbers),
            "standard_deviation": self.pick([0.0, 0.5, 2.0, 1 / 3, -1.0]),
        }

    def entity(self):
        entity_type = self.pick(["TIER", "NODE", "NODE", "tier", "APP"])
        return {
            "entity_id": self.pick([1, 2, 3]),
            "entity_type": entity_type,
            "name": self.pick(TEXTS),
        }

    def field(self):
        types = ["integer", "float", "boolean", "date", "string", "Integer"]
        return {"label": self.pick(LABELS), "type": self.pick(types)}

    def pattern(self):
        segments = ["*", "*", "A", "B", "", "Latency (ms)"]
        return "|".join(self.choices(segments, k=self.randint(1, 3)))

    def metric_docs(self):
        def make_document(doc_id):
            return {
                **self.delivery(doc_id),
                "metric_id": self.choice([1, 1, 1, 2, -1, self.randint(3, 30)]),
                "metric_name": self.pick(
                    ["m", "n", PLACEHOLDER_NAME, "🙂" * 201, *TEXTS[:5]]
                ),
                "metric_path": self.pick(PATHS),
                "frequency": self.pick(["ONE_MIN", "TEN_MIN", "SIXTY_MIN", "one_min"]),
                "metric_values": self.some(self.value, 8),
            }

        return self.with_copies([make_document(doc_id) for doc_id in range(300)])

    def baseline_docs(self):
        def make_timeslice():
            start = self.maybe(self.time_ms())
            return {"start_time": start, "metric_value": self.maybe(self.value())}

        def make_document(doc_id):
            return {
                **self.delivery(doc_id),
                "metric_id": self.choice([1, 1, 2, 3, 99]),
                "baseline_id": self.randint(0, 12),
                "frequency": self.pick(["SIXTY_MIN"]),
                "granularity_minutes": self.choice([1, 10, 60, 60, 90, 1440, 0, -5]),
                "data_timeslices": self.some(make_timeslice),
            }

        return self.with_copies([make_document(doc_id) for doc_id in range(250)])

    def event_docs(self):
        def make_document(doc_id):
            return {
                **self.delivery(doc_id),
                "event_id": self.randint(0, 120),
                "event_time": self.time_ms(),
                "event_type": self.pick(EVENT_TYPES),
                "sub_type": self.pick(TEXTS),
                "severity": self.pick(["INFO", "WARN", "ERROR", "error", ""]),
                "summary": self.pick(TEXTS),
                "triggered_entity": self.maybe(self.entity(), 0.5),
                "affected_entities": self.some(self.entity, 3),
            }

        return self.with_copies([make_document(doc_id) for doc_id in range(300)])

    def txn_records(self):
        def make_segment():
            return {
                "tier": self.pick(["web", "db", "DB"]),
                "duration_ms": self.pick([1, 5, 5, -1]),
            }

        def make_record(request_id):
            event_time = self.choice(
                [utc_datetime(self.time_ms()), march_date(1) - timedelta(hours=1)]
            )
            delay_seconds = self.choice(
                [-1, 0, 300, 3600, 3900, 9 * 86400, self.randint(0, 10**6)]
            )
            return {
                "request_id": request_id,
                "account": self.choice(ACCOUNTS),
                "application": self.pick(APPLICATIONS),
                "transaction_name": self.pick(["/a", "/A", " /a", ""]),
                "event_timestamp": event_time,
                "received_at": event_time
                + timedelta(seconds=delay_seconds, microseconds=self.randint(0, 1)),
                "response_time_ms": self.pick([-1, 0, 5, 5, 3000]),
                "segments": self.some(make_segment),
            }

        return self.with_copies([make_record(request_id) for request_id in range(400)])

    def metric_tree(self):
        def make_entry(entry_id):
            return {
                "entry_id": entry_id,
                **self.owner(),
                "parent_path": "|".join(
                    self.choices(WORDS[:7], k=self.choice([0, 1, 1, 2, 2, 3]))
                ),
                "entry_name": self.pick([*WORDS, "B|", "|"]),
                "entry_type": self.pick(["folder", "folder", "leaf", "leaf", "Folder"]),
            }

        return [make_entry(entry_id) for entry_id in self.sample(range(900), 900)]

    def metric_tree_times(self):
        return [
            {"entry_id": i, "listed_at": march_date(i % 31 + 1)}
            for i in range(0, 900, 2)
        ]

    def search_pages(self):
        def make_page(page_id):
            return {
                "page_id": page_id,
                "fetch_id": self.randint(0, 20),
                "account": self.choice(ACCOUNTS),
                "search_name": self.choice(SEARCHES),
                **{
                    key: self.moment()
                    for key in ("window_start", "window_end", "fetched_at")
                },
                "scroll_mode": self.random() < 0.85,
                "sent_scroll_id": self.maybe(self.choice(["", "a", "b", "c"]), 0.2),
                "scroll_id": self.pick(["", "a", "b", "c"]),
                "more_data": self.random() < 0.85,
                "error_text": self.maybe(self.choice(["", "failed"]), 0.9),
                "result_fields": self.some(self.field, 8),
                "results": self.some(
                    lambda: self.some(lambda: self.choice(CELLS), 9), 4
                ),
            }

        return [make_page(page_id) for page_id in self.sample(range(200), 200)]

    def payload(self, kind):
        def to_camel_case(fields):
            return {
                key[0] + key.title().replace("_", "")[1:]: item
                for key, item in fields.items()
            }

        def make_cell():
            return self.choice(
                [1, -2.5, 1e300, 2**70, True, 'é\n"', "1", [1, "a"], {"a": None}]
            )

        def make_timeslice():
            value = self.maybe(to_camel_case(self.value()))
            return {"startTime": self.maybe(self.time_ms()), "metricValue": value}

        def make_document():
            factories = {
                "metric": lambda: {
                    "metricId": self.pick([1, -(2**63)]),
                    "metricName": self.pick(["METRIC DATA NOT FOUND", *TEXTS]),
                    "metricPath": self.pick(PATHS),
                    "metricValues": self.some(lambda: to_camel_case(self.value()), 3),
                },
                "baseline": lambda: {
                    "granularityMinutes": self.pick([60] * 9 + [2**31]),
                    "dataTimeslices": self.some(make_timeslice, 3),
                },
                "event": lambda: {
                    "id": self.pick([1, 2]),
                    "eventTime": self.maybe(self.time_ms()),
                    "summary": self.pick(TEXTS),
                    "triggeredEntity": self.maybe(to_camel_case(self.entity()), 0.5),
                    "affectedEntities": self.some(
                        lambda: to_camel_case(self.entity()), 2
                    ),
                },
                "search": lambda: {
                    "error": self.maybe("", 0.9),
                    "moreData": self.choice([False, False, None, True]),
                    "fields": self.some(self.field, 3),
                    "results": self.some(lambda: self.some(make_cell), 3),
                },
            }
            return {**factories.get(kind, dict)(), "unknown": make_cell()}

        def corrupt(item):
            if self.random() < 0.015:
                return make_cell()
            if isinstance(item, dict):
                return {key: corrupt(item[key]) for key in item if self.random() < 0.95}
            return (
                [corrupt(element) for element in item]
                if isinstance(item, list)
                else item
            )

        documents = corrupt([make_document() for _ in range(self.randint(0, 3))])
        text = json.dumps(
            documents, indent=self.maybe(1, 0.7), ensure_ascii=self.random() < 0.5
        )
        return self.pick(
            [text] * 20 + [text[:-1], text + text, f"{text},{text}", text + "]}", ""]
        )

    def raw_responses(self):
        def make_response(response_id):
            kind = self.choice(
                ["metric", "baseline", "event", "search"] * 3 + ["Metric"]
            )
            return {
                "response_id": response_id,
                "call_id": self.randint(0, 500),
                "attempt": self.randint(1, 2),
                "kind": kind,
                **self.owner(),
                "fetched_at": self.moment(),
                "http_status": self.pick([200, 200, 200, 200, 503]),
                "payload": self.payload(kind),
            }

        return [make_response(response_id) for response_id in range(700)]

    def app_listing(self):
        def make_member():
            base_fields = {"id": self.pick([1, 2, 3]), "name": self.pick(TEXTS)}
            return {**base_fields, "tier_id": self.pick([1, 2, 9])}

        def make_listing(listing_id):
            return {
                "listing_id": listing_id,
                "controller": self.choice(CONTROLLERS),
                "category": self.choice(["apm", "apm", "web", "iot"]),
                "app_id": self.choice([1, 1, 2, 3, -1]),
                "app_name": self.pick([*APPLICATIONS[4:], ""]),
                "active": self.random() < 0.85,
                "tiers": self.some(make_member),
                "nodes": self.some(make_member),
            }

        return [make_listing(listing_id) for listing_id in range(80)]

    def baseline_defs(self):
        return [
            {
                "baseline_id": baseline_id,
                "controller": controller,
                "app_id": self.choice([1, 1, 2, 3, -1]),
                "baseline_name": self.pick(TEXTS),
                "seasonality": self.pick(
                    ["NONE", "DAILY", "WEEKLY", "MONTHLY", "daily"]
                ),
                "number_of_days": self.choice([0, 7, 21, 30]),
                "is_fixed": False,
                "all_data": self.random() < 0.3,
                "default_baseline": self.random() < 0.6,
            }
            for controller in sorted(set(CONTROLLERS))
            for baseline_id in range(12)
        ]

    def run_control(self):
        datatypes = ["MetricData", "EventData", "metricdata", "Other"]
        sources = {(*self.owner().values(), self.choice(datatypes)) for _ in range(50)}
        sources |= {
            ("SEARCH.example", "east", "AnalyticsData"),
            ("s", "west@", "analyticsdata"),
        }
        columns = ["controller", "application", "datatype", "lastruntimestamp"]
        timestamps = [epoch_ms(march_date(day)) for day in (1, 10, 10, 10, 15, 31)]
        return [
            dict(zip(columns, (*source, self.choice(timestamps) + self.randint(0, 1))))
            for source in sorted(sources)
        ]

    def export_config(self):
        def make_table_name():
            return self.maybe(
                self.choice(["Shared", "shared", "ORDER", "9" * 65, "_ü b:*%"]), 0.5
            )

        def make_rule(name, is_regex):
            return {
                "name": name,
                "is_regex": is_regex,
                "all_metrics": self.flag(),
                "all_events": self.flag(),
                "only_default_baseline": self.flag(),
                **{
                    key: make_table_name()
                    for key in ("metric_table", "event_table", "baseline_table")
                },
                "granularity_minutes": self.pick([1, 7, 60, 0, -1]),
                "include_events": self.maybe(
                    self.choice([" ,", "request_hung ,X,nothing"]), 0.5
                ),
                "exclude_events": self.maybe("x", 0.5),
                "severities": self.maybe(self.choice([",", " error,Warn"]), 0.5),
                "metrics": self.some(self.pattern, 8),
            }

        def make_search():
            queries = self.some(
                lambda: self.choice(['SELECT "x" FROM t'] * 8 + [""]), 6
            )
            return {
                "name": self.pick(SEARCHES),
                "row_limit": self.pick([0, 5]),
                "queries": queries,
            }

        def make_controller(name):
            literal_rules = [
                make_rule(self.pick(APPLICATIONS), self.pick([False])) for _ in range(3)
            ]
            regex_rules = [
                make_rule(regex, True) for regex in ("(", "a_", "S.d|x", ".*")
            ]
            return {
                "source_name": name,
                "kind": "controller",
                "url": self.maybe(f"https://{name}/", 0.3),
                "client_id": self.pick(["k@alder", "@birch", "k@k@alder"]),
                "lag_minutes": self.pick([0, -5, 60]),
                "all_saved_searches": self.flag(),
                "app_rules": [None, *regex_rules[:2], *literal_rules, *regex_rules[2:]],
                "searches": self.some(make_search, 8),
            }

        def make_account(name, url):
            return {
                "source_name": name,
                "kind": "account",
                "url": url,
                "table_prefix": self.choice([None, "", "", "P."]),
                "linked_controller": self.pick(CONTROLLERS),
                "searches": [None, *(make_search() for _ in range(10))],
            }

        groups = ["hosts", "latency", " hosts"]
        catalogue = [f"{self.choice(groups)},{self.pattern()}" for _ in range(25)]
        lists = {
            "event_types": [None, *EVENT_TYPES],
            "reserved_words": ["ORDER", None, "shared "],
            "path_catalogue": [
                "hosts,*|*",
                None,
                "hosts",
                'hosts,"A|B|C",note',
                *catalogue,
            ],
        }
        return [
            *map(make_controller, sorted(set(CONTROLLERS))),
            {"source_name": "idle", "kind": "controller"},
            make_account("east", "https://user@search.example:9443/path"),
            make_account("West@", "http://s"),
            make_account("hostless", None),
            *(
                {"source_name": name, "kind": "list", "text_lines": lists[name]}
                for name in lists
            ),
        ]

    def target_columns(self):
        def make_index():
            return {
                "index_type": self.pick(["NORMAL", "normal"]),
                "status": self.pick(["VALID"]),
            }

        types = ["varchar(20)", " Character Varying (500)", "VARCHAR", "varchar( 5)"]
        types += ["numeric(20,0)", "bigint", "timestamp without time zone"]
        types += ["varchar(99999999999)", ""]
        columns = ["id", "ID", "summary", "Type", "eventtimestamp", "extra"]
        return [
            {
                "table_name": table,
                "ordinal": ordinal,
                "column_name": column,
                "declared_type": self.choice(types),
                "is_nullable": self.choice(["YES", "NO", "no"]),
                "column_indexes": self.some(make_index),
            }
            for table in ("default_events", "DEFAULT_EVENTS", "Shared")
            for ordinal, column in enumerate(columns)
            if self.random() < 0.8
        ]
