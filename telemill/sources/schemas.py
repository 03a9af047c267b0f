"""Explicit schemas for the landing tables, so that Spark can skip schema inference."""

_DELIVERY_COLUMNS_DDL = (
    "doc_id bigint, controller string, application string, fetched_at timestamp"
)

METRIC_VALUE_SCHEMA = """struct<
    start_time_in_millis: bigint, occurrences: bigint, current: bigint, min: bigint, max: bigint,
    use_range: boolean, count: bigint, sum: bigint, value: bigint, standard_deviation: double>"""
TIMESLICE_SCHEMA = f"struct<start_time: bigint, metric_value: {METRIC_VALUE_SCHEMA}>"
ENTITY_SCHEMA = "struct<entity_id: bigint, entity_type: string, name: string>"
RESULT_FIELD_SCHEMA = (
    "struct<label: string, field: string, type: string, aggregation: string>"
)
SEARCH_DEFINITION_SCHEMA = (
    "struct<name: string, row_limit: bigint, queries: array<string>>"
)
TIER = "struct<id: bigint, name: string, type: string, agent_type: string, number_of_nodes: int>"
NODE = """struct<
    id: bigint, name: string, type: string, tier_id: bigint, tier_name: string,
    machine_id: bigint, machine_name: string, machine_os_type: string,
    machine_agent_version: string, app_agent_version: string, agent_type: string,
    machine_agent_present: boolean, app_agent_present: boolean>"""
APP_RULE_SCHEMA = """struct<
    name: string, is_regex: boolean, all_metrics: boolean, all_events: boolean,
    metric_table: string, event_table: string, baseline_table: string,
    granularity_minutes: int, only_default_baseline: boolean,
    include_events: string, exclude_events: string, severities: string, metrics: array<string>>"""

TABLE_SCHEMAS = {
    "metric_docs": f"""
        {_DELIVERY_COLUMNS_DDL}, metric_id bigint, metric_name string, metric_path string, frequency string,
        metric_values array<{METRIC_VALUE_SCHEMA}>""",
    "baseline_docs": f"""
        {_DELIVERY_COLUMNS_DDL}, metric_id bigint, baseline_id bigint, metric_name string, frequency string,
        granularity_minutes int, data_timeslices array<{TIMESLICE_SCHEMA}>""",
    "event_docs": f"""
        {_DELIVERY_COLUMNS_DDL}, event_id bigint, event_time bigint, event_type string, sub_type string,
        severity string, summary string, triggered_entity {ENTITY_SCHEMA},
        affected_entities array<{ENTITY_SCHEMA}>""",
    "search_pages": f"""
        page_id bigint, fetch_id bigint, account string, search_name string,
        window_start timestamp, window_end timestamp, fetched_at timestamp,
        scroll_mode boolean, sent_scroll_id string, scroll_id string, more_data boolean,
        error_text string, total bigint, result_fields array<{RESULT_FIELD_SCHEMA}>,
        results array<array<string>>""",
    "txn_records": """
        request_id bigint, account string, application string, transaction_name string,
        event_timestamp timestamp, received_at timestamp, response_time_ms bigint,
        user_experience string,
        segments array<struct<tier: string, duration_ms: bigint, error_code: string>>""",
    "metric_tree": """
        entry_id bigint, controller string, application string, parent_path string,
        entry_name string, entry_type string""",
    "metric_tree_times": "entry_id bigint, listed_at timestamp",
    "raw_responses": """
        response_id bigint, call_id bigint, attempt int, kind string, controller string,
        application string, fetched_at timestamp, http_status int, payload string""",
    "app_listing": f"""
        listing_id bigint, controller string, category string, app_id bigint, app_name string,
        active boolean, tiers array<{TIER}>, nodes array<{NODE}>""",
    "baseline_defs": """
        baseline_id bigint, controller string, app_id bigint, baseline_name string,
        seasonality string, number_of_days int, is_fixed boolean, all_data boolean,
        default_baseline boolean""",
    "run_control": """
        controller string, application string, datatype string, lastruntimestamp bigint""",
    "export_config": f"""
        source_name string, kind string, url string, client_id string, lag_minutes int,
        all_saved_searches boolean, app_rules array<{APP_RULE_SCHEMA}>, table_prefix string,
        linked_controller string, searches array<{SEARCH_DEFINITION_SCHEMA}>, text_lines array<string>""",
    "target_columns": """
        table_name string, ordinal int, column_name string, declared_type string,
        is_nullable string,
        column_indexes array<struct<name: string, index_type: string, status: string>>""",
}
