"""Strict parsing of the services' raw JSON responses.

A payload is valid if it is exactly one JSON array of objects in which every known key, at any
depth, is null or has its declared type. Otherwise the whole payload is rejected, because partially
parsed documents would be indistinguishable from complete ones downstream. Unknown keys are ignored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    schema_of_variant,
    size,
    substring_index,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from telemill.functions import is_true
from telemill.layouts import BASELINE, EVENT, METRIC, SEARCH
from telemill.sources.schemas import (
    ENTITY_SCHEMA,
    METRIC_VALUE_SCHEMA,
    RESULT_FIELD_SCHEMA,
    TIMESLICE_SCHEMA,
)

HTTP_OK = 200


@dataclass(frozen=True)
class PayloadShape:
    """The JSON schema and landing schema of a document kind, with fields in the same order."""

    json: str
    landed: str


_JSON_VALUE = """struct<
    startTimeInMillis: bigint, occurrences: bigint, current: bigint, min: bigint, max: bigint,
    useRange: boolean, count: bigint, sum: bigint, value: bigint, standardDeviation: double>"""
_JSON_ENTITY = "struct<entityId: bigint, entityType: string, name: string>"

SHAPES = {
    METRIC: PayloadShape(
        f"""metricId bigint, metricName string, metricPath string, frequency string,
            metricValues array<{_JSON_VALUE}>""",
        f"""metric_id bigint, metric_name string, metric_path string, frequency string,
            metric_values array<{METRIC_VALUE_SCHEMA}>""",
    ),
    BASELINE: PayloadShape(
        f"""metricId bigint, metricName string, frequency string, granularityMinutes int,
            dataTimeslices array<struct<startTime: bigint, metricValue: {_JSON_VALUE}>>""",
        f"""metric_id bigint, metric_name string, frequency string, granularity_minutes int,
            data_timeslices array<{TIMESLICE_SCHEMA}>""",
    ),
    EVENT: PayloadShape(
        f"""id bigint, eventTime bigint, type string, subType string, severity string,
            summary string, triggeredEntity {_JSON_ENTITY},
            affectedEntities array<{_JSON_ENTITY}>""",
        f"""event_id bigint, event_time bigint, event_type string, sub_type string,
            severity string, summary string, triggered_entity {ENTITY_SCHEMA},
            affected_entities array<{ENTITY_SCHEMA}>""",
    ),
    SEARCH: PayloadShape(
        f"""error string, moreData boolean, total bigint, fields array<{RESULT_FIELD_SCHEMA}>,
            results array<array<variant>>""",
        f"""error_text string, more_data boolean, total bigint,
            result_fields array<{RESULT_FIELD_SCHEMA}>, results array<array<variant>>""",
    ),
}

# Randomized so that a payload can't close the envelope and inject a forged one.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def with_documents(
    responses: DataFrame, kind: str, column: str = "documents"
) -> DataFrame:
    """Parse each `payload` of the given kind into an array of documents, or null if invalid.

    The payload is parsed once, in the JVM. It is first wrapped in an envelope object, because Spark
    only reports type mismatches inside an object. A sentinel array is appended, which parses as the
    second of exactly two elements only if the payload is a single, complete JSON value.
    """
    schemas = SHAPES[kind]
    json_schema = ArrayType(StructType.fromDDL(schemas.json))
    # Spark coerces any value to a string, so read string fields as variants and validate them here.
    variant_ddl = json_schema.simpleString().replace(":string", ":variant")
    string_field = next(
        field.name
        for field in json_schema.elementType
        if field.dataType == StringType()
    )
    prefix = f'{{"{_SENTINEL_KEY}":['
    suffix = f',[{{"{string_field}":"{_SENTINEL_KEY}"}}]]}}'
    envelope = from_json(
        when(col("kind") == kind, concat(lit(prefix), "payload", lit(suffix))),
        f"{_SENTINEL_KEY} array<{variant_ddl}>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    arrays = col(f"_envelope.{_SENTINEL_KEY}")
    body = get(arrays, 0)
    sentinel = get(get(arrays, 1), 0)[string_field]
    is_valid = is_true(
        col("_envelope.corrupt").isNull()
        & (size(arrays) == 2)
        & (sentinel.cast("string") == _SENTINEL_KEY)
        & forall(
            body,
            lambda doc: doc.isNotNull()
            & _has_valid_string_fields(doc, json_schema.elementType),
        )
    )
    # The explode stops the optimizer from inlining from_json and re-parsing on every reference.
    return (
        responses.withColumn("_envelope", F.explode(array(envelope)))
        .withColumn(
            column, when(is_valid, body.cast(f"array<struct<{schemas.landed}>>"))
        )
        .drop("_envelope")
    )


def explode_documents(parsed: DataFrame, outer: bool = False) -> DataFrame:
    """Explode valid payloads to one row per document in the landing schema; `doc_no` is 1-based.

    With `outer`, an empty or invalid payload also produces a row, with a null `doc_no`.
    """
    explode = posexplode_outer if outer else posexplode
    return (
        parsed.select("*", explode("documents").alias("doc_no", "document"))
        .select("*", "document.*")
        .drop("payload", "documents", "document")
        .withColumn("doc_no", col("doc_no") + 1)
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    schema = coalesce(schema_of_variant(value), lit("VOID"))
    type_name = lower(substring_index(schema, "<", 1))
    return (
        when(type_name == "void", "null")
        .when(type_name.isin("boolean", "string", "array", "object"), type_name)
        .otherwise("number")
    )


def _has_valid_string_fields(value: Column, data_type: DataType) -> Column:
    """Recursively check that every string field of `data_type` is a string or null in `value`."""
    if isinstance(data_type, StringType):
        return coalesce(schema_of_variant(value).isin("STRING", "VOID"), lit(True))
    if isinstance(data_type, ArrayType):
        all_valid = forall(
            value, lambda item: _has_valid_string_fields(item, data_type.elementType)
        )
        return coalesce(all_valid, lit(True))
    string_fields = [
        field for field in data_type.fields if "string" in field.dataType.simpleString()
    ]
    return reduce(
        and_,
        (
            _has_valid_string_fields(value[field.name], field.dataType)
            for field in string_fields
        ),
    )
