"""Run user-supplied queries, delegating parsing and name resolution to Spark SQL."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType, StructField, StructType

from telemill.errors import SettingsError
from telemill.functions.sql import quote_identifier

_LITERAL = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""")
_INNERMOST_PARENS = re.compile(r"\([^()]*\)")
_FUNCTION_CALL = re.compile(r"\b(\w+)\s*(?=\()")
_AFTER_GROUP_BY = r"\b(HAVING|ORDER\s+BY|LIMIT)\b|\Z"
_WHERE = re.compile(rf"(?is)\bWHERE\b(.*?)(?=\bGROUP\s+BY\b|{_AFTER_GROUP_BY})")
_SELECT_STAR = re.compile(r"(?i)(\bSELECT|\bDISTINCT|,)\s*\*")
_MISSING_GROUP_BY_ERROR = "MISSING_GROUP_BY"

# Flags one row per record and group after a record is exploded into one row per array element.
_DEDUP_FLAG = "_once"
_DEDUP_FILTER = f" FILTER (WHERE {_DEDUP_FLAG})"


def query_tables(
    spark: SparkSession, text: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a query that can reference `tables` by name.

    The tables are exposed as CTEs, so their names are scoped to the query. The query is wrapped in
    a subquery, so Spark rejects any statement with side effects.
    """

    def escape_braces(sql: str) -> str:
        return sql.replace("{", "{{").replace("}", "}}") if tables else sql

    bindings = {f"table_{i}": df for i, df in enumerate(tables.values())}
    ctes = [
        f"{escape_braces(quote_identifier(name))} AS (TABLE {{{placeholder}}})"
        for name, placeholder in zip(tables, bindings)
    ]
    with_clause = f"WITH {', '.join(ctes)} " if ctes else ""
    return spark.sql(
        f"{with_clause}SELECT * FROM (\n{escape_braces(normalize_statement(text))}\n)",
        **bindings,
    )


def run_search(
    spark: SparkSession, text: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a search against any of the named `tables`, returning all rows with labels as column names.

    Searches are SQL with two extensions. Non-aggregated columns selected alongside an aggregate
    are grouped implicitly. A dotted name such as `segments.tier` references a field in an array of
    structs:

    - In the WHERE clause, it filters the array elements; a record passes if any element matches.
    - In an aggregate, it covers every matching element, including duplicate values.
    - Anywhere else, it produces one result row or group per distinct value.

    Aggregates over top-level columns count each record once per group.
    """
    text = normalize_statement(text)
    tables = {
        name: df for name, df in tables.items() if contains_identifier(text, name)
    }
    arrays = [
        (name, array_field)
        for name, df in tables.items()
        for array_field in _find_referenced_arrays(df, text)
    ]
    if len(arrays) > 1:
        raise SettingsError("a search can reach into only one list")
    for name, array_field in arrays:
        tables[name], text = _unnest_array(tables[name], array_field, text)
    result_df = _query_with_group_by_fallback(spark, text, tables)
    labels = (name.replace(_DEDUP_FILTER, "") for name in result_df.columns)
    return result_df.toDF(*(label.replace("count(1)", "count(*)") for label in labels))


def normalize_statement(text: str) -> str:
    return text.strip().removesuffix(";").rstrip()


def strip_shell_escapes(text: str) -> str:
    """Remove the backslashes used to prevent shell expansion of characters such as `*`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def contains_identifier(text: str, name: str) -> bool:
    return re.search(rf"\b{re.escape(name)}\b", text, re.IGNORECASE) is not None


def has_order_by(text: str) -> bool:
    return (
        re.search(r"\bORDER\s+BY\b", mask_nested_sql(text), re.IGNORECASE) is not None
    )


def mask_nested_sql(text: str) -> str:
    """Mask quoted and parenthesized text, preserving character offsets."""
    masked = _mask_literals(text)
    while (next_masked := _INNERMOST_PARENS.sub(_mask_match, masked)) != masked:
        masked = next_masked
    return masked


def _query_with_group_by_fallback(
    spark: SparkSession, text: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run the query, retrying with `GROUP BY ALL` if Spark reports a missing GROUP BY.

    That error is expected, so it is filtered out of the log.
    """

    def is_unexpected(record: logging.LogRecord) -> bool:
        return _MISSING_GROUP_BY_ERROR not in record.getMessage()

    spark_logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    spark_logger.addFilter(is_unexpected)
    try:
        return query_tables(spark, text, tables)
    except AnalysisException as error:
        if error.getCondition() != _MISSING_GROUP_BY_ERROR:
            raise
    finally:
        spark_logger.removeFilter(is_unexpected)
    insert_pos = re.search(
        _AFTER_GROUP_BY, mask_nested_sql(text), re.IGNORECASE
    ).start()
    return query_tables(
        spark, f"{text[:insert_pos]}\nGROUP BY ALL {text[insert_pos:]}", tables
    )


def _mask_literals(text: str) -> str:
    return _LITERAL.sub(_mask_match, text)


def _mask_match(match: re.Match) -> str:
    return "#" * len(match[0])


def _find_field_references(array_field: StructField, text: str) -> list[re.Match]:
    fields_pattern = "|".join(map(re.escape, array_field.dataType.elementType.names))
    pattern = rf"(?i)\b{re.escape(array_field.name)}\.({fields_pattern})\b"
    return list(re.finditer(pattern, _mask_literals(text)))


def _find_referenced_arrays(df: DataFrame, text: str) -> list[StructField]:
    array_fields = [
        field for field in df.schema if isinstance(field.dataType, ArrayType)
    ]
    struct_arrays = [
        field
        for field in array_fields
        if isinstance(field.dataType.elementType, StructType)
    ]
    return [field for field in struct_arrays if _find_field_references(field, text)]


def _find_aggregate_calls(spark: SparkSession, text: str) -> Iterator[range]:
    """Yield the character range of each call to an aggregate function in the Spark catalog."""
    for call in _FUNCTION_CALL.finditer(_mask_literals(text)):
        name = quote_identifier(call[1])
        is_registered = spark.catalog.functionExists(name)
        if is_registered and ".aggregate." in spark.catalog.getFunction(name).className:
            arguments = re.match("#*", mask_nested_sql(text[call.end() :]))
            yield range(call.start(), call.end() + arguments.end())


def _unnest_array(
    df: DataFrame, array_field: StructField, text: str
) -> tuple[DataFrame, str]:
    """Explode the matching array elements, adding a column per dotted field reference.

    Return the exploded DataFrame and the query rewritten to run against it.
    """
    refs = _find_field_references(array_field, text)
    where_match = _WHERE.search(mask_nested_sql(text))
    where_span = range(*where_match.span(1)) if where_match else range(0)
    agg_calls = list(_find_aggregate_calls(df.sparkSession, text))
    array_agg_calls = [
        call for call in agg_calls if any(ref.start() in call for ref in refs)
    ]
    group_refs = [
        ref
        for ref in refs
        if all(ref.start() not in span for span in (where_span, *array_agg_calls))
    ]
    group_keys = {ref[1].lower() for ref in group_refs}

    elements_expr = f"if(array_size({quote_identifier(array_field.name)}) > 0, {quote_identifier(array_field.name)}, array(NULL))"
    if where_replacements := {
        ref.span(): f"_item.{ref[1]}" for ref in refs if ref.start() in where_span
    }:
        predicate = _apply_replacements(text[: where_span.stop], where_replacements)[
            where_span.start :
        ]
        elements_expr = f"filter({elements_expr}, _item -> ({predicate}\n))"
    key_expr = ", ".join(
        ["0", *(f"_item.{quote_identifier(field)}" for field in sorted(group_keys))]
    )
    is_first_occurrence = f"array_position(transform(_items, _item -> struct({key_expr})), struct({key_expr})) = _at + 1"
    added_columns = {ref[0].lower(): col("_item")[ref[1]] for ref in refs} | {
        _DEDUP_FLAG: expr(is_first_occurrence)
    }
    exploded_df = (
        df.selectExpr("*", f"{elements_expr} AS _items")
        .selectExpr("*", "posexplode(_items) AS (_at, _item)")
        .withColumns(added_columns)
        .drop("_items", "_at", "_item")
    )

    replacements = {ref.span(): quote_identifier(ref[0]) for ref in refs}
    for star in _SELECT_STAR.finditer(mask_nested_sql(text)):
        replacements[star.end(), star.end()] = (
            f" EXCEPT ({', '.join(map(quote_identifier, added_columns))})"
        )
    if not array_agg_calls:
        return exploded_df.where(_DEDUP_FLAG), _apply_replacements(text, replacements)
    replacements |= {
        (call.stop, call.stop): _DEDUP_FILTER
        for call in agg_calls
        if call not in array_agg_calls
    }
    return exploded_df, _apply_replacements(text, replacements)


def _apply_replacements(text: str, replacements: Mapping[tuple[int, int], str]) -> str:
    for (start, end), replacement in sorted(replacements.items(), reverse=True):
        text = text[:start] + replacement + text[end:]
    return text
