"""Read a database's column catalogue and compare it with the expected layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    lit,
    lower,
    regexp_extract,
    struct,
    substring_index,
    trim,
    when,
)

from telemill.functions import ColumnOrName, is_true, list_length, lookup
from telemill.layouts import Field, Layout
from telemill.operators.relational import keep_first

# Maps the type aliases that catalogues use to their canonical names.
TYPE_SYNONYMS = {
    "character varying": "varchar",
    "timestamp without time zone": "timestamp",
    "numeric": "decimal",
}


def declared_base_type(declared: ColumnOrName) -> Column:
    """Extract the canonical base type, e.g. `varchar` from `CHARACTER VARYING (50)`."""
    type_name = lower(trim(substring_index(declared, "(", 1)))
    return coalesce(lookup(TYPE_SYNONYMS, type_name), type_name)


def declared_size(declared: ColumnOrName) -> Column:
    """`numeric(20,0)` gives 20; null without a number that fits 32 bits."""
    return regexp_extract(declared, r"\A[^(]*\(([0-9]+)", 1).try_cast("int")


def to_catalogue_type(field: Field) -> str:
    """Return the canonical name of a field's type."""
    return "varchar" if field.type == "string" else field.type


def audit_columns(target_columns: DataFrame) -> DataFrame:
    """Normalize each column's metadata and count its total and usable indexes."""

    def is_usable(index: Column) -> Column:
        return (index["index_type"] == "NORMAL") & (index["status"] == "VALID")

    return target_columns.select(
        "table_name",
        "column_name",
        "ordinal",
        declared_base_type("declared_type").alias("column_type"),
        declared_size("declared_type").alias("size"),
        (~col("is_nullable").eqNullSafe("NO")).alias("nullable"),
        list_length(array_compact("column_indexes")).alias("index_count"),
        list_length(F.filter("column_indexes", is_usable)).alias("usable_indexes"),
    )


def plan_schema_changes(
    tables: DataFrame, layout: Layout, target_columns: DataFrame
) -> DataFrame:
    """Plan the column changes that make each `table_name` compatible with `layout`.

    `action` is `create`, `add`, `wrong_type`, `widen` or `keep`. Columns are never narrowed or
    retyped, and those not in the layout are omitted. Names match case-insensitively.
    """
    column_key = ["table_name", "column_name"]
    audited = audit_columns(target_columns).withColumn("spelling", struct(*column_key))
    lowercased = audited.withColumns({name: lower(name) for name in column_key})
    existing_columns = keep_first(lowercased, column_key, ["spelling"]).selectExpr(
        *column_key, "column_type AS have_type", "size AS have_size", "nullable"
    )
    existing_tables = lowercased.select(
        "table_name", lit(True).alias("table_exists")
    ).distinct()
    expected_columns = [
        struct(
            lit(field.name).alias("column_name"),
            lit(to_catalogue_type(field)).alias("want_type"),
            lit(field.size).cast("int").alias("want_size"),
            lit(field.required).alias("required"),
        )
        for field in layout.fields
    ]
    action = (
        when(col("table_exists").isNull(), "create")
        .when(col("have_type").isNull(), "add")
        .when(col("have_type") != col("want_type"), "wrong_type")
        .when(col("have_size") < col("want_size"), "widen")
        .otherwise("keep")
    )
    return (
        tables.select(lower("table_name").alias("table_name"))
        .distinct()
        .select("table_name", inline(array(*expected_columns)))
        .join(existing_tables, "table_name", "left")
        .join(existing_columns, column_key, "left")
        .withColumn("action", action)
        .select(
            *column_key,
            "have_type",
            "have_size",
            "action",
            expr(
                "if(action IN ('create', 'add', 'widen'), want_size, have_size) AS final_size"
            ),
            is_true(col("nullable") == col("required")).alias("wrong_nullable"),
        )
    )
