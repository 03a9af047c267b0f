"""Read text-based settings: word lists and the metric path catalogue."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, regexp_replace, split


def read_list_section(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a text file as a list section that can be added to `export_config` with `unionByName`."""
    lines = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    return spark.read.text(path, wholetext=True).select(
        lit(name).alias("source_name"),
        lit("list").alias("kind"),
        lines.alias("text_lines"),
    )


def parse_path_catalogue(lines: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Parse numbered lines into `path_group` and `pattern`, optionally filtering by `groups`.

    The catalogue is CSV with a header. Quoting is not supported because paths may contain quotes.
    Anything after the second field is treated as a comment.
    """
    fields = split("line", ",", 3)
    entries = (
        lines.where("line_no > 1")
        .select(
            "line_no", fields[0].alias("path_group"), get(fields, 1).alias("pattern")
        )
        .where("pattern != ''")
    )
    return entries.where(col("path_group").isin(*groups)) if groups else entries
