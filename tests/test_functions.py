"""Test column functions on edge-case inputs.

The client IDs and addresses are synthetic test data.
"""

import pytest
from pyspark.sql.functions import lit, unix_millis

from telemill.functions import naming, paths, text, times
from telemill.functions.cells import typed_cell_sql
from telemill.functions.sql import literal
from telemill.operators.catalogue import declared_base_type, declared_size
from tests.builders import march_epoch_ms


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on literal arguments."""
    return (
        lambda function, *args: spark.range(1)
        .select(function(*map(lit, args)))
        .first()[0]
    )


@pytest.mark.parametrize(
    ("function", "args", "expected"),
    [
        (text.form_encode, ["A B|ü*~"], "A+B%7C%C3%BC*%7E"),
        (text.escape_quotes, ['a = "b"'], 'a = \\"b\\"'),
        (text.parse_comma_list, [" a,, b ,"], ["A", "B"]),
        (text.url_host, ["https://me@my_host.example:9443/a@b"], "my_host.example"),
        (text.url_host, ["host.example/path"], None),
        (text.is_client_id_for, ["key@alder", "alder.apm.example"], True),
        (text.is_client_id_for, ["key@alder", "alder"], True),
        (text.is_client_id_for, ["key@alder.apm.example", "alder.apm.example"], False),
        (text.is_client_id_for, ["key", "alder"], False),
        (text.format_nulls, ["[NULL]"], "null"),
        (
            times.parse_command_date,
            ["2025-03-20_19:00:00_GMT-05:00"],
            march_epoch_ms(21),
        ),
        (times.parse_command_date, ["2025-02-30_00:00:00_UTC"], None),
        (
            times.format_command_date,
            [march_epoch_ms(9, 5.5) + 9_999],
            "2025-03-09_05:30:09_UTC",
        ),
        (times.format_iso_instant, [-1], "1969-12-31T23:59:59.999Z"),
        (times.is_iso_instant, ["2025-03-01T08:30:00.000Z\n"], False),
        (times.period_start, [-1, 10], -10),
        (times.periods_needed, [21, 10], 3),
        (times.ms_to_timestamp, [2**62], None),
        (naming.sanitize_identifier, ["95th / Größe.x", ["order"]], "a95thgröße_x"),
        (naming.sanitize_identifier, ["Or der", ["order"]], "order_c"),
        (naming.deduplicate_names, [["a", "a", "a_2"], ["a_3"]], ["a", "a_2", "a_2_2"]),
        (
            naming.deduplicate_names,
            [["x" * 30] * 2, ["y"]],
            ["x" * 30, "x" * 28 + "_2"],
        ),
        (naming.table_name_error, ["", ["order"]], "bad_start"),
        (naming.csv_folder_name, ["a._ /b"], "a_b"),
        (paths.matches, ["A||C", "A|*|C"], True),
        (paths.matches, ["A|B|C", "A|*"], False),
        (paths.matches, ["A|Bx", "A|B*"], False),
        (paths.mask_segment_at, ["🙂|B||", 2], "🙂|B|*|"),
        (declared_base_type, [" Character Varying (50)"], "varchar"),
        (declared_size, ["numeric(20,0)"], 20),
        (declared_size, ["varchar(99999999999)"], None),
    ],
)
def test_column_function_returns_expected_value(apply, function, args, expected):
    assert apply(function, *args) == expected


def test_iso_instant_round_trip(apply):
    def round_trip(ms):
        return unix_millis(times.parse_iso_instant(times.format_iso_instant(ms)))

    assert (
        apply(round_trip, march_epoch_ms(9, 5.75) + 123)
        == march_epoch_ms(9, 5.75) + 123
    )


def test_file_names_do_not_collide_for_similar_inputs(apply):
    similar_inputs = [("a.b", "c"), ("a_b", "c"), ("a", "b-c")]
    names = {apply(naming.file_name, *parts) for parts in similar_inputs}
    assert len(names) == 3


@pytest.mark.parametrize(
    "value", ["plain", "it's", "back\\slash", "${env:HOME}", "line\nbreak 🙂"]
)
def test_sql_literal_round_trip(spark, value):
    assert spark.sql(f"SELECT {literal(value)}").first()[0] == value


@pytest.mark.parametrize(
    ("cell", "type_name", "expected"),
    [
        ("-9223372036854775808", "bigint", -(2**63)),
        ("9223372036854775808", "bigint", None),
        (" 7", "bigint", None),
        ("1e-07", "double", 1e-7),
        ("1e999", "double", None),
        ("2.5d", "double", None),
        ("TRUE", "boolean", None),
        ("2025-02-30T10:00:00.000Z", "timestamp", None),
    ],
)
def test_cells_are_cast_strictly(spark, cell, type_name, expected):
    assert (
        spark.sql(f"SELECT {typed_cell_sql(literal(cell), type_name)}").first()[0]
        == expected
    )
