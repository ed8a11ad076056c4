from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, TimestampType

from tests.support import create_df
from tidelake.functions import paths
from tidelake.functions.cursors import (
    cursor_literal,
    format_cursor,
    previous_cursor_value,
    parse_cursor,
)
from tidelake.functions.numbers import MAX_LONG, saturating_add, ceil_div, floor_div
from tidelake.functions.rows import row_hash, stable_id
from tidelake.functions.times import epoch_micros
from tidelake.model import LONG, TEXT, TIME
from tidelake.sources.storage import escape_path

INVALID_TIMESTAMPS = [
    *[
        "",
        "2024",
        "2024-1-1",
        "2023-02-29",
        "0000-01-01",
        " 2024-01-01",
        "2024-01-01\n",
    ],
    *["2024-01-01T00:00:00", "2024-01-01 24:00:00", "2024-01-01 00:00:00.1234567"],
]


@pytest.fixture
def x(spark):
    """Return the input column used by `evaluate_expression`."""
    return F.col("x")


def evaluate_expression(spark, data_type, values, expression):
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", zip(values))
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize(
    ("cursor_type", "text", "saved", "below"),
    [
        (
            TIME,
            "2024-03-10 02:30:00.5",
            "2024-03-10 02:30:00.500000",
            "2024-03-10 02:30:00.499999",
        ),
        (
            TIME,
            "0999-01-01",
            "0999-01-01 00:00:00.000000",
            "0998-12-31 23:59:59.999999",
        ),
        (
            TimestampType(),
            "2024-03-10",
            "2024-03-10 00:00:00.000000",
            "2024-03-09 23:59:59.999999",
        ),
        (
            DateType(),
            "2024-03-01",
            "2024-03-01 00:00:00.000000",
            "2024-02-29 00:00:00.000000",
        ),
        (IntegerType(), "007", "7", "6"),
    ],
)
def test_cursors_are_formatted_with_full_precision(
    spark, x, cursor_type, text, saved, below
):
    values = [parse_cursor(x, cursor_type), cursor_literal(text, cursor_type)]
    values.append(previous_cursor_value(values[0], cursor_type))
    formatted = F.array(*[format_cursor(value, cursor_type) for value in values])
    assert evaluate_expression(spark, "string", [text], formatted) == [
        [saved, saved, below]
    ]


@pytest.mark.parametrize(
    ("cursor_type", "texts"),
    [(TIME, INVALID_TIMESTAMPS), (LONG, ["", "-1", "+1", "1.0", "1 ", "٣", "1" * 19])],
)
def test_invalid_cursor_parses_to_null_but_raises_as_literal(
    spark, x, cursor_type, texts
):
    assert set(
        evaluate_expression(spark, "string", texts, parse_cursor(x, cursor_type))
    ) == {None}
    for text in texts:
        with pytest.raises(ValueError, match="unreadable"):
            cursor_literal(text, cursor_type)


def test_string_cursor_type_is_rejected(spark):
    with pytest.raises(TypeError):
        cursor_literal("a", TEXT)


def test_division_is_exact_beyond_double_precision(spark, x):
    values = [0, 1, 100, 101, -1, -100, MAX_LONG, -MAX_LONG - 1]
    assert evaluate_expression(spark, "long", values, floor_div(x, 100)) == [
        n // 100 for n in values
    ]
    assert evaluate_expression(spark, "long", values, ceil_div(x, 100)) == [
        -(-n // 100) for n in values
    ]
    assert evaluate_expression(spark, "long", [1, MAX_LONG], saturating_add(x, x)) == [
        2,
        MAX_LONG,
    ]


def test_epoch_micros_ignores_session_time_zone(spark, x):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 7),
        datetime(2024, 3, 10, 2, 30),
    ]
    expected = [(ts - datetime(1970, 1, 1)) // datetime.resolution for ts in timestamps]
    assert (
        evaluate_expression(spark, "timestamp_ntz", timestamps, epoch_micros(x))
        == expected
    )


def test_hashes_distinguish_null_positions_and_column_boundaries(spark):
    df = create_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    hashes = df.select(
        row_hash(["a", "b"], 1), stable_id(F.col("a"), F.col("b"))
    ).collect()
    assert [len(set(column)) for column in zip(*hashes)] == [4, 4]


def test_landing_paths_are_parsed_strictly(spark, x):
    valid = "Structured/db/page/2024/02/29/batch/job/page"
    invalid = [
        f"{valid}/",
        valid.lower(),
        valid.replace("24", "23"),
        valid.replace("db", ""),
        valid[:-1],
    ]
    parsed = evaluate_expression(
        spark, "string", [valid, *invalid], paths.parse_landing_path(x)
    )
    assert parsed == [("db", "page", date(2024, 2, 29), "batch", "job"), *[None] * 5]


def test_paths_are_made_relative_on_any_file_system(spark, x):
    uris = [
        f"{prefix}/a/b/c%20d/e+f" for prefix in ("file:", "file://", "hdfs://node:8020")
    ]
    assert set(
        evaluate_expression(spark, "string", uris, paths.relative_path(x, 2))
    ) == {"c d/e+f"}


def test_escape_path_prevents_traversal_hidden_files_and_globbing():
    assert escape_path("Structured/my_db/load_no=1") == "Structured/my_db/load_no=1"
    assert escape_path("../_x//*") == "%2E./%5Fx/%/%2A"
