"""Tests for CSV round trips and parsing database CSV exports. The malformed records are synthetic."""

from __future__ import annotations

import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.awkward_farm import TEXTS
from tests.support import ITEM, collect_column, create_df, jan, collect_rows
from tidelake.functions.records import records_in
from tidelake.model import RECORD_SCHEMA
from tidelake.sources.csv_files import Dialect, read_csv, scan_csv, write_csv
from tidelake.sources.records import (
    validate_records,
    find_invalid_records,
    read_export_files,
    read_typed_rows,
)
from tidelake.workspace import new_folder_path

DIALECTS = [Dialect(), Dialect(separator="\t", raw_line_breaks=True)]
SPECIAL_CHAR_TEXTS = st.none() | st.text('\\"Nnrsb0,# \t\r\n\0\ufeffé', max_size=6)


@pytest.mark.parametrize("dialect", DIALECTS)
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(SPECIAL_CHAR_TEXTS, min_size=60, max_size=60))
def test_arbitrary_text_round_trips(spark, dialect, texts):
    df = create_df(spark, "a string, b string", zip(texts + TEXTS, TEXTS + texts))
    output_dir = new_folder_path(spark, "texts")
    write_csv(df, output_dir, dialect)
    assert collect_rows(read_csv(spark, output_dir)) == collect_rows(df)


@pytest.mark.parametrize("dialect", DIALECTS)
def test_record_with_single_blank_field_round_trips(spark, tmp_path, dialect):
    df = create_df(spark, "`odd. name` string", zip([None, *TEXTS]))
    write_csv(df, f"{tmp_path}/csv", dialect)
    assert collect_rows(read_csv(spark, f"{tmp_path}/csv")) == collect_rows(df)


def test_maps_and_timezone_aware_timestamps_round_trip(spark, tmp_path):
    df = spark.sql(
        "SELECT map('a', array(1, NULL), 'b', NULL) m, timestamp'2024-11-03 06:30:00.000001Z' t"
    )
    write_csv(df, f"{tmp_path}/csv")
    assert read_csv(spark, f"{tmp_path}/csv").collect() == df.collect()


def test_writes_plain_headerless_csv(spark, tmp_path):
    df = create_df(
        spark, ITEM.schema, [(1, "shop", jan(2), "a,b"), (2, "", None, None)]
    )
    write_csv(df.coalesce(1), f"{tmp_path}/csv")
    (csv_file,) = tmp_path.glob("csv/*.csv")
    assert (
        csv_file.read_bytes()
        == b'1,shop,2024-01-02 00:00:00.000000,"a,b"\n2,"",\\N,\\N\n'
    )


def test_read_csv_fails_on_malformed_record(spark, tmp_path):
    write_csv(spark.range(3), f"{tmp_path}/csv")
    (tmp_path / "csv" / "extra.csv").write_text("three\n")
    with pytest.raises(Py4JJavaError):
        read_csv(spark, f"{tmp_path}/csv").collect()


def test_scan_csv_reads_paths_matching_prefix_as_strings(spark, tmp_path):
    for name in ("item_a", "item_b", "old_item"):
        write_csv(
            create_df(spark, "n int, name string", [(-1, name)]), f"{tmp_path}/{name}"
        )
    scanned_df = scan_csv(spark, f"{tmp_path}/item")
    assert collect_rows(scanned_df, "_c0", "_c1") == [
        ("-1", "item_a"),
        ("-1", "item_b"),
    ]


def test_scan_csv_preserves_text_from_external_writers(spark, tmp_path):
    (tmp_path / "plain.csv").write_text('C:\\new\\src\\bin,"say ""hi""\n\\\\"\n')
    (tmp_path / "dump.csv").write_text('C:\\new\\src\\bin,"say \\"hi\\"\n\\\\\\\\"\n')
    expected = [(r"C:\new\src\bin", 'say "hi"\n\\\\')]
    assert collect_rows(scan_csv(spark, f"{tmp_path}/plain")) == expected
    backslash_dialect = Dialect(verbatim=True, escape="\\")
    assert (
        collect_rows(scan_csv(spark, f"{tmp_path}/dump", backslash_dialect)) == expected
    )


def test_scan_csv_fails_on_extra_fields(spark, tmp_path):
    (tmp_path / "item.csv").write_text("1,a\n2,b,more\n")
    with pytest.raises(Py4JJavaError):
        scan_csv(spark, f"{tmp_path}/item").collect()


def create_item_records(spark, texts):
    records = [
        ("Structured/shop/item", record_no, text)
        for record_no, text in enumerate(texts)
    ]
    return create_df(spark, RECORD_SCHEMA, records)


def test_validation_parses_valid_records_and_reports_first_error(spark):
    valid_records = {
        '1,"shop","2024-01-02 03:04:05.6","a\\\\\\",b"': (
            1,
            "shop",
            jan(2, 3, 4, 5, 600_000),
        ),
        '"-02",,\\N,"\\\\N"': (-2, "", None),
        "3,shop,2024-01-02": (3, "shop", jan(2)),
    }
    invalid_records = {
        '4,"shop': ("syntax", None),
        '5,"sh\\op",\\N,x': ("syntax", None),
        "": ("field_count", None),
        "6,shop,\\N,x,": ("field_count", None),
        "id,db_name,changed,note": ("value", "id"),
        "9223372036854775808,shop,\\N,x": ("value", "id"),
        "7,\\N,soon,x": ("value", "db_name"),
        "8,shop,,x": ("value", "changed"),
    }
    records_df = create_item_records(spark, [*valid_records, *invalid_records])
    valid_df = validate_records(records_df, ITEM).sound
    assert collect_rows(valid_df, "row.id", "row.db_name", "row.changed") == sorted(
        valid_records.values()
    )
    assert collect_column(valid_df, "row.note") == [None, "\\N", 'a\\",b']
    error_rows = collect_rows(
        find_invalid_records(records_df, [ITEM]), "record_text", "reason", "bad_column"
    )
    assert {text: tuple(error) for text, *error in error_rows} == invalid_records


def test_fast_path_validation_rejects_invalid_dates(spark):
    dates = [
        (year, month, day)
        for year in (1900, 2024)
        for month in range(14)
        for day in range(33)
    ]

    def is_invalid_date(ymd):
        try:
            return not date(*ymd)
        except ValueError:
            return True

    records_df = create_item_records(
        spark, ['1,shop,"{}-{:02}-{:02}",x'.format(*ymd) for ymd in dates]
    )
    assert collect_column(find_invalid_records(records_df, [ITEM]), "record_no") == [
        record_no for record_no, ymd in enumerate(dates) if is_invalid_date(ymd)
    ]


def test_exported_files_are_split_into_records(spark, tmp_path):
    page_path = tmp_path / "Structured" / "my shop+" / "item"
    page_path.parent.mkdir(parents=True)
    first_part = ['1,"shop",\\N,"two\r\nlines"', '2,"cut', "", '3,"shop",\\N,"\\"\n"']
    page_path.with_suffix(".part_00000").write_bytes(
        "".join(f"{text}\n" for text in first_part).encode()
    )
    page_path.with_suffix(".part_00001").write_bytes(b"4,shop,\\N,no line feed")
    records_df = read_export_files(spark, str(tmp_path))
    assert set(collect_column(records_df, "file_path")) == {"Structured/my shop+/item"}
    assert collect_rows(records_df, "record_no", "record_text") == [
        *zip([1, 3, 4, 5], first_part),
        (2**32 + 1, "4,shop,\\N,no line feed"),
    ]


def test_records_are_preserved_across_input_splits(spark, tmp_path):
    fragments = [
        '"',
        '"',
        ",",
        ",",
        "\n",
        "\n",
        "a",
        "\\N",
        '\\"',
        "\\\\",
        "\r",
        ',"',
        '",',
    ]
    text = "".join(random.Random(1).choices(fragments, k=20_000))
    (tmp_path / "item").write_bytes(text.encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        actual = collect_rows(
            read_export_files(spark, str(tmp_path)), "record_no", "record_text"
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    (expected,) = spark.range(1).select(records_in(F.lit(text))).first()
    assert [record for _, record in actual] == expected and len(dict(actual)) == len(
        expected
    )


def test_invalid_exported_records_are_quarantined(spark, tmp_path):
    page_path = tmp_path / "exports/Structured/shop/item"
    page_path.parent.mkdir(parents=True)
    page_path.write_text('1,shop,\\N,"a\nb"\n2,"cut\n3,shop,soon,x\n')
    valid_df = read_typed_rows(
        spark, f"{tmp_path}/exports", ITEM, f"{tmp_path}/damaged"
    )
    assert collect_rows(valid_df) == [(1, "shop", None, "a\nb")]
    assert collect_column(spark.read.parquet(f"{tmp_path}/damaged"), "reason") == [
        "syntax",
        "value",
    ]
