"""Generate a small wiki farm filled with the edge-case values that each table allows.

All names, texts and malformed records here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tidelake.model import (
    LISTING_SCHEMA,
    LONG,
    MANIFEST,
    MARKERS,
    RECORD_SCHEMA,
    RUNS,
    SPEC_SCHEMA,
    STATE_SCHEMAS,
    STATISTICS,
    TEXT,
    TIME,
    Stage,
    build_schema,
)
from tidelake.wiki import LOGGING, PAGE, REVISION, TABLES

DATABASES = ["alpha", "Alpha", "béta wiki", "_it's 100%+{x=*}", ""]
TEXTS = [
    *["", " ", "plain", " padded ", "a,b", 'say "hi"', '"', '""', "#", "NULL"],
    *[
        "one\ntwo",
        "one\r\ntwo",
        "\r",
        "\t",
        "end\\",
        "\\N",
        "\\n",
        '\\"',
        "\0",
        "\ufeffmark",
    ],
    *["é", "e\u0301", "\uffff", "😀", "x" * 9_000],
]
TIMES = [
    datetime(1500, 2, 28, 12),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 1, 15),
    datetime(2024, 2, 1),
    datetime(2024, 2, 1, 0, 0, 0, 1),
    datetime(2024, 2, 29, 23, 59, 59, 500_000),
    # Falls in the daylight saving time gap in New York.
    datetime(2024, 3, 10, 2, 30),
]
START_CURSORS = [
    "2024-02-01",
    "2024-02-01 00:00:00",
    "2024-03-10 02:30:00.0",
    "1000-01-01",
    "0",
    "040",
]
INVALID_START_CURSORS = [
    None,
    "",
    "2024-02-30",
    " 2024-01-01",
    "2024-01-01T00:00:00",
    "-1",
    "2024-01-01\n",
]
INVALID_FIELDS = [
    'a"b',
    '"open',
    '"\\x"',
    "",
    " 1",
    "+1",
    "2",
    "2147483648",
    "9" * 19,
    '"2023-02-29"',
]
EDGE_CASE_FIELDS = [
    "\\N",
    '"\\\\N"',
    '"1"',
    "-0",
    "0" * 30 + "7",
    "2024-02-29",
    '"2024-01-01 23:59:60"',
]
STAGES = [
    Stage.PLAN,
    Stage.EXPORT,
    Stage.EXPORT,
    Stage.EXPORT,
    Stage.LOAD,
    Stage.PUBLISH,
    "other",
]
STATUSES = [
    "pending",
    "pending",
    "completed",
    "completed",
    "failed",
    "failed",
    "Pending",
]

_MAX_LONG = 2**63 - 1
_INT, _DOUBLE = IntegerType(), DoubleType()
_VALUES_BY_TYPE = {
    "string": TEXTS,
    "boolean": [True, False],
    "int": [0, 1, -1, 7, 2**31 - 1, -(2**31)],
    "bigint": [0, 1, 2, 3, 7, 7, -5, 2**40],
    "double": [0.1, 2.5, 5e-324, 1.7976931348623157e308, float("inf"), float("nan")],
    "decimal(18,4)": [Decimal("0"), Decimal("-0.0001"), Decimal("99999999999999.9999")],
    "date": [date(1, 1, 1), date(1582, 10, 10), date(2024, 2, 29), date(9999, 12, 31)],
    "binary": [b"", b"\\N", b"\0\xff\n"],
    "array<string>": [[], [None], ["", "null"], TEXTS[:-1]],
}
_SHARED_TABLE_SCHEMAS = {
    "events": build_schema(
        event_id=LONG, ts=TIME, user_id=LONG, event_type=TEXT, value=_DOUBLE, props=TEXT
    ),
    "orders": build_schema(o_orderkey=LONG, o_totalprice=_DOUBLE, o_orderdate=TIME),
}
_LINE_ITEM_SCHEMA = build_schema(
    **dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey"], LONG),
    l_linenumber=_INT,
    **dict.fromkeys(["l_quantity", "l_extendedprice", "l_discount", "l_tax"], _DOUBLE),
    l_returnflag=TEXT,
    l_linestatus=TEXT,
    l_shipdate=TIME,
)

Values = Sequence | Callable[[dict], object]


class _FarmGenerator:
    def __init__(self, folder: Path, size: int, seed: int) -> None:
        self.folder = folder
        self.size = size
        self.random = random.Random(seed)
        self.sources = [(name, table) for name in DATABASES for table in TABLES]
        self.batches = [f"batch {i}" for i in range(len(self.sources))]
        self.paths = [self.landing_path(job_id) for job_id in range(size // 5 + 1)]
        self.paths += [
            "",
            "stray",
            "Structured",
            "Structured/alpha",
            "other/alpha/page",
        ]

    def write(
        self, name: str, schema: StructType, n_rows: int, **columns: Values
    ) -> None:
        """Write a Parquet table of generated rows.

        Each entry in `columns` is a sequence to sample from or a function of the partially built
        row. The remaining columns get random values of their type.
        """
        rows = [{} for _ in range(n_rows)]
        for row in rows:
            for column, values in columns.items():
                row[column] = (
                    values(row) if callable(values) else self.random.choice(values)
                )
            row |= {
                field.name: self.value(field)
                for field in schema
                if field.name not in row
            }
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))
        pq.write_table(table, self.folder / f"{name}.parquet")

    def value(self, field: StructField) -> object:
        if field.nullable and self.random.random() < 0.15:
            return None
        if isinstance(field.dataType, StructType):
            return {subfield.name: self.value(subfield) for subfield in field.dataType}
        if field.dataType == TIME:
            return self.random.choice([self.moment({}), self.random.choice(TIMES)])
        return self.random.choice(_VALUES_BY_TYPE[field.dataType.simpleString()])

    def mostly(self, default: object, *alternatives: object) -> object:
        return (
            default if self.random.random() < 0.8 else self.random.choice(alternatives)
        )

    def moment(self, row: dict) -> datetime:
        days = self.random.randrange(0, 91, 7)
        minutes = self.random.randrange(0, 40, 5)
        return datetime(2024, 1, 1) + timedelta(days=days, minutes=minutes)

    def ids(self, count: int) -> Values:
        unused_ids = self.random.sample(
            [*range(-5, count), _MAX_LONG, -_MAX_LONG - 1], count
        )
        return lambda row: unused_ids.pop()

    def landing_path(self, job_id: int) -> str:
        source_index = self.random.randrange(len(self.sources))
        name, table = self.sources[source_index]
        day = self.random.choice(["2024/02/01", "2024/02/29", "2023/02/29", "2024/2/1"])
        return f"Structured/{name}/{table.name}/{day}/{self.batches[source_index]}/j{job_id}/{table.name}"

    def record(self, row: dict) -> str:
        table = PAGE if row["file_path"].endswith("/page") else REVISION
        fields = [_quote_csv_field(self.value(field)) for field in table.schema]
        if self.random.random() < 0.4:
            fields[self.random.randrange(len(fields))] = self.random.choice(
                INVALID_FIELDS + EDGE_CASE_FIELDS
            )
        csv_record = ",".join(fields)
        return self.mostly(
            csv_record, ",".join(fields[:-1]), f"{csv_record},", csv_record[:9], ""
        )

    def rerun_params(self, row: dict) -> str | None:
        if row["stage"] == Stage.LOAD:
            inputs = [
                {"file_path": path} for path in self.random.choices(self.paths, k=3)
            ]
            params = self.random.choice(
                [inputs, inputs * 2, [*inputs, {}], [*inputs, 1], inputs[0]]
            )
        else:
            params = {
                "BatchID": row["batch_id"],
                "TableName": row["source_table"],
                "ColumnStart": row["starting_value"],
            }
        payload = json.dumps(params)
        return self.mostly(
            payload, payload[:-1], f"{payload}x", f"[{payload}]", "null", None
        )

    def write_sources(self) -> None:
        size, keys = self.size, range(self.size // 3 + 1)
        self.write(
            "wiki_revision",
            REVISION.schema,
            size,
            rev_id=self.ids(size),
            db_name=DATABASES,
            parent_id=lambda row: self.mostly(
                max(row["rev_id"] - 1, -9), *[None] * 40, *keys
            ),
            inserted_at=self.moment,
        )
        self.write(
            "wiki_page",
            PAGE.schema,
            size // 3,
            id=self.ids(size // 3),
            db_name=DATABASES,
        )
        self.write(
            "wiki_log", LOGGING.schema, size, log_id=self.ids(size), db_name=DATABASES
        )
        self.write(
            "lake_page",
            StructType(
                [*PAGE.schema.toNullable(), StructField("process_id", LONG, False)]
            ),
            size,
            id=[*keys, *[7] * len(keys)],
            db_name=DATABASES[1:],
            page_namespace=[0, 0, 0, None],
            page_title=["😀", "😀", "\uffff", "", None],
            page_len=[7, 7, 7, None],
            page_touched=TIMES[:-1],
            content_model=[None, "plain"],
        )
        for name, schema in _SHARED_TABLE_SCHEMAS.items():
            self.write(name, schema, 8 * size)
        # Most columns are constant, so many rows are duplicates and the rest differ only in later columns.
        constant_columns = {name: [1] for name in _LINE_ITEM_SCHEMA.names[:7]}
        self.write(
            "lineitem",
            _LINE_ITEM_SCHEMA,
            12 * size,
            **constant_columns,
            l_linestatus=["O"],
            l_shipdate=TIMES,
        )
        self.write(
            "documents",
            build_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG),
            size,
            doc_id=self.ids(size),
        )

    def write_settings(self) -> None:
        batch_sizes = [*[3, 10, 25] * 4, _MAX_LONG, 0, -1, None]
        cursor_columns = {table.name: table.cursor for table in TABLES}

        def choose_start_cursor(table_name: str) -> str | None:
            valid_cursors = (
                START_CURSORS[-2:] if table_name == LOGGING.name else START_CURSORS[:-2]
            )
            return self.mostly(
                self.random.choice(valid_cursors), *INVALID_START_CURSORS
            )

        self.write(
            "table_specs",
            SPEC_SCHEMA,
            self.size // 8,
            spec_id=self.ids(self.size // 8),
            db_name=[*DATABASES, "gone"],
            table_name=[*[*cursor_columns] * 5, "Page", "page "],
            batch_size=batch_sizes,
            column_name=lambda row: self.mostly(
                cursor_columns.get(row["table_name"]), "id", None
            ),
            starting_value=lambda row: choose_start_cursor(row["table_name"]),
        )
        source_by_batch = dict(zip(self.batches, self.sources))
        marker_batch_ids = self.random.sample(
            self.batches, min(self.size, len(self.batches) - 3)
        )
        self.write(
            MARKERS,
            STATE_SCHEMAS[MARKERS],
            len(marker_batch_ids),
            batch_id=lambda row: marker_batch_ids.pop(),
            process_id=[1, 2],
            db_name=lambda row: source_by_batch[row["batch_id"]][0],
            source_table=lambda row: source_by_batch[row["batch_id"]][1].name,
            source_column=lambda row: self.mostly(
                cursor_columns[row["source_table"]], "id"
            ),
            column_end=lambda row: choose_start_cursor(row["source_table"]),
            data_size=batch_sizes,
        )

    def write_history(self) -> None:
        size = self.size
        run_ids = range(-2, 12)
        table_names = [table.name for table in TABLES]
        self.write(
            RUNS,
            STATE_SCHEMAS[RUNS],
            size // 20,
            id=self.ids(size // 20),
            status=["Completed", "Completed", "completed", "Pending", "pending"],
            start_time=self.moment,
        )
        self.write(
            STATISTICS,
            STATE_SCHEMAS[STATISTICS],
            2 * size,
            id=self.ids(2 * size),
            process_id=run_ids,
            source_table=table_names,
            stage=STAGES,
            status=STATUSES,
            batch_id=self.batches,
            batch_offset=[0, 0, 0, 2, 2, 5, 9, 400, _MAX_LONG // 2, -1, None],
            batch_limit=[2, 2, 2, 3, 3, 7, _MAX_LONG // 2, 0, -1, None],
            starting_value=[
                *START_CURSORS[:-2] * 5,
                *START_CURSORS,
                *INVALID_START_CURSORS,
            ],
            rerun_params=self.rerun_params,
            error=[
                None,
                "",
                "\nlater",
                "Lost 12 of\t 345\r\nÉ",
                " LOST 6 OF 7 ",
                "É ٣\x0b",
            ],
        )
        durations = [
            timedelta(seconds=seconds)
            for seconds in (-0.5, 0, 0.5, 300, 600, 600.25, 4e6)
        ]
        self.write(
            MANIFEST,
            STATE_SCHEMAS[MANIFEST],
            size,
            id=self.ids(size),
            process_id=run_ids,
            source_table=table_names,
            stage=STAGES,
            status=STATUSES,
            file_path=lambda row: self.random.choice(
                DATABASES if row["stage"] == Stage.LOAD else self.paths[3:]
            ),
            batch_id=self.batches,
            start_time=self.moment,
            end_time=lambda row: self.random.choice(
                [None, *[row["start_time"] + duration for duration in durations]]
            ),
        )
        self.write(
            "status_changes",
            build_schema(
                change_id=LONG,
                requested_at=TIME,
                change_kind=TEXT,
                file_id=LONG,
                batch_id=TEXT,
                stage_condition=TEXT,
                new_status=TEXT,
                new_stage=TEXT,
            ),
            size,
            change_id=self.ids(size),
            requested_at=TIMES,
            change_kind=[*["id"] * 8, *["batch_stage"] * 30, "batch", "Batch"],
            file_id=[None, *range(size)],
            batch_id=[None, *self.batches[:6]],
            stage_condition=[None, *STAGES],
            new_status=STATUSES,
            new_stage=STAGES,
        )

    def write_files(self) -> None:
        record_counters = {path: iter(range(1, 10**6)) for path in self.paths}
        max_landed_at = {path: self.moment({}) for path in self.paths}
        self.write(
            "landing_records",
            RECORD_SCHEMA,
            3 * self.size,
            file_path=self.paths[:5] + self.paths[9:],
            record_no=lambda row: next(record_counters[row["file_path"]]),
            record_text=self.record,
            landed_at=lambda row: min(
                self.moment(row), max_landed_at[row["file_path"]]
            ),
        )
        columns = [
            None,
            *[
                {"col_name": name, "col_type": data_type}
                for name, data_type in zip(
                    ["id", "ID", "id", " id", "É", None], ["int"] * 2 + TEXTS[:4]
                )
            ],
            {"col_name": "untyped", "col_type": None},
        ]
        self.write(
            "lake_files",
            LISTING_SCHEMA,
            self.size,
            file_path=lambda row: f"{self.random.getrandbits(64):x}.parquet",
            dataset_path=DATABASES[1:],
            file_bytes=[0, 1, 5_000, 2**25, 2**26 - 1, 2**26 - 1, 2**26],
            written_at=TIMES,
            removed_at=[None, None, None, TIMES[-1]],
            file_columns=[
                None,
                [],
                columns[1:2],
                columns[2:3],
                columns[:3],
                columns[3:],
                columns,
            ],
        )

    def write_ranges(self) -> None:
        self.write(
            "repair_ranges",
            build_schema(range_id=LONG, first_id=LONG, last_id=LONG),
            self.size // 10,
            range_id=self.ids(self.size // 10),
            first_id=[None, *range(-5, self.size)],
            last_id=lambda row: self.mostly((row["first_id"] or 0) + 6, None, -(2**63)),
        )


def _quote_csv_field(value: object) -> str:
    if value is None:
        return "\\N"
    if isinstance(value, int):
        return str(int(value))
    return '"' + str(value).replace("\\", "\\\\").replace('"', '\\"') + '"'


def write_farm(folder: Path, size: int, seed: int = 0) -> None:
    """Write all tables to `folder`, with row counts scaled by `size`."""
    generator = _FarmGenerator(folder, size, seed)
    generator.write_sources()
    generator.write_settings()
    generator.write_history()
    generator.write_files()
    generator.write_ranges()
