"""Read and write headerless CSV with a lossless round trip.

Spark's CSV source handles quoting. On its own it would confuse the string `\\N` with null, trim
whitespace, truncate timestamps to milliseconds and reject nested or binary columns. Values are
therefore encoded unambiguously first: backslashes are escaped, nested values are serialized as
JSON and binary values are hex-encoded.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tidelake.functions.times import JSON_TIME_FORMATS
from tidelake.sources.storage import HadoopPath

_FORMAT_FILE = "_format.json"
_NESTED_TYPES = ArrayType | MapType | StructType

# Readers strip a byte order mark at the start of a file and treat NUL as the end of the input.
_ALWAYS_ESCAPED = {"\0": r"\0", "\ufeff": r"\b"}
_LINE_BREAKS = {"\n": r"\n", "\r": r"\r"}


@dataclass(frozen=True)
class Dialect:
    """CSV formatting and escaping options. The writer and reader must use the same dialect.

    Attributes:
        separator: The field delimiter.
        raw_line_breaks: Leave line breaks inside quoted fields unescaped. By default they are
            escaped, which keeps each record on one line and lets Spark split large files.
        verbatim: Read and write strings as is, for compatibility with external tools. Backslash
            escapes are disabled, and the string `\\N` is indistinguishable from null.
        escape: The character that escapes a quote inside a quoted field. If it is a backslash,
            backslashes in quoted fields are escaped too.
    """

    separator: str = ","
    raw_line_breaks: bool = False
    verbatim: bool = False
    escape: str = '"'

    @property
    def read_options(self) -> dict[str, str]:
        """Reader options. Timestamp formats are omitted: Spark's default parser is much faster."""
        return {
            "sep": self.separator,
            "lineSep": "\n",
            "header": "false",
            "quote": '"',
            "escape": self.escape,
            "nullValue": r"\N",
            "multiLine": str(self.raw_line_breaks or self.verbatim),
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timeZone": "UTC",
        }

    @property
    def write_options(self) -> dict[str, str]:
        return self.read_options | {
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
            "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
        }

    @property
    def _escapes(self) -> dict[str, str]:
        return (
            _ALWAYS_ESCAPED if self.raw_line_breaks else _ALWAYS_ESCAPED | _LINE_BREAKS
        )

    def encode(self, value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, BinaryType):
            return F.hex(value)
        if isinstance(data_type, _NESTED_TYPES):
            return F.to_json(value, JSON_TIME_FORMATS)
        if isinstance(data_type, StringType) and not self.verbatim:
            return _apply_replacements(value, {"\\": r"\\", **self._escapes})
        return value

    def decode(self, field: Column, data_type: DataType) -> Column:
        if isinstance(data_type, BinaryType):
            return F.unhex(field)
        if isinstance(data_type, _NESTED_TYPES):
            return F.from_json(field, data_type, JSON_TIME_FORMATS)
        if isinstance(data_type, StringType) and not self.verbatim:
            # Use `\s` as a placeholder for escaped backslashes so they can't start another escape.
            unescape_map = {escape: char for char, escape in self._escapes.items()}
            unescaped = _apply_replacements(
                field, {r"\\": r"\s", **unescape_map, r"\s": "\\"}
            )
            return F.when(field.contains("\\"), unescaped).otherwise(field)
        return field


EXTERNAL_DIALECT = Dialect(verbatim=True)


def _apply_replacements(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


@dataclass(frozen=True)
class CsvFormat:
    """The schema and dialect needed to read back headerless CSV files."""

    schema: StructType
    dialect: Dialect = Dialect()

    @classmethod
    def from_json(cls, text: str) -> CsvFormat:
        metadata = json.loads(text)
        return cls(
            StructType.fromJson(metadata["schema"]), Dialect(**metadata["dialect"])
        )

    def to_json(self) -> str:
        schema = self.schema.toNullable().jsonValue()
        return json.dumps({"schema": schema, "dialect": asdict(self.dialect)})

    @property
    def field_schema(self) -> StructType:
        """The schema passed to the CSV reader, with nested and binary columns as strings."""
        return StructType(
            [
                StructField(
                    field.name,
                    (
                        StringType()
                        if isinstance(field.dataType, _NESTED_TYPES | BinaryType)
                        else field.dataType
                    ),
                )
                for field in self.schema
            ]
        )

    def encode(self, row: Column) -> list[Column]:
        """Encode a struct of values as CSV fields."""
        return [
            self.dialect.encode(row[f.name], f.dataType).alias(f.name)
            for f in self.schema
        ]

    def decode(self, fields: Column) -> list[Column]:
        """Decode a struct of CSV fields into the original values."""
        return [
            self.dialect.decode(fields[f.name], f.dataType).alias(f.name)
            for f in self.schema
        ]


def write_csv(df: DataFrame, path: str, dialect: Dialect = Dialect()) -> None:
    """Write `df` to a new directory as headerless CSV, with a schema and dialect sidecar file."""
    csv_format = CsvFormat(df.schema, dialect)
    # Unless quoted, a whitespace-only value in a single-column file is skipped as a blank line.
    quote_all = len(df.columns) == 1
    encoded_df = df.select(F.struct("*").alias("row")).select(
        *csv_format.encode(F.col("row"))
    )
    encoded_df.write.options(**dialect.write_options, quoteAll=quote_all).csv(path)
    (HadoopPath(df.sparkSession, path) / _FORMAT_FILE).write_text(csv_format.to_json())


def export_key_range(
    df: DataFrame, key: str, lower: object, upper: object, path: str
) -> None:
    """Export rows with `lower <= key <= upper`, ignoring the cursor, for repairs and test runs."""
    write_csv(df.filter(F.col(key).between(lower, upper)), path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_csv` using its sidecar file. Malformed records raise an error."""
    csv_format = CsvFormat.from_json(
        (HadoopPath(spark, path) / _FORMAT_FILE).read_text()
    )
    reader = spark.read.options(**csv_format.dialect.read_options, mode="FAILFAST")
    encoded_df = reader.schema(csv_format.field_schema).csv(path)
    return encoded_df.select(F.struct("*").alias("fields")).select(
        *csv_format.decode(F.col("fields"))
    )


def scan_csv(
    spark: SparkSession, prefix: str, dialect: Dialect = EXTERNAL_DIALECT
) -> DataFrame:
    """Read every file whose path starts with `prefix` as string columns `_c0`, `_c1` and so on.

    The first record sets the column count. Records with a different count raise an error instead
    of being truncated. Files from `write_csv` must be read with the dialect they were written in.
    """
    reader = spark.read.options(
        **dialect.read_options, recursiveFileLookup=True, mode="FAILFAST"
    )
    encoded_df = reader.csv(f"{prefix}*")
    return encoded_df.select(
        *[
            dialect.decode(F.col(name), StringType()).alias(name)
            for name in encoded_df.columns
        ]
    )
