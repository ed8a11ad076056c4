"""Parse and validate CSV records from database query exports.

Fields are comma-separated and either unquoted or fully enclosed in double quotes. Inside quotes,
backslashes and quotes are backslash-escaped. Only an unquoted `\\N` represents null.

Spark's CSV reader can't validate this format: it repairs stray quotes and can't distinguish a
quoted `\\N` from null. These expressions parse it strictly and never raise on malformed input.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidelake.functions.cursors import TIME_OF_DAY_PATTERN, parse_cursor

NULL_FIELD = r"\N"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"\\]++|\\["\\])*+'
QUOTED_FIELD_PATTERN = f'{_UNCLOSED_FIELD_PATTERN}"'
_NEXT_FIELD_PATTERN = rf'\G({QUOTED_FIELD_PATTERN}|[^,"]*+),'
_FILE_FIELD_PATTERN = rf'(?:{QUOTED_FIELD_PATTERN}|[^,"\n]*+)'
_NEXT_RECORD_PATTERN = (
    rf"\G(?!\z)({_FILE_FIELD_PATTERN}(?:,{_FILE_FIELD_PATTERN})*+|[^\n]*+)(?:\n|\z)"
)

_TIME_TYPES = TimestampNTZType | TimestampType | DateType

# Match only values that are safe to cast: integers too short to overflow, dates valid in any year.
_FAST_VALUE_PATTERNS = {
    "boolean": "[01]",
    "int": "-?[0-9]{1,9}",
    "bigint": "-?[0-9]{1,18}",
}
_FAST_DATE_PATTERN = "[12][0-9]{3}-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"


def records_in(file_text: Column) -> Column:
    """Split file contents into records on newlines outside quoted fields.

    A malformed record ends at the next newline, so a stray quote can't consume later records.
    """
    return F.regexp_extract_all(file_text, F.lit(_NEXT_RECORD_PATTERN), 1)


def ends_inside_quotes(text: Column) -> Column:
    """Check whether the text is a valid record prefix ending in an unclosed quoted field."""
    return text.rlike(rf"\A(?:{_FILE_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z")


def leading_fields(record: Column) -> Column:
    """Extract the fields before the first syntax error, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD_PATTERN), 1
    )


def has_valid_syntax(record: Column, fields: Column) -> Column:
    """Check whether the fields returned by `leading_fields` cover the entire record."""
    rejoined = F.array_join(fields, ",")
    return (F.size(fields) > 0) & (F.octet_length(rejoined) == F.octet_length(record))


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if it is null or invalid for that type."""
    if isinstance(data_type, StringType):
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(
            F.replace(inner, F.lit(r"\""), F.lit('"')), F.lit(r"\\"), F.lit("\\")
        )
        return F.when(field.startswith('"'), unescaped).when(field != NULL_FIELD, field)
    # Valid non-string values never contain escape sequences.
    text = F.btrim(field, F.lit('"'))
    if isinstance(data_type, BooleanType):
        return F.when(text.isin("0", "1"), text == "1")
    if isinstance(data_type, IntegralType):
        return F.when(
            text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type.simpleString())
        )
    if isinstance(data_type, FractionalType):
        number_pattern = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
        return F.when(
            text.rlike(number_pattern), text.try_cast(data_type.simpleString())
        )
    if isinstance(data_type, _TIME_TYPES):
        return parse_cursor(text, data_type)
    raise TypeError(f"database exports have no {data_type.simpleString()} fields")


def passes_fast_schema_check(record: Column, schema: StructType) -> Column:
    """Check a record against `schema` with a single regex match. False negatives are possible.

    This fast path validates nearly all records at a fraction of the cost of splitting and casting.
    """
    return record.rlike(rf"\A{','.join(map(_fast_field_pattern, schema))}\z")


def _fast_field_pattern(column: StructField) -> str:
    if isinstance(column.dataType, StringType):
        patterns = [QUOTED_FIELD_PATTERN, r'[^,"\\]*+']
    elif isinstance(column.dataType, _TIME_TYPES):
        patterns = [f'"{_FAST_DATE_PATTERN}{TIME_OF_DAY_PATTERN}"']
    else:
        patterns = [_FAST_VALUE_PATTERNS.get(column.dataType.simpleString(), "(?!)")]
    if column.nullable:
        patterns.append(re.escape(NULL_FIELD))
    return f"(?:{'|'.join(patterns)})"


def record_bytes(record: Column) -> Column:
    """Return the record size in bytes, including the trailing newline."""
    return F.octet_length(record).cast("long") + 1
