"""Infer the column types of headerless files from their values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidelake.functions.paths import extract_table
from tidelake.functions.records import NULL_FIELD, parse_field
from tidelake.model import LONG, TIME
from tidelake.sources.records import split_record_fields

# Ordered from narrowest to widest: a column of 0s and 1s parses as both boolean and bigint.
_CANDIDATE_TYPES = {"boolean": BooleanType(), "bigint": LONG, "timestamp": TIME}


def infer_types(records: DataFrame, min_percent: int = 95) -> DataFrame:
    """Infer a type for each table and field position from all records with valid syntax.

    Picks the first candidate type that parses at least `min_percent` of the non-null values,
    falling back to `string`.
    """
    records_with_table = records.withColumn(
        "source_table", extract_table(F.col("file_path"))
    )
    fields_df = (
        split_record_fields(records_with_table.filter("source_table IS NOT NULL"))
        .filter("valid_syntax")
        .select("source_table", F.posexplode("fields").alias("position", "field"))
    )
    field = F.col("field")
    counts_df = fields_df.groupBy("source_table", "position").agg(
        F.count("*").alias("field_count"),
        F.count_if(field == NULL_FIELD).alias("null_count"),
        *[
            F.count(parse_field(field, dtype)).alias(type_name)
            for type_name, dtype in _CANDIDATE_TYPES.items()
        ],
    )

    non_null_count = F.col("field_count") - F.col("null_count")
    type_matches = [
        F.when(
            (non_null_count > 0)
            & (F.col(type_name) * 100 >= non_null_count * min_percent),
            F.struct(
                F.lit(type_name).alias("type"),
                (non_null_count - F.col(type_name)).alias("misfits"),
            ),
        )
        for type_name in _CANDIDATE_TYPES
    ]
    return counts_df.withColumn("verdict", F.coalesce(*type_matches)).selectExpr(
        "source_table",
        "position",
        "field_count",
        "null_count",
        "coalesce(verdict.type, 'string') AS inferred_type",
        "coalesce(verdict.misfits, 0) AS misfit_count",
    )
