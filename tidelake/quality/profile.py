"""Exact and approximate column profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tidelake.functions.times import format_month
from tidelake.operators.joins import broadcast_if_small

# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KiB.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count and string metrics in a single scan.

    Returns one row per column. `risky_count` counts the values that need CSV quoting or escaping.
    """
    return df.agg(F.array(*map(_build_column_profile, df.schema)).alias("all")).select(
        F.inline("all")
    )


def _build_column_profile(column: StructField) -> Column:
    value = F.col(column.name)
    string_metrics = dict.fromkeys(
        ["empty_count", "max_length", "risky_count"], F.lit(None)
    )
    if isinstance(column.dataType, StringType):
        string_metrics = {
            "empty_count": F.count_if(value == ""),
            "max_length": F.max(F.length(value)),
            "risky_count": F.count_if(value.rlike(r'[,"\\\r\n]')),
        }
    return F.struct(
        F.lit(column.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_distinct(value).alias("distinct_count"),
        *[metric.cast("long").alias(name) for name, metric in string_metrics.items()],
    )


def compute_split_points(df: DataFrame, cursor: str, num_ranges: int) -> DataFrame:
    """Return the cursor values that split each database into `num_ranges` roughly equal ranges."""
    quantiles = [split_no / num_ranges for split_no in range(1, num_ranges)]
    return (
        df.filter(F.isnotnull(cursor))
        .groupBy("db_name")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx(cursor, quantiles, _RANK_ACCURACY).alias("points"),
            F.max(cursor).alias("highest"),
        )
        .selectExpr("*", "posexplode(points) AS (position, point)")
        # The sketch stores doubles, which round a far-future sentinel cursor above the true maximum.
        .withColumn("split_value", F.least("point", "highest"))
        .selectExpr("db_name", "position + 1 AS split_no", "row_count", "split_value")
    )


def build_daily_sketches(df: DataFrame, key: str, time_column: str) -> DataFrame:
    """Compute the `row_count` and a mergeable HLL `sketch` of the keys per database and day."""
    return df.groupBy("db_name", F.col(time_column).cast("date").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(key, _SKETCH_BITS).alias("sketch"),
    )


def merge_sketches_by_month(daily_df: DataFrame) -> DataFrame:
    """Roll up row counts and distinct key estimates per database and month, plus an `all` total."""
    merged_sketch = F.hll_union_agg("sketch")
    return (
        daily_df.withColumn(
            "month", F.explode(F.array(format_month(F.col("day")), F.lit("all")))
        )
        .groupBy("db_name", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(merged_sketch).alias("estimate"),
        )
    )


def find_hot_keys(df: DataFrame, columns: Sequence[str], min_share: float) -> DataFrame:
    """Find values that occur in at least `min_share` of all rows. `columns` must share a type.

    Values that reach half that share in a fixed-size sample become candidates, and only those are
    counted over the full dataset. This gives exact counts without shuffling the long tail of rare
    values. The probability of missing a hot key is below 1e-20.
    """
    row_count = df.count()
    fraction = min(1.0, 500 / min_share / max(row_count, 1))
    keys = ["column_name", "key_value"]

    def unpivot_values(input_df: DataFrame) -> DataFrame:
        return input_df.unpivot([], list(columns), *keys).dropna()

    sample_counts_df = (
        unpivot_values(df.select(*columns).sample(fraction, seed=0))
        .groupBy(*keys)
        .count()
    )
    candidates_df = sample_counts_df.filter(
        F.col("count") >= row_count * fraction * min_share / 2
    ).select(*keys)
    return (
        unpivot_values(df)
        .join(broadcast_if_small(candidates_df), keys, "semi")
        .groupBy(*keys)
        .agg(F.count("*").alias("row_estimate"))
        .filter(F.col("row_estimate") / max(row_count, 1) >= min_share)
    )
