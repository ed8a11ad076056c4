"""Reconcile a source with its copy using row diffs, checksums, key checks or sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.functions.numbers import floor_div, sum_or_zero
from tidelake.functions.rows import changed_columns, row_hash
from tidelake.model import SourceTable
from tidelake.operators.frames import union_by_name
from tidelake.operators.joins import broadcast_if_small, join_lookup
from tidelake.operators.windows import SlicedWindow, sum_before
from tidelake.workspace import materialize

_CHECKSUM_SEEDS = (1, 2)


def diff_rows(
    source_df: DataFrame, snapshot_df: DataFrame, table: SourceTable
) -> DataFrame:
    """Return the keys whose rows differ between the source and a deduplicated lake snapshot.

    `kind` is `missing` if the key is only in the source, `deleted` if it is only in the lake,
    `outdated` if the cursors differ, and `silent` if only non-cursor columns differ. Incremental
    runs never detect `silent` changes.
    """
    non_key_columns = [name for name in table.columns if name != table.key]
    cursor = f"`{table.cursor}`"
    joined_df = source_df.select(
        table.key, F.struct(*non_key_columns).alias("source")
    ).join(
        snapshot_df.select(table.key, F.struct(*non_key_columns).alias("lake")),
        table.key,
        "full",
    )
    changed = changed_columns(F.col("lake"), F.col("source"), non_key_columns)
    return (
        joined_df.filter("NOT source <=> lake")
        .withColumn("changed", changed)
        .selectExpr(
            table.key,
            "coalesce(source.db_name, lake.db_name) AS db_name",
            f"""CASE WHEN lake IS NULL THEN 'missing'
                     WHEN source IS NULL THEN 'deleted'
                     WHEN source.{cursor} <=> lake.{cursor} THEN 'silent'
                     ELSE 'outdated' END AS kind""",
            f"source.{cursor} AS source_touched",
            f"lake.{cursor} AS lake_touched",
            "if(source IS NULL OR lake IS NULL, NULL, changed) AS changed_columns",
        )
    )


def checksum_ranges(df: DataFrame, key: str, range_size: int) -> DataFrame:
    """Compute the row count (`rows`) and an order-independent `checksum` for each key range.

    The checksum sums two independent 64-bit hashes of each row. Unlike with XOR, duplicate rows
    don't cancel out.
    """
    hash_sums = [
        F.sum(row_hash(df.columns, seed).cast("decimal(28,0)")).cast("string")
        for seed in _CHECKSUM_SEEDS
    ]
    return df.groupBy(floor_div(F.col(key), range_size).alias("range_no")).agg(
        F.count("*").alias("rows"),
        F.md5(F.concat_ws(":", F.count("*").cast("string"), *hash_sums)).alias(
            "checksum"
        ),
    )


def compare_ranges(
    source_df: DataFrame, copy_df: DataFrame, key: str, range_size: int
) -> DataFrame:
    """Compare row counts and checksums per source key range, shuffling only the aggregates."""
    copy_checksums_df = checksum_ranges(
        copy_df.select(*source_df.columns), key, range_size
    )
    return (
        checksum_ranges(source_df, key, range_size)
        .alias("source")
        .join(copy_checksums_df.alias("copy"), "range_no", "left")
        .selectExpr(
            "range_no",
            "source.rows AS source_rows",
            "coalesce(copy.rows, 0) AS copy_rows",
            "source.checksum AS source_checksum",
            "coalesce(copy.checksum, 'empty') AS copy_checksum",
            "source.checksum <=> copy.checksum AS same",
        )
    )


def find_missing_ranges(
    source_df: DataFrame, lake_df: DataFrame, key: str
) -> DataFrame:
    """Return the fewest inclusive key ranges covering exactly the source rows not in the lake.

    Uses gaps and islands: missing rows preceded by the same number of loaded rows form one range.
    """
    source_keys_df = source_df.select(key)
    loaded_keys_df = lake_df.select(key, F.lit(1).alias("loaded")).distinct()
    islands_df = SlicedWindow.fit(source_keys_df, [], [key]).scan(
        source_keys_df.join(loaded_keys_df, key, "left"),
        stretch=sum_before(F.col("loaded")),
    )
    return (
        islands_df.filter("loaded IS NULL")
        .groupBy("stretch")
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            F.count("*").alias("missing_rows"),
        )
        .drop("stretch")
    )


def check_referential_integrity(
    child_dfs: Mapping[str, DataFrame],
    foreign_key: str,
    source_df: DataFrame,
    lake_df: DataFrame,
    key: str,
) -> DataFrame:
    """Count null, loaded, not yet loaded and dangling references per child table and database."""
    references_df = union_by_name(
        df.select(
            F.lit(name).alias("child_table"),
            "db_name",
            F.col(foreign_key).alias("parent"),
        )
        for name, df in child_dfs.items()
    )
    parents_df = (
        lake_df.select(F.col(key).alias("parent"), F.lit(True).alias("loaded"))
        .union(source_df.select(key, F.lit(False)))
        .groupBy("parent")
        .agg(F.max("loaded").alias("loaded"))
    )
    rules = {
        "null_refs": "parent IS NULL",
        "in_lake": "loaded",
        "not_loaded": "NOT loaded",
        "dangling": "parent IS NOT NULL AND loaded IS NULL",
    }
    return (
        references_df.groupBy("child_table", "db_name", "parent")
        .agg(F.count("*").alias("children"))
        .join(parents_df, "parent", "left")
        .groupBy("child_table", "db_name")
        .agg(
            sum_or_zero("children").alias("row_count"),
            *[
                sum_or_zero("children", F.expr(rule)).alias(name)
                for name, rule in rules.items()
            ],
            F.expr(
                "count_if(parent IS NOT NULL AND loaded IS NOT TRUE) AS absent_pages"
            ),
        )
    )


def draw_sample(
    source_df: DataFrame, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Deterministically sample up to `sample_size` rows per database, adding its `row_count`.

    Selects the rows with the lowest key hashes. A hash threshold first narrows the input to a
    small multiple of `sample_size`, so only those candidates are shuffled and sorted.
    """
    counts_df = broadcast_if_small(
        source_df.groupBy("db_name").agg(F.count("*").alias("row_count"))
    )
    normalized_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / 2**53
    # The probability that fewer than `sample_size` rows pass this threshold is below 1e-40.
    expected_candidates = 4 * sample_size + 100
    row_number = F.row_number().over(
        Window.partitionBy("db_name").orderBy(normalized_hash, key)
    )
    return (
        source_df.join(counts_df, "db_name")
        .filter(normalized_hash * F.col("row_count") < expected_candidates)
        .withColumn("_place", row_number)
        .filter(F.col("_place") <= sample_size)
        .drop("_place")
    )


def check_sample(
    sample_df: DataFrame, lake_df: DataFrame, table: SourceTable
) -> DataFrame:
    """Flag each sampled key as `covered` if any lake row matches it in every column."""
    row = F.struct(*table.columns)
    sample_df = materialize(
        sample_df.select(table.key, "db_name", "row_count", row.alias("row"))
    )
    matched_df = (
        join_lookup(
            lake_df.select(table.key, row.alias("copy")), sample_df, [table.key]
        )
        .filter("row <=> copy")
        .select(table.key, F.lit(True).alias("covered"))
        .distinct()
    )
    return (
        sample_df.drop("row")
        .join(matched_df, table.key, "left")
        .fillna(False, "covered")
    )


def estimate_coverage(results_df: DataFrame) -> DataFrame:
    return results_df.groupBy("db_name", "row_count").agg(
        F.count("*").alias("sample_rows"),
        (F.count_if("covered") / F.count("*")).alias("covered_share"),
    )
