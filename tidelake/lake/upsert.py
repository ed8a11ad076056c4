"""Maintain a keyed copy of an append-only dataset with incremental upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.model import SourceTable
from tidelake.operators.joins import broadcast_if_small
from tidelake.operators.versions import get_latest_rows
from tidelake.sources.store import ROWS_TABLE, VersionedStore

_WATERMARKS = "starts"


def create_keyed_copy(
    target: VersionedStore,
    lake_df: DataFrame,
    table: SourceTable,
    order_by: Sequence[str],
) -> None:
    """Initialize the target with the latest row per key and a high watermark per database."""
    latest_df = get_latest_rows(lake_df, [table.key], order_by).select(*table.columns)
    target.commit(
        {
            ROWS_TABLE: latest_df.withColumn("action", F.lit("kept")),
            _WATERMARKS: _compute_watermarks(lake_df, table),
        }
    )


def merge_source(
    target: VersionedStore, source_df: DataFrame, table: SourceTable
) -> None:
    """Upsert source rows newer than the watermark into the target, as a new version.

    The `action` column records the last change a merge made to each row: `inserted`, `updated`,
    `kept` if there was none, or `deleted` if its key is no longer in the source. Deletes are soft:
    the row is flagged and keeps its values. The merge is idempotent.
    """
    watermarks = target.read(_WATERMARKS)
    cursor = F.col(table.cursor)
    row_struct = F.struct(*table.columns)
    is_new = cursor.isNotNull() & F.coalesce(cursor > F.col("_start"), F.lit(True))
    # Rows outside the increment are only needed for delete detection, so shuffle just their keys.
    incoming_df = source_df.join(
        broadcast_if_small(watermarks), "db_name", "left"
    ).select(
        table.key,
        F.when(is_new, row_struct).alias("new"),
        F.lit(True).alias("in_source"),
    )
    existing_df = target.read(ROWS_TABLE).select(
        table.key, row_struct.alias("old"), "action"
    )
    merged_df = existing_df.join(incoming_df, table.key, "full").selectExpr(
        "coalesce(new, old) AS row",
        """CASE WHEN new IS NOT NULL THEN if(old IS NULL, 'inserted', 'updated')
                WHEN in_source THEN if(action = 'deleted', 'kept', action)
                ELSE 'deleted' END AS action""",
    )
    new_watermarks = get_latest_rows(
        watermarks.union(_compute_watermarks(source_df, table)), ["db_name"], ["_start"]
    )
    target.commit(
        {
            ROWS_TABLE: merged_df.filter("row IS NOT NULL").select("row.*", "action"),
            _WATERMARKS: new_watermarks,
        }
    )


def _compute_watermarks(df: DataFrame, table: SourceTable) -> DataFrame:
    return df.groupBy("db_name").agg(F.max(table.cursor).alias("_start"))
