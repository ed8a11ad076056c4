"""Propagate source deletes to the lake and the landing area.

Both are append-only, so regular loads never apply deletes. Erasure rewrites both in a single
commit. It does not delete files: the store's owner must remove `Store.unused_folders` to finish.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.numbers import sum_or_zero
from tidelake.functions.rows import quoted
from tidelake.lake.repair import check_row_count
from tidelake.model import SourceTable
from tidelake.operators.frames import union_by_name
from tidelake.operators.joins import join_lookup, join_salted
from tidelake.scratch import Scratch
from tidelake.sources.records import with_row_id
from tidelake.sources.store import ROWS_TABLE, VersionedStore

RECORDS = "records"
ERASED_IDS = "erased_ids"

# Maps each store table to its area label in the report and its location column.
_STORAGE_AREAS = {ROWS_TABLE: ("lake", "db_name"), RECORDS: ("landing", "file_path")}


def erase_deleted(
    store: VersionedStore, table: SourceTable, source: DataFrame
) -> DataFrame:
    """Erase all row versions whose key is missing from `source` and log the keys in `erased_ids`.

    `store` holds the lake `rows` and landing `records` tables. Malformed records, records from
    other tables and rows with null keys are retained. Returns `erased_rows`, `erased_ids` and
    `kept_rows` for each affected `area` and `place`. The store is unchanged if nothing is erased.
    """
    lake_rows = store.read(ROWS_TABLE)
    records = store.read(RECORDS)
    keyed_tables = {
        ROWS_TABLE: _select_keyed_rows(
            lake_rows, ROWS_TABLE, table.key, lake_rows.columns
        ),
        RECORDS: _select_keyed_rows(
            with_row_id(records, table), RECORDS, "row_id", records.columns
        ),
    }
    with Scratch(store.spark, "erasure") as scratch:
        stored_keys = union_by_name(df.drop("row") for df in keyed_tables.values())
        stored_keys = scratch.save(
            stored_keys.groupBy("area", "place", "key").count(),
            n_rows=sum_or_zero("count"),
        )
        source_keys = source.select(F.col(quoted(table.key)).alias("key"))
        deletes = join_salted(
            stored_keys.rows.filter(F.isnotnull("key")), source_keys, ["key"], "anti"
        )
        deletes = scratch.save(deletes, n_rows=sum_or_zero("count"))
        if deletes.count:
            deleted_keys = scratch.save(deletes.rows.select("key").distinct())
            staged_tables = {
                name: store.stage(
                    name, join_lookup(df, deleted_keys, ["key"], "anti").select("row.*")
                )
                for name, df in keyed_tables.items()
            }
            retained_count = sum(
                store.scan(staged).count() for staged in staged_tables.values()
            )
            check_row_count(
                stored_keys.totals["n_rows"], retained_count + deletes.totals["n_rows"]
            )
            store.commit(
                staged_tables, append={ERASED_IDS: deleted_keys.rows.toDF(table.key)}
            )
        return scratch.keep(_build_erasure_report(store, deletes.rows)).rows


def _places(table_name: str) -> list[Column]:
    area, location_column = _STORAGE_AREAS[table_name]
    return [F.lit(area).alias("area"), F.col(location_column).alias("place")]


def _select_keyed_rows(
    df: DataFrame, table_name: str, key: str, columns: list[str]
) -> DataFrame:
    row = F.struct(*map(quoted, columns)).alias("row")
    return df.select(*_places(table_name), F.col(quoted(key)).alias("key"), row)


def _build_erasure_report(store: VersionedStore, deletes: DataFrame) -> DataFrame:
    """Count erased rows, erased keys and retained rows for each affected location."""
    retained = [store.read(name).select(*_places(name)) for name in _STORAGE_AREAS]
    return (
        union_by_name([deletes, *retained])
        .groupBy("area", "place")
        .agg(
            F.sum("count").alias("erased_rows"),
            F.count("key").alias("erased_ids"),
            F.count_if(F.isnull("key")).alias("kept_rows"),
        )
        .filter("erased_ids > 0")
    )
