from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import collect_column, create_df, collect_rows
from tidelake.sources.catalog import SchemaConflict, get_catalog, table_name_for
from tidelake.sources.lake import Lake
from tidelake.sources.listing import crawl
from tidelake.sources.store import VersionedStore
from tidelake.workspace import unique_name

DATASET = "Structured/shop/item/item"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def catalog(lake):
    return get_catalog(lake, f"test_{unique_name()}")


def add_load(lake, load_no, schema, row, dataset=DATASET):
    df = create_df(lake.spark, schema, [row]).withColumn("dataset_path", F.lit(dataset))
    lake.add_load(lake.stage([df]), load_no)


@pytest.mark.parametrize("method", ["publish", "publish_new_loads"])
def test_publish_syncs_catalog_table_with_data_files(
    spark, tmp_path, lake, catalog, method
):
    def publish():
        return getattr(catalog, method)(DATASET, lake.location(DATASET))

    table_name = f"{catalog.database}.shop__item"
    add_load(lake, 1, "id long", (1,))
    assert [publish(), publish()] == ["created", "refreshed"]
    add_load(lake, 2, "id long, score double", (2, 0.5))
    assert publish() == "updated"

    add_load(lake, 3, "id string", ("three",))
    with pytest.raises(SchemaConflict):
        publish()
    assert collect_rows(spark.table(table_name)) == [(1, None, 1), (2, 0.5, 2)]

    for data_file in tmp_path.rglob("*.parquet"):
        data_file.unlink()
    assert catalog.publish(DATASET, lake.location(DATASET)) == "dropped"
    assert catalog.table_names() == []


@pytest.mark.parametrize("by", [[], ["db", "month"]])
def test_publish_supports_any_partition_layout(spark, lake, catalog, by):
    df = create_df(spark, "id long, db string, month int", [(1, "a", 1), (2, "b", 2)])
    df.write.partitionBy(*by).parquet(str(lake.location("elsewhere")))
    catalog.publish(DATASET, lake.location("elsewhere"))
    assert collect_rows(spark.table(catalog.name_of(DATASET))) == collect_rows(df)


def test_publish_does_not_overwrite_unrelated_table(spark, lake, catalog):
    spark.range(2).write.saveAsTable(catalog.name_of(DATASET))
    with pytest.raises(ValueError, match="not a published dataset"):
        catalog.publish(DATASET, lake.location(DATASET))
    assert spark.table(catalog.name_of(DATASET)).count() == 2


def test_similar_dataset_paths_get_distinct_table_names():
    sources = [
        ("a_b", "c"),
        ("a", "b_c"),
        ("A", "b_c"),
        ("a_", "b"),
        ("a", "_b"),
        ("é", ""),
    ]
    names = {
        table_name_for(f"Structured/{db}/{table}/{table}") for db, table in sources
    }
    assert len(names) == len(sources)
    assert all(
        name.isidentifier() and name.islower() and name.isascii() for name in names
    )


def test_rejects_duplicate_load_number(lake):
    add_load(lake, 1, "id long", (1,))
    with pytest.raises(FileExistsError):
        add_load(lake, 1, "id long", (2,))


def test_crawl_records_new_corrupt_and_deleted_files(spark, tmp_path, lake):
    store = VersionedStore(spark, str(tmp_path / "listing"))
    dataset_dir = tmp_path / "lake" / DATASET
    add_load(lake, 1, "id long", (1,), dataset="Structured/_odd 100%/item/item")
    dataset_dir.mkdir(parents=True)
    pq.write_table(pa.table({"tags": [["a"]]}), dataset_dir / "other writer.parquet")
    # Simulate a corrupt file by writing content that is not valid Parquet.
    (dataset_dir / "corrupt.parquet").write_text("not what it seems")
    crawl(store, lake)

    (dataset_dir / "other writer.parquet").unlink()
    listing_df = crawl(store, lake)
    assert collect_rows(
        listing_df, "dataset_path", "file_columns.col_type", "removed_at IS NULL"
    ) == [
        ("Structured/_odd 100%/item/item", ["bigint"], True),
        (DATASET, None, True),
        (DATASET, ["array<string>"], False),
    ]
    assert len("not what it seems") in collect_column(listing_df, "file_bytes")
