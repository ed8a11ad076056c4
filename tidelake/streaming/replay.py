"""Replay a table's history as a file stream to backfill or test a streaming job."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.sources.storage import HadoopPath
from tidelake.streaming.runner import read_file_stream


def assign_delivery_by_hash(num_deliveries: int, *columns: str) -> Column:
    """Hash-partition rows into deliveries to simulate out-of-order arrival."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_deliveries))


def replay(df: DataFrame, delivery_key: Column, work_dir: str) -> Iterator[DataFrame]:
    """Deliver `df` as files to an input directory, one `delivery_key` value at a time.

    Deliveries are made in lexicographic order. Yields the directory's stream after each delivery,
    or once if `df` is empty.
    """
    spark = df.sparkSession
    root = HadoopPath(spark, work_dir)
    staging_dir = root / "waiting"
    input_dir = root / "inbox"
    df.withColumn("delivery", delivery_key).write.partitionBy("delivery").parquet(
        str(staging_dir)
    )
    input_dir.make_folder()
    stream_df = read_file_stream(spark, str(input_dir), df.schema)
    delivery_dirs = staging_dir.glob("delivery=*")
    if not delivery_dirs:
        yield stream_df
    for delivery_dir in delivery_dirs:
        delivery_dir.move_to(input_dir / delivery_dir.name.replace("=", "-"))
        yield stream_df
