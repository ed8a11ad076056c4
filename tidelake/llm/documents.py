"""Add annotation columns to documents, either computed per partition or joined by key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidelake.functions.rows import quoted
from tidelake.llm.arrays import flatten_bytes, runs
from tidelake.operators.joins import join_lookup, join_salted
from tidelake.scratch import SizedFrame

# Half-open ranges of a text's UTF-8 bytes.
SPANS_TYPE = "array<struct<start: long, end: long>>"

CHUNK_BYTES = 2 * 2**20


def row_key() -> Column:
    """Build a document join key from `doc_id` and a hash of `text`.

    Works with null or duplicate ids, since only identical documents share a key.
    """
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("row_key")


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about `chunk_bytes` of data in `column`. Rows are never split."""
    for batch in batches:
        values = batch[column]
        if pa.types.is_list(values.type):
            offsets = values.offsets.to_numpy() * np.int64(
                values.type.value_type.byte_width
            )
        else:
            _, offsets = flatten_bytes(values)
        starts, _ = runs(offsets[:-1] // chunk_bytes)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str | StructType,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields lists of columns, which are converted to `schema`."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused and would otherwise hold their peak memory in later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def annotate(
    df: DataFrame,
    input_cols: Sequence[str],
    annotator: Callable[..., Sequence],
    annotation_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns defined by the schema `annotation_ddl`, without a shuffle.

    `annotator` receives `input_cols` as Arrow arrays, in chunks holding about `chunk_bytes` of the
    first column, and returns one array or list per annotation column.
    """
    annotation_schema = StructType.fromDDL(annotation_ddl)
    passthrough_cols = df.drop(*annotation_schema.names).columns
    selected_cols = list(dict.fromkeys([*passthrough_cols, *input_cols]))
    aliases = {name: f"column_{i}" for i, name in enumerate(selected_cols)}
    input_df = df.select(
        *[F.col(quoted(name)).alias(aliases[name]) for name in selected_cols]
    )

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in iter_chunks(batches, aliases[input_cols[0]], chunk_bytes):
            yield [
                *chunk.columns[: len(passthrough_cols)],
                *annotator(*[chunk[aliases[name]] for name in input_cols]),
            ]

    output_schema = StructType(
        [*input_df.schema.fields[: len(passthrough_cols)], *annotation_schema]
    ).toNullable()
    return map_batches(input_df, annotate_batches, output_schema).toDF(
        *passthrough_cols, *annotation_schema.names
    )


def join_annotations(
    docs: DataFrame, doc_annotations: DataFrame | SizedFrame
) -> DataFrame:
    """Left join `doc_annotations`, which must have at most one row per `row_key`, onto `docs`.

    The documents are shuffled unless the annotations are a `SizedFrame` small enough to broadcast.
    """
    is_sized = isinstance(doc_annotations, SizedFrame)
    annotation_cols = (
        (doc_annotations.rows if is_sized else doc_annotations).drop("row_key").columns
    )
    passthrough_cols = [quoted(name) for name in docs.drop(*annotation_cols).columns]
    keyed_df = docs.select(row_key(), F.struct(*passthrough_cols).alias("document"))
    join_func = join_lookup if is_sized else join_salted
    return join_func(keyed_df, doc_annotations, ["row_key"], "left").select(
        "document.*", *annotation_cols
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if a lambda in `func` reuses it."""
    return F.transform(F.array(value), lambda x: func(x))[0]
