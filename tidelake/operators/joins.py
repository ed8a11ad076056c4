"""Broadcast and salted joins between a large, possibly skewed table and one of unknown size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.functions.numbers import sum_or_zero
from tidelake.functions.rows import quoted
from tidelake.operators.frames import materialize_if_small, update_where
from tidelake.scratch import SizedFrame
from tidelake.workspace import get_parallelism

BROADCAST_LIMIT_SETTING = "spark.tidelake.maxBroadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 32 * 2**20
_ROW_OVERHEAD_BYTES = 32

# Only the most frequent keys are salted. Any other key accounts for under 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def broadcast_if_small(df: DataFrame | SizedFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough; otherwise leave it to a shuffle join."""
    df, can_broadcast = check_broadcast_size(df)
    return F.broadcast(df) if can_broadcast else df


def check_broadcast_size(df: DataFrame | SizedFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame and whether it is small enough to broadcast.

    The size is measured because Spark's estimates can be very inaccurate.
    """
    if isinstance(df, SizedFrame):
        df, n_bytes = df.rows, df.n_bytes
    else:
        df = materialize_if_small(df)
        if df.isLocal():
            return df, True
        row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES
        (n_bytes,) = df.agg(sum_or_zero(row_bytes)).first()
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return df, n_bytes <= int(max_bytes)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame | SizedFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a `lookup` table that has few rows per join key.

    `how` may be `inner`, `left`, `semi` or `anti`. A small lookup is broadcast; a larger one falls
    back to `join_salted`.
    """
    lookup, can_broadcast = check_broadcast_size(lookup)
    if can_broadcast:
        return rows.join(F.broadcast(lookup), list(on), how)
    return join_salted(rows, lookup, on, how, keys_like)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Like `join_lookup`, but always use a salted shuffle join, for lookups that grow with `rows`.

    Hot keys are detected in one pass over `rows`, or over `keys_like` if given: a cheaper DataFrame
    with a similar key distribution. Rows with a hot key are spread across several tasks, and the
    matching lookup rows are replicated to each. Adaptive query execution alone would miss the skew
    when a hot key's rows compress well or the lookup is already partitioned by the join key.
    """
    n_buckets = _salt_bucket_counts(rows if keys_like is None else keys_like, on)
    # Salting by partition ID spreads even duplicate rows and is stable across task retries.
    salted = rows.withColumn("_salt", F.spark_partition_id() % n_buckets)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def _salt_bucket_counts(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return each key's salt bucket count, sized so no bucket exceeds half an average task."""
    key_hash = f"xxhash64({', '.join(f'string({quoted(name)})' for name in on)})"
    n_rows, top_keys = rows.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {_MAX_HOT_KEYS})"
    ).first()
    bucket_size = n_rows // (2 * get_parallelism(rows.sparkSession)) + 1
    hot_keys = {
        f"{value}L": math.ceil(n / bucket_size)
        for value, n in top_keys
        if n > bucket_size
    }
    if not hot_keys:
        return F.lit(1)
    map_entries = ", ".join(f"{value}, {n}" for value, n in hot_keys.items())
    return F.expr(
        f"if({key_hash} IN ({', '.join(hot_keys)}), map({map_entries})[{key_hash}], 1)"
    )


def find_missing_rows(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Anti-join already distinct `rows` to `existing`, which isn't shuffled if `rows` is small."""
    rows, can_broadcast = check_broadcast_size(rows)
    if can_broadcast:
        existing = existing.join(F.broadcast(rows), rows.columns, "semi")
    return rows.join(existing, rows.columns, "anti")


def update_matching(
    rows: DataFrame, changes: DataFrame, on: Sequence[str], **values: Column | str
) -> DataFrame:
    """Update columns in the rows that match `changes`, which must be unique on the join key.

    Expressions in `values` can reference the matched row's non-key columns as fields of the
    `change` struct.
    """
    change = F.struct(F.lit(True).alias("matched"), *changes.drop(*on).columns).alias(
        "change"
    )
    joined = join_lookup(rows, changes.select(*on, change), on, "left")
    return update_where(joined, F.isnotnull("change"), **values).select(*rows.columns)
