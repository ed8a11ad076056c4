"""Ordered window functions over groups that are too large for one task.

`Window.partitionBy(group).orderBy(order)` sorts each group in a single task. `SlicedWindow` gives
the same results but distributes the work evenly, regardless of skew:

1. Sample the `(group, order)` keys to choose boundaries (`cuts`) for range partitions (slices) of
   roughly equal size.
2. For the few groups that span a boundary, aggregate each slice to one summary row, map-side.
3. Run a window over the summaries to compute each slice's carry: the result from the other slices.
4. Run an ordinary window on each slice in its own task and merge the result with that carry.

The rows are shuffled once. Unlike with `repartitionByRange`, the boundaries are literals in the
plan, so steps 2 and 4 and all retries use the same ones. A poor sample only affects load balance.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tidelake.functions.times import JSON_TIME_FORMATS
from tidelake.workspace import get_parallelism

MIN_SLICES = 8
MAX_SLICES = 32_768
_MIN_ROWS_PER_SLICE = 20_000
_MAX_ROWS_PER_SLICE = 1_000_000
_SAMPLES_PER_SLICE = 100
_MAX_SAMPLES = 400_000

_SLICE_COLUMN = "_slice"
_SORT_KEY_COLUMN = "_slice_key"


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per slice and then merged.

    Attributes:
        value: The input expression.
        over: Applies the function to a column over a window of rows or slice summaries.
        summarize: Aggregates a slice's values, given the rows' sort key.
        merge: Combines the result within a slice with the carry from the other slices.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def _earlier(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: Column) -> Scan:
    """Return the running sum over the group's preceding rows, or 0 for the first row."""
    return Scan(
        value,
        over=lambda column, window: F.sum(column).over(_earlier(window)),
        summarize=lambda key: F.sum(value),
        merge=lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry),
    )


def rows_before() -> Scan:
    """Return the zero-based row number within the group."""
    return sum_before(F.lit(1))


def max_before(value: Column) -> Scan:
    """Return the running maximum over the group's preceding rows."""
    return Scan(
        value,
        over=lambda column, window: F.max(column).over(_earlier(window)),
        summarize=lambda key: F.max(value),
        merge=F.greatest,
    )


def last_before(value: Column) -> Scan:
    """Return the last non-null value among the group's preceding rows."""
    return Scan(
        value,
        over=lambda column, window: F.last(column, ignorenulls=True).over(
            _earlier(window)
        ),
        summarize=lambda key: F.max_by(value, F.when(value.isNotNull(), key)),
        merge=F.coalesce,
    )


def next_value(value: Column) -> Scan:
    """Return the value in the group's next row, or null for its last. `value` must be non-null."""
    return Scan(
        value,
        over=lambda column, window: F.lead(column).over(window),
        summarize=lambda key: F.min_by(value, key),
        merge=F.coalesce,
    )


@dataclass(frozen=True)
class SlicedWindow:
    """An ascending, nulls-first window that range-partitions large groups across tasks.

    Rows that tie on all group and order columns land in the same slice, so either end `order` with
    a unique column or aggregate tied rows first.
    """

    group: list[str]
    order: list[str]
    key_type: StructType
    cuts: list[str]
    cut_group_hashes: list[int]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        group_cols: Sequence[str],
        order_cols: Sequence[str],
        row_count: int | None = None,
    ) -> SlicedWindow:
        """Choose slice boundaries from a bounded sample of keys. Larger inputs get more slices.

        `rows` need not be the DataFrame scanned later; a cheaper one with a similar key
        distribution also works. Pass `row_count`, if known, to avoid an extra pass over the data.
        """
        keys = rows.select(*group_cols, *order_cols)
        key_type = keys.schema.toNullable()
        row_count = keys.count() if row_count is None else row_count
        n_slices = _slice_count(row_count, get_parallelism(rows.sparkSession))
        sample_size = min(n_slices * _SAMPLES_PER_SLICE, _MAX_SAMPLES)
        key_json = F.to_json(F.struct("*"), JSON_TIME_FORMATS)
        parsed_key = F.from_json(key_json, key_type, JSON_TIME_FORMATS)
        # Limit before sorting to sort only once. The reverse order would take one merge per task.
        sample = (
            keys.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
            .limit(2 * sample_size)
            .orderBy(*group_cols, *order_cols)
            .select(key_json, _group_hash([parsed_key[name] for name in group_cols]))
            .collect()
        )
        step = max(1, math.ceil(len(sample) / n_slices))
        bounds = dict(map(tuple, sample[step::step]))
        return cls(
            list(group_cols),
            list(order_cols),
            key_type,
            list(bounds),
            sorted(set(bounds.values())),
        )

    def scan(self, rows: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan. `rows` is read twice, so it must be deterministic."""
        sliced = self._with_slice(rows)
        local_results = self._by_slice(sliced).withColumns(
            {
                name: scan.over(scan.value, self.within_slice)
                for name, scan in scans.items()
            }
        )
        merged = self._join_carry(
            local_results, self._carries(sliced, scans)
        ).withColumns(
            {
                name: scan.merge(F.col(name), F.col(_carry_column_name(name)))
                for name, scan in scans.items()
            }
        )
        return merged.drop(_SLICE_COLUMN, *map(_carry_column_name, scans))

    def head(self, rows: DataFrame, limit: Column, index_col: str) -> DataFrame:
        """Return the first `limit` rows per group, with a zero-based row number in `index_col`.

        Slices beyond the limit are filtered out before the shuffle.
        """
        sliced = self._with_slice(rows)
        slice_offset = F.zeroifnull(F.col(_carry_column_name(index_col)))
        with_offsets = self._join_carry(
            sliced, self._carries(sliced, {index_col: rows_before()})
        )
        return (
            self._by_slice(with_offsets.filter(slice_offset < limit))
            .withColumn(
                index_col, slice_offset + F.row_number().over(self.within_slice) - 1
            )
            .filter(F.col(index_col) < limit)
            .drop(_SLICE_COLUMN, _carry_column_name(index_col))
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition by slice, for window functions over `within_slice` that need no carry."""
        return self._by_slice(self._with_slice(rows))

    @property
    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE_COLUMN, *self.group).orderBy(*self.order)

    @property
    def _key(self) -> Column:
        return F.struct(*self.group, *self.order)

    def _by_slice(self, sliced: DataFrame) -> DataFrame:
        return sliced.repartitionById(len(self.cuts) + 1, _SLICE_COLUMN)

    def _carries(self, sliced: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Compute each slice's carry from the other slices, for groups that span a boundary."""
        hashes = ", ".join(f"{value}L" for value in self.cut_group_hashes) or "NULL"
        # One task handles a group's summaries. Without group columns, partition by a constant
        # expression to avoid Spark's unpartitioned window warning.
        summary_window = Window.partitionBy(
            *self.group or [F.col(_SLICE_COLUMN) >= 0]
        ).orderBy(_SLICE_COLUMN)
        return (
            sliced.withColumn("_group_hash", _group_hash(self.group))
            .filter(f"_group_hash IN ({hashes})")
            .groupBy(_SLICE_COLUMN, *self.group)
            .agg(
                *[scan.summarize(self._key).alias(name) for name, scan in scans.items()]
            )
            .withColumns(
                {
                    name: scan.over(F.col(name), summary_window)
                    for name, scan in scans.items()
                }
            )
        )

    def _join_carry(self, sliced: DataFrame, carries: DataFrame) -> DataFrame:
        join_keys = [_SLICE_COLUMN, *self.group]
        # Safe to broadcast: a group with k boundaries spans k + 1 slices, so there are fewer than
        # 2 * MAX_SLICES carry rows.
        lookup = F.broadcast(carries.toDF(*map(_carry_column_name, carries.columns)))
        joined = sliced.join(
            lookup,
            [F.equal_null(name, _carry_column_name(name)) for name in join_keys],
            "left",
        )
        return joined.drop(*map(_carry_column_name, join_keys))

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice ID: the number of boundaries at or below its sort key.

        Uses binary search, with one projection per bit of the ID.
        """
        rows = rows.withColumns({_SORT_KEY_COLUMN: self._key, _SLICE_COLUMN: F.lit(0)})
        expected_type = self.key_type.simpleString()
        actual_type = rows.schema[_SORT_KEY_COLUMN].dataType.simpleString()
        if actual_type != expected_type:
            raise TypeError(f"fitted to {expected_type} but given {actual_type}")
        sort_key = F.col(_SORT_KEY_COLUMN)
        node_index = F.col(_SLICE_COLUMN)
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
            pivot_array = F.from_json(
                F.lit(f"[{','.join(pivots)}]"),
                ArrayType(self.key_type),
                JSON_TIME_FORMATS,
            )
            branch = F.when(F.get(pivot_array, node_index) <= sort_key, 1).otherwise(0)
            rows = rows.withColumn(_SLICE_COLUMN, node_index * 2 + branch)
        return rows.drop(_SORT_KEY_COLUMN)


def scan_in_order(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], **scans: Scan
) -> DataFrame:
    """Fit a `SlicedWindow` to `rows` and apply `scans`. Materialize expensive inputs first."""
    return SlicedWindow.fit(rows, group_cols, order_cols).scan(rows, **scans)


def _carry_column_name(name: str) -> str:
    return f"_carry_{name}"


def _group_hash(group_cols: Sequence[Column | str]) -> Column:
    return F.xxhash64(F.lit(0), *group_cols)


def _slice_count(row_count: int, parallelism: int) -> int:
    effective_parallelism = min(parallelism, row_count // _MIN_ROWS_PER_SLICE)
    return min(
        MAX_SLICES,
        max(MIN_SLICES, effective_parallelism, row_count // _MAX_ROWS_PER_SLICE),
    )
