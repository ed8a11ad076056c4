"""Resolve parent chains to their roots by pointer jumping.

A *path* records the traversal so far from a `node`: it reaches `last` in `depth` hops and
continues at `next`. A terminated path has a non-null `state` and a null `next`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelake.operators.joins import join_lookup
from tidelake.operators.windows import SlicedWindow
from tidelake.scratch import SizedFrame, Scratch

# With h hops per pass, path length grows by a factor of h + 1 per materialized table.
_HOPS_PER_PASS = 3

_INITIAL_STATE_EXPR = "if(next IS NULL, 'complete', NULL) AS state"


def resolve_parent_chains(
    edges: DataFrame, node_col: str, parent_col: str, mostly_within: Sequence[str] = ()
) -> DataFrame:
    """Follow `parent_col` from every node to the root of its chain, with no depth limit.

    Returns `node_col`, `state`, `root_id` and `depth`. The state is `complete` if the path ends at
    a null parent, `broken` if it references a missing node, and `cycle` if it never terminates.

    `mostly_within` lists grouping columns within which a node's parent is usually the preceding
    node in sort order. A single sort resolves these segments, so only the edges between segments
    need iteration. It is a performance hint and never changes the result.
    """
    edges = edges.select(
        F.col(node_col).alias("node"), F.col(parent_col).alias("next"), *mostly_within
    )
    with Scratch(edges.sparkSession, "walks") as scratch:
        if mostly_within:
            segments = scratch.keep(_resolve_local_segments(edges, mostly_within)).rows
            segment_parents = (
                segments.filter("depth = 0").selectExpr("next AS node").distinct()
            )
            seed_paths = segments.join(segment_parents, "node", "semi")
        else:
            path_exprs = (
                "node",
                "node AS last",
                "0L AS depth",
                "next",
                _INITIAL_STATE_EXPR,
            )
            segments = seed_paths = edges.selectExpr(*path_exprs)
        paths = _extend_paths(
            segments, scratch.keep(_extend_until_converged(seed_paths, scratch)), hops=1
        )
    is_terminated = F.isnotnull("state")
    return paths.select(
        F.col("node").alias(node_col),
        F.coalesce("state", F.lit("cycle")).alias("state"),
        F.when(is_terminated, F.col("last")).alias("root_id"),
        F.when(is_terminated, F.col("depth")).alias("depth"),
    )


def _resolve_local_segments(edges: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Extend each node's path while the parent is the preceding row in the same slice."""
    window = SlicedWindow.fit(edges, group_cols, ["node"])
    slice_window = window.within_slice
    follows_parent = F.col("next") == F.lag("node").over(slice_window)
    segment_start = F.when(
        ~F.col("follows").eqNullSafe(True), F.struct("node", "next", "place")
    )
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        window.spread(edges)
        .withColumns(
            {
                "follows": follows_parent,
                "place": F.row_number().over(slice_window).cast("long"),
            }
        )
        .select(
            "node",
            "place",
            F.last(segment_start, ignorenulls=True).over(running_window).alias("head"),
        )
        .selectExpr(
            "node",
            "head.node AS last",
            "place - head.place AS depth",
            "head.next AS next",
        )
        .selectExpr("*", _INITIAL_STATE_EXPR)
    )


def _extend_until_converged(paths: DataFrame, scratch: Scratch) -> DataFrame:
    """Self-join paths until convergence. The pass count is logarithmic in the longest path.

    A chain has a path of every length, so if a pass terminates none, the rest lead into cycles.
    """
    prev_open_count = None
    while True:
        saved = scratch.save(paths, still_open=F.count_if(F.isnull("state")))
        if saved.totals["still_open"] in (0, prev_open_count):
            return saved.rows
        paths = _extend_paths(saved.rows, saved, _HOPS_PER_PASS)
        prev_open_count = saved.totals["still_open"]


def _extend_paths(paths: DataFrame, known_paths: SizedFrame, hops: int) -> DataFrame:
    """Extend each open path with the known path from its `next` node; mark it broken if missing."""
    suffixes = known_paths.rows.selectExpr(
        "node AS via", "struct(last, depth, next, state) AS onward"
    )
    open_paths = paths.filter("state IS NULL")
    for _ in range(hops):
        open_paths = open_paths.withColumn("via", F.col("next"))
        open_paths = join_lookup(
            open_paths, known_paths.reduced_to(suffixes), ["via"], "left"
        ).selectExpr(
            "node",
            "coalesce(onward.last, last) AS last",
            "depth + coalesce(onward.depth + 1, 0) AS depth",
            "onward.next AS next",
            "coalesce(state, if(onward IS NULL, 'broken', onward.state)) AS state",
        )
    return paths.filter("state IS NOT NULL").union(open_paths)
