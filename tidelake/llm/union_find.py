"""Connected components using a distributed union-find, with parent pointers stored as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelake.operators.joins import join_lookup
from tidelake.scratch import SizedFrame, Scratch


def find_connected_components(edges: SizedFrame, scratch: Scratch) -> SizedFrame:
    """Reduce `edges`, each from an `id` to a smaller `root`, to a flat forest of the same schema.

    In the result, each id points to the smallest id in its component, which has no row of its own.
    Each iteration unions every node's parents and applies path halving, so the iteration count is
    logarithmic in the length of the longest path. No task needs to hold all of a node's edges.
    """
    while edges.count:
        min_parents = edges.reduced_to(
            edges.rows.groupBy("id").agg(F.min("root").alias("lowest"))
        )
        needs_union = F.col("root") != F.col("lowest")
        merged = join_lookup(edges.rows, min_parents, ["id"]).select(
            F.when(needs_union, F.col("root")).otherwise(F.col("id")).alias("child"),
            F.col("lowest").alias("id"),
            needs_union.alias("moved"),
        )
        parents = edges.rows.select(F.col("root").alias("id"))
        compressed = (
            join_lookup(merged, min_parents, ["id"], "left", keys_like=parents)
            .groupBy("child", F.coalesce("lowest", "id").alias("root"))
            .agg(F.bool_or(F.col("moved") | F.isnotnull("lowest")).alias("moved"))
            .withColumnRenamed("child", "id")
        )
        edges = scratch.save(compressed, moved=F.count_if("moved"))
        if not edges.totals["moved"]:
            break
    return edges.reduced_to(edges.rows.select("id", "root"))


def with_root(df: DataFrame, forest: SizedFrame) -> DataFrame:
    """Add a `root` column identifying the connected component of each row's `id`."""
    return join_lookup(df, forest, ["id"], "left").withColumn(
        "root", F.coalesce("root", "id")
    )
