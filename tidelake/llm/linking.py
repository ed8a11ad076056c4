"""Cluster similar sets from their LSH band signatures, using only DataFrame operations.

Two sets that share a band are candidates. One bucket may hold a third of the corpus, so its pairs
are never fully enumerated. Connected components only need the edges between different components:

1. Compare each set with its most central candidate. This merges most near-duplicate clusters with
   one comparison per member.
2. Where many sets remain outside their bucket's largest component, e.g. because they only share a
   passage, reindex the sets by their rarest shingles. This is positional prefix filtering
   (Xiao et al., 2008), which has no false negatives. Repeat step 1 on the new buckets.
3. Compare the sets still outside the largest component with every possible match in their bucket.
   Two sets that were both reindexed are compared only in their new buckets.

Every match is verified on the full sets, and no match between candidates is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelake.llm.union_find import find_connected_components, with_root
from tidelake.operators.frames import union_by_name
from tidelake.operators.joins import check_broadcast_size, join_lookup, join_salted
from tidelake.scratch import SizedFrame, Scratch
from tidelake.workspace import get_parallelism

# Outsiders are members outside their bucket's largest component. Up to this many, comparing them
# with the whole bucket is cheaper than reindexing.
_OUTSIDER_THRESHOLD = 8
_BLOCK_MEMBERS = 256
# Above this many members in one bucket, it is cheaper to sort a component's common shingles once.
_LARGE_CLUSTER_SIZE = 100


@dataclass(frozen=True)
class Similarity:
    """Match criterion: two sets match if their Jaccard similarity is at least `percent` / 100.

    `shingles` converts an item's stored content to an array of longs, which may contain duplicates.
    """

    percent: int
    shingles: Callable[[Column], Column] = lambda content: content

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError(
                f"expected a similarity of 1 to 100 percent, got {self.percent}"
            )

    def set_of(self, column_name: str) -> Column:
        return F.array_distinct(self.shingles(F.col(column_name)))


def find_candidates(
    signatures: DataFrame, scratch: Scratch, passes: int = 1
) -> SizedFrame:
    """Return one row per `bucket` and `id`, for buckets with more than one member.

    `signatures` has a unique `id`, its occurrence count `copies`, and `bands`, one hash per band.
    For short items, the bands are larger than the content, so they can be processed in several
    `passes`. Each pass releases its shuffle files before the next one starts.
    """
    width = f"int(ceil(size(bands) / {passes}))"
    parts = []
    for i in range(passes):
        bands = F.expr(
            f"slice(bands, {i} * {width} + 1, {width})" if passes > 1 else "bands"
        )
        entries = signatures.select("id", "copies", F.explode(bands).alias("bucket"))
        shared_buckets = scratch.save(
            entries.groupBy("bucket").count().filter("count > 1")
        )
        members = join_lookup(entries, shared_buckets, ["bucket"])
        parts.append(members if i == passes - 1 else scratch.save(members).rows)
    # In a near-duplicate cluster, the original collides with more members than any variant does.
    centrality = F.sum("count").over(Window.partitionBy("id")) + F.col("copies")
    return scratch.save(
        union_by_name(parts).select("bucket", "id", centrality.alias("merit"))
    )


def cluster_candidates(
    candidates: SizedFrame,
    contents: DataFrame,
    similarity: Similarity,
    scratch: Scratch,
) -> SizedFrame:
    """Cluster matching `candidates` into connected components and return the union-find forest.

    `contents` has one row per candidate id, with its `content` and the `size` of its shingle set.
    """
    builder = _ComponentBuilder(contents, similarity, scratch)
    if not candidates.count:
        return builder.forest
    # `reach` is the size of the largest set that a member could match in its bucket.
    max_match_size = F.expr(f"100 * size div {similarity.percent}").alias("reach")
    sizes = scratch.save(contents.select("id", "size", max_match_size))
    deduplicated_df = _deduplicate_buckets(candidates.rows, scratch)
    members = scratch.save(
        join_lookup(deduplicated_df, sizes, ["id"], keys_like=candidates.rows)
    )
    builder.compare(_pair_with_best_member(members, scratch))

    members = builder.unsettled(members)
    needs_reindex = F.col("n_outsiders") > _OUTSIDER_THRESHOLD
    remaining = members.rows.filter(~needs_reindex).withColumn(
        "is_refiled", F.lit(False)
    )
    if members.count and members.totals["most_outsiders"] > _OUTSIDER_THRESHOLD:
        to_reindex = members.rows.filter(needs_reindex)
        reindexed = builder.file_by_rare_shingles(to_reindex)
        builder.compare(_pair_with_best_member(reindexed, scratch))
        reindex_flags = to_reindex.selectExpr("id", "true AS is_refiled").distinct()
        reindex_flags = _measure_summary(reindex_flags, members, scratch)
        remaining = join_lookup(
            remaining.drop("is_refiled"), reindex_flags, ["id"], "left"
        )
        remaining = union_by_name(
            [remaining, builder.unsettled(reindexed).rows]
        ).fillna({"is_refiled": False})
    if members.count:
        builder.compare(_pair_across_components(remaining))
    return builder.forest


class _ComponentBuilder:
    """Build connected components incrementally by verifying candidate pairs."""

    def __init__(
        self, contents: DataFrame, similarity: Similarity, scratch: Scratch
    ) -> None:
        self._contents = contents
        self._similarity = similarity
        self._scratch = scratch
        self._rejected: list[SizedFrame] = []
        self.forest = SizedFrame(contents.selectExpr("id", "id AS root").limit(0), 0, 0)

    def compare(self, pairs: DataFrame) -> None:
        """Verify each (`id`, `other`) pair on the full sets and merge the components of matches."""
        pairs = pairs.selectExpr(
            "greatest(id, other) AS id", "least(id, other) AS root"
        )
        for rejected in self._rejected:
            pairs = join_lookup(pairs, rejected, ["id", "root"], "anti")
        pairs = self._scratch.save(pairs.distinct())
        if not pairs.count:
            return

        joined_df, can_broadcast = check_broadcast_size(pairs)
        for key in ("id", "root"):
            contents = self._contents.selectExpr(
                f"id AS {key}", f"content AS of_{key}", f"size AS size_of_{key}"
            )
            if can_broadcast:
                contents = contents.join(
                    F.broadcast(pairs.rows.select(key)), key, "semi"
                )
            joined_df = join_salted(joined_df, contents, [key], keys_like=pairs.rows)
        shingles = self._similarity.shingles
        union_size = F.size(
            F.array_union(shingles(F.col("of_id")), shingles(F.col("of_root")))
        )
        # No need to build the intersection: its size is the sum of the sizes minus the union size.
        total_size = F.col("size_of_id") + F.col("size_of_root")
        is_match = 100 * total_size >= (
            100 + self._similarity.percent
        ) * union_size.cast("long")
        results = joined_df.select("id", "root", is_match.alias("linked"))
        results = self._scratch.save(results, links=F.count_if("linked"))

        self._rejected.append(
            results.reduced_to(results.rows.filter("NOT linked").drop("linked"))
        )
        if results.totals["links"]:
            edges = self.forest.rows.unionByName(
                results.rows.filter("linked").drop("linked")
            )
            self.forest = find_connected_components(
                self._scratch.save(edges), self._scratch
            )

    def unsettled(self, members: SizedFrame) -> SizedFrame:
        """Return the members that could still match in buckets spanning multiple components."""
        labeled_df = with_root(
            members.rows.select("bucket", "id", "size", "reach"), self.forest
        )
        size_bounds = [
            F.min("smallest").alias("smallest"),
            F.max("furthest").alias("furthest"),
        ]
        bucket_stats = (
            labeled_df.withColumnsRenamed({"size": "smallest", "reach": "furthest"})
            .groupBy("bucket", "root")
            .agg(F.count("*").alias("n"), *size_bounds)
            .groupBy("bucket")
            .agg(
                F.max(F.struct("n", "root"))["root"].alias("main_root"),
                F.sum("n").alias("n_members"),
                (F.sum("n") - F.max("n")).alias("n_outsiders"),
                *size_bounds,
            )
            .filter("n_outsiders > 0")
        )
        bucket_stats = _measure_summary(bucket_stats, members, self._scratch)
        eligible_df = (
            join_lookup(labeled_df, bucket_stats, ["bucket"], keys_like=members.rows)
            .filter(_passes_size_filter("smallest", "furthest"))
            .drop("smallest", "furthest")
        )
        return self._scratch.save(eligible_df, most_outsiders=F.max("n_outsiders"))

    def file_by_rare_shingles(self, members: DataFrame) -> SizedFrame:
        """Reindex by rare shingles so that any similar sets in different components share a bucket.

        Shingles found in multiple components are ranked by descending frequency. The overlap of two
        sets is at most the rank (`place`), in either set, of their rarest shared shingle. So there
        is no need to index a set by shingles whose rank is below the minimum overlap for a match.
        """
        percent = self._similarity.percent
        cluster = F.struct(
            (F.col("n_members") - F.col("n_outsiders")).alias("n"), "main_root"
        )
        reference_id = F.max(F.when(cluster["n"] > _LARGE_CLUSTER_SIZE, cluster))[
            "main_root"
        ].alias("model")
        items = self._scratch.save(
            members.groupBy("id", "root").agg(reference_id).join(self._contents, "id"),
            modelled=F.count("model"),
        )
        shingle_sets = (
            items.rows.repartition(get_parallelism(members.sparkSession))
            .withColumn("content", self._similarity.set_of("content"))
            .withColumn("skipped", F.lit(0))
        )
        shared_shingles = self._scratch.save(
            _explode_shingles(shingle_sets)
            .groupBy("bucket")
            .agg(
                F.count("*").alias("holders"),
                (F.min("root") < F.max("root")).alias("shared"),
            )
            .filter("shared")
            .drop("shared")
        )
        if items.totals["modelled"]:
            shingle_sets = self._skip_common_shingles(
                shingle_sets, items, shared_shingles
            )
        rank_window = Window.partitionBy("id").orderBy(F.desc("holders"), "bucket")
        return self._scratch.save(
            join_lookup(_explode_shingles(shingle_sets), shared_shingles, ["bucket"])
            .withColumn(
                "place",
                F.row_number().over(rank_window).cast("long") + F.col("skipped"),
            )
            .filter(f"100 * place >= {percent} * size")
            .withColumn(
                "reach", F.expr(f"{100 + percent} * place div {percent} - size")
            )
            .selectExpr(
                "bucket", "id", "root", "size", "reach", "reach - size AS merit"
            )
        )

    def _skip_common_shingles(
        self, shingle_sets: DataFrame, items: SizedFrame, shared_shingles: SizedFrame
    ) -> DataFrame:
        """Prune common shingles from sets bucketed with a large cluster to avoid re-sorting them.

        The shingles of one reference member (`model`) are sorted once. In another set, their ranks
        can grow by at most the number of shingles the reference lacks. Those whose rank would still
        be below the cutoff are dropped and counted in `skipped`, leaving relevant ranks unchanged.
        """
        references = (
            items.rows.select(F.col("model").alias("id"))
            .distinct()
            .join(self._contents, "id")
        )
        shingles = references.select(
            "id", F.explode(self._similarity.set_of("content")).alias("bucket")
        )
        by_frequency = F.sort_array(
            F.collect_list(F.struct(-F.col("holders"), "bucket"))
        )["bucket"]
        orderings = self._scratch.save(
            join_lookup(shingles, shared_shingles, ["bucket"])
            .groupBy(F.col("id").alias("model"))
            .agg(by_frequency.alias("ordered"))
        )
        max_prunable_rank = F.expr(f"({self._similarity.percent} * size - 1) div 100")
        n_extra = F.col("size") - F.size("ordered")
        return (
            join_lookup(
                shingle_sets, orderings, ["model"], "left", keys_like=items.rows
            )
            .withColumn(
                "ordered",
                F.array_intersect(F.coalesce("ordered", F.array()), "content"),
            )
            .withColumn(
                "skipped", F.greatest(F.lit(0), max_prunable_rank - n_extra).cast("int")
            )
            .withColumn(
                "content", F.array_except("content", F.slice("ordered", 1, "skipped"))
            )
        )


def _deduplicate_buckets(candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep one bucket per distinct set of members, since near-duplicates share most bands."""
    membership_key = [
        F.min("id").alias("lowest"),
        F.bit_xor(F.xxhash64("id")).alias("digest"),
    ]
    unique_buckets = scratch.save(
        candidates.groupBy("bucket")
        .agg(*membership_key)
        .groupBy("lowest", "digest")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    return join_lookup(candidates, unique_buckets, ["bucket"], "semi")


def _measure_summary(
    summary: DataFrame, members: SizedFrame, scratch: Scratch
) -> SizedFrame:
    """Measure a per-bucket or per-id summary, which may be broadcastable when `members` is not."""
    _, can_broadcast = check_broadcast_size(members)
    return members.reduced_to(summary) if can_broadcast else scratch.save(summary)


def _explode_shingles(df: DataFrame) -> DataFrame:
    return df.select(
        "id", "root", "size", "skipped", F.explode_outer("content").alias("bucket")
    )


def _passes_size_filter(other_size: str, other_max_match_size: str) -> Column:
    """Check whether two sets are close enough in size to meet the similarity threshold."""
    return F.expr(f"size <= {other_max_match_size} AND {other_size} <= reach")


def _pair_with_best_member(members: SizedFrame, scratch: Scratch) -> DataFrame:
    """Pair each id with one `other`: its eligible bucket leader with the highest `merit` score."""
    df = members.rows
    df = df if "root" in df.columns else df.withColumn("root", F.col("id"))
    leader = F.max(F.struct("merit", "id", "root", "size", "reach")).alias("leader")
    leaders = _measure_summary(df.groupBy("bucket").agg(leader), members, scratch)
    return (
        join_lookup(df, leaders, ["bucket"])
        .filter("root <> leader.root")
        .filter(_passes_size_filter("leader.size", "leader.reach"))
        .groupBy("id")
        .agg(F.max("leader")["id"].alias("other"))
    )


def _pair_across_components(members: DataFrame) -> DataFrame:
    """Generate cross-component pairs within each bucket, splitting the self-join into blocks."""
    n_blocks = F.ceil(F.col("n_members") / _BLOCK_MEMBERS)
    left_df = members.filter("root != main_root").withColumn(
        "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    right_df = members.select(
        "bucket",
        F.pmod(F.xxhash64("id"), n_blocks).alias("block"),
        F.struct("id", "root", "size", "reach", "is_refiled").alias("other"),
    )
    return (
        left_df.join(right_df, ["bucket", "block"])
        .filter("other.root = main_root OR other.root < root")
        .filter("NOT (is_refiled AND other.is_refiled)")
        .filter(_passes_size_filter("other.size", "other.reach"))
        .select("id", F.col("other.id").alias("other"))
    )
