"""Partitioning of the candidate groups of a similarity join into tiles of bounded weight.

Each group member is a row of ``hub`` (the group key), ``node``, ``n_shingles``, ``weight`` and ``reach`` (the size of
the largest member it can match in that group). The smaller member of a matching pair therefore has
``reach >= n_shingles``; such a member is called an anchor. Texts that share a long passage but differ too much
elsewhere are not anchors and are never compared with each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oresift.operators.relational import skew_join

_SIZE_KEY = ["hub", "inside", "n_shingles"]
_SIZE_REACH_KEY = [*_SIZE_KEY, "reach"]


def _filter_anchors(members: DataFrame) -> DataFrame:
    return members.filter(F.col("reach") >= F.col("n_shingles"))


def _node_bucket(n_buckets_col: str, *salt_cols: str) -> Column:
    return F.pmod(F.xxhash64("node", *salt_cols), F.col(n_buckets_col))


def prune_by_size(members: DataFrame) -> DataFrame:
    """Drop the members ruled out by the minimum size and maximum ``reach`` of their group's anchors."""
    bounds = (
        _filter_anchors(members)
        .groupBy("hub")
        .agg(F.min("n_shingles").alias("least"), F.max("reach").alias("most"))
    )
    can_match = (F.col("reach") >= F.col("least")) & (
        F.col("n_shingles") <= F.col("most")
    )
    return skew_join(members, bounds, "hub").filter(can_match).select(members.columns)


def with_block_counts(members: DataFrame, tile_weight: int) -> DataFrame:
    """Add ``n_blocks``, the number of tiles needed to hold each member's group."""
    block_counts = members.groupBy("hub").agg(
        F.ceil(F.sum("weight") / tile_weight).alias("n_blocks")
    )
    return skew_join(members, block_counts, "hub")


def assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Assign a small group to one ``tile``. Hash-partition a large one twice to connect components across blocks."""
    replicated = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(1), F.least("n_blocks", F.lit(2))))
    )
    return replicated.select(
        F.xxhash64("hub", "deal", _node_bucket("n_blocks", "hub", "deal")).alias(
            "tile"
        ),
        "node",
        "weight",
    )


def find_unresolved_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return members of large groups that still span several components; ``inside`` flags the largest by weight."""
    large_groups = skew_join(
        members.filter(F.col("n_blocks") > 1), roots, "node", "left"
    )
    large_groups = large_groups.withColumn("root", F.coalesce("root", "node"))
    components = large_groups.groupBy("hub", "root").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = components.groupBy("hub").agg(
        F.max(F.struct("weight", "root")).alias("main"), F.count("*").alias("n_classes")
    )
    large_groups = skew_join(
        large_groups, largest_components.filter(F.col("n_classes") > 1), "hub"
    )
    return large_groups.withColumn(
        "inside", F.col("root") == F.col("main.root")
    ).select(*_SIZE_REACH_KEY, "node", "weight")


def _assign_size_buckets(
    members: DataFrame, tile_weight: int
) -> tuple[DataFrame, DataFrame]:
    """Return each anchor's size bucket (``shelf``) and the buckets each member probes for smaller candidates.

    A group's anchors inside and outside its largest component are separately range-partitioned by size. The running
    total uses one row per distinct size, so the window step does not grow with the number of texts.
    """

    def to_bucket_index(position: Column) -> Column:
        return F.call_function("div", position, F.lit(tile_weight))

    anchors = _filter_anchors(members)
    size_totals = anchors.groupBy(*_SIZE_KEY).agg(
        F.sum("weight").alias("total"), F.max("reach").alias("most")
    )
    size_totals = size_totals.withColumn(
        "end",
        F.sum("total").over(Window.partitionBy("hub", "inside").orderBy("n_shingles")),
    )
    bucket_index = to_bucket_index(F.col("end") - 1 - _node_bucket("total", "hub"))
    bucketed_anchors = skew_join(anchors, size_totals, _SIZE_KEY).withColumn(
        "shelf", F.xxhash64("hub", "inside", bucket_index)
    )

    candidate_sizes = size_totals.withColumnsRenamed(
        {"inside": "line", "n_shingles": "size"}
    )
    can_match = (F.col("size") <= F.least("n_shingles", "reach")) & (
        F.col("n_shingles") <= F.col("most")
    )
    probe_ranges = skew_join(
        members.select(_SIZE_REACH_KEY).distinct(), candidate_sizes, "hub"
    )
    probe_ranges = probe_ranges.filter(
        can_match & ~(F.col("inside") & F.col("line"))
    ).groupBy(*_SIZE_REACH_KEY, "line")
    probe_ranges = probe_ranges.agg(
        F.min(F.col("end") - F.col("total")).alias("start"), F.max("end").alias("end")
    )
    probe_indices = F.explode(
        F.sequence(to_bucket_index(F.col("start")), to_bucket_index(F.col("end") - 1))
    )
    probes = skew_join(members, probe_ranges, _SIZE_REACH_KEY).withColumn(
        "place", probe_indices
    )
    probes = probes.withColumn("shelf", F.xxhash64("hub", "line", "place"))
    return bucketed_anchors.select("shelf", "node", "weight"), probes.select(
        "shelf", "node", "weight"
    )


def assign_final_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Tile the output of :func:`find_unresolved_groups` so each candidate pair shares a tile unless both are ``inside``."""
    bucketed_anchors, probes = _assign_size_buckets(members, tile_weight)
    salt_counts = probes.groupBy("shelf").agg(
        F.ceil(F.sum("weight") / tile_weight).alias("n_turns")
    )
    salt_counts = salt_counts.join(bucketed_anchors.select("shelf").distinct(), "shelf")
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_turns") - 1))
    replicated_anchors = skew_join(bucketed_anchors, salt_counts, "shelf").withColumn(
        "turn", all_salts
    )
    salted_probes = skew_join(probes, salt_counts, "shelf").withColumn(
        "turn", _node_bucket("n_turns", "shelf")
    )
    return (
        replicated_anchors.union(salted_probes)
        .select(F.xxhash64("shelf", "turn").alias("tile"), "node", "weight")
        .distinct()
    )
