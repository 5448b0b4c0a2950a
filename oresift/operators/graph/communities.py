"""Community detection on the user-item graph, used to co-locate densely connected ids in one block.

With hash partitioning and many blocks, nearly every rating crosses blocks, so values are replicated about once per
rating. A few rounds of label propagation find *communities* whose ratings are mostly internal. Communities affect only
partitioning, never results, so ids are shuffled as short hashes, called *nodes*, and collisions are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oresift.operators.ratings import PAIR_KEY
from oresift.operators.relational import skew_join, top_k
from oresift.runtime import materialize

# Items with more ratings carry little community signal and would be too large for one window partition.
_MAX_EDGES = 5_000


def _hashed_edges(ratings: DataFrame) -> DataFrame:
    return ratings.select(*(F.hash(key).alias(key) for key in PAIR_KEY))


def user_communities(ratings: DataFrame, n_items: int = 1_000) -> DataFrame:
    """Return the ``community`` of each user ``node``. Expects one rating per user-item pair.

    Items with over ``_MAX_EDGES`` ratings are ignored, and users who rated only such items get no community. Only a
    user's ``n_items`` most popular remaining items count, and the top one is the user's initial label. Items, and then
    users, adopt the most frequent label among their neighbours. An item skips its own label if possible, and ties go
    to the more popular label, so that labels propagate even over few edges.
    """
    edges = _hashed_edges(ratings)
    n_raters = F.col("count")
    eligible_items = materialize(
        edges.groupBy("item_id").count().filter(n_raters <= _MAX_EDGES), "telling-items"
    )
    label = (F.col("item_id") - F.shiftleft(n_raters, 32)).alias("label")
    top_items = top_k(
        skew_join(edges, eligible_items, "item_id").select("user_id", label),
        ["user_id"],
        ["label"],
        n_items,
    )
    labelled = top_items.withColumn(
        "community", F.min("label").over(Window.partitionBy("user_id"))
    )
    labelled = labelled.withColumn("community", F.nullif("community", "label"))
    mode_label = F.mode("community", True)
    item_community = F.coalesce(
        mode_label.over(Window.partitionBy("label")), F.col("label")
    )
    candidates = labelled.select(
        F.col("user_id").alias("node"), item_community.alias("community")
    )
    return materialize(
        candidates.repartition("node")
        .groupBy("node")
        .agg(mode_label.alias("community")),
        "communities",
    )


def item_communities(ratings: DataFrame, user_labels: DataFrame) -> DataFrame:
    """Return each item ``node`` with the most frequent ``community`` among its raters' :func:`user_communities`."""
    candidates = skew_join(
        _hashed_edges(ratings),
        user_labels.withColumnRenamed("node", "user_id"),
        "user_id",
    )
    votes = candidates.groupBy(F.col("item_id").alias("node"), "community").count()
    return materialize(
        votes.groupBy("node").agg(F.max_by("community", "count").alias("community")),
        "communities",
    )


def with_community(ids: DataFrame, key: str, communities: DataFrame) -> DataFrame:
    """Add a ``community`` column to user or item rows, with null for ids that have none."""
    return (
        ids.withColumn("node", F.hash(key))
        .join(communities, "node", "left")
        .drop("node")
    )
