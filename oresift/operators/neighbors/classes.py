"""Top-k neighbour search when several items have too many raters to enumerate their pairs.

Such items are *hubs*. Users withhold all their hubs from the block search, which then finds exactly the pairs that
also share a non-hub item. Every other pair has only hubs in common, so its similarity depends only on the two users'
*equivalence classes*: their hub ratings, up to shift and scale. Similarities are computed per pair of classes, and
since ties are broken by lowest id, only the first few members of a class can be among anyone's top neighbours. These
*candidates* are evaluated in rank order, with a search depth that grows for the few users who share other items with them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.operators.neighbors.blocks import (
    BlockLimits,
    Hubs,
    ItemPopularity,
    count_raters,
)
from oresift.operators.relational import running_total, skew_join, top_k
from oresift.runtime import materialize, materialize_with_count

_DEEPENING = 8


@dataclass(frozen=True)
class Ranking:
    """Selects each user's top ``k`` neighbours by descending ``measures``, then id. The first measure must be positive."""

    measures: tuple[str, ...]
    k: int

    @property
    def first_depth(self) -> int:
        """The number of candidates per class in the first iteration."""
        return 2 * (self.k + 1)

    def key(self) -> Column:
        """Return a sort key that orders the best neighbours first."""
        return F.struct(
            *((-F.col(name)).alias(name) for name in self.measures), "neighbor_id"
        )

    def admitted(self, pairs: DataFrame) -> DataFrame:
        """Filter to the pairs eligible for ranking: those whose first measure is positive."""
        return pairs.filter(F.col(self.measures[0]) > 0)

    def best(self, pairs: DataFrame) -> DataFrame:
        """Return each user's top ``k`` eligible pairs, with their rank in ``place``."""
        return top_k(
            self.admitted(pairs),
            ["user_id"],
            [*map(F.desc, self.measures), "neighbor_id"],
            self.k,
        )


def _hub_ratings(threshold: Column) -> Column:
    """Filter ``tops`` to the user's most popular item and all items with more than ``threshold`` raters."""
    return F.filter(
        "tops", lambda entry, i: (i == 0) | (entry["n_raters"] > threshold)
    ).alias("tops")


def _rating_signature(ranking: Ranking) -> Column:
    """Normalise the ratings in ``tops`` to what affects the ranking. Zeros are preserved because they may be skipped."""
    min_rating = F.array_min("tops.rating")
    max_rating = F.array_max("tops.rating")

    def normalize(entry: Column) -> Column:
        scaled, shifted = (
            F.try_divide(entry["rating"] - origin, max_rating - min_rating)
            for origin in (0, min_rating)
        )
        normalized = F.when(F.array_contains("tops.rating", 0.0), scaled).otherwise(
            shifted + 1
        )
        is_nonzero = (entry["rating"] != 0).cast("double")
        rating = (
            F.coalesce(normalized, is_nonzero)
            if "weight" in ranking.measures
            else is_nonzero
        )
        return F.struct(entry["item_id"].alias("item_id"), rating.alias("rating"))

    return F.transform("tops", normalize).alias("shape")


def _choose_hub_threshold(
    profiles: DataFrame, thresholds: list[int], ranking: Ranking, join_cost: int
) -> int:
    """Return the threshold that saves the most comparisons. Users who withhold an item are compared on it by class."""
    withheld = profiles.withColumn("bar", F.explode(F.lit(thresholds))).select(
        "bar", _hub_ratings(F.col("bar"))
    )
    classes = withheld.groupBy("bar", _rating_signature(ranking)).count()
    n_top_items = F.size("shape")
    cost_per_member = join_cost * ranking.first_depth
    n_members = F.sum(
        F.when(n_top_items > 1, F.col("count") / n_top_items).otherwise(0)
    )
    savings = (
        F.pow(F.sum("count"), 2)
        - F.pow(F.count_if(n_top_items > 1), 2)
        - cost_per_member * n_members
    )
    by_item = classes.withColumn("item_id", F.explode("shape.item_id")).groupBy(
        "bar", "item_id"
    )
    by_threshold = (
        by_item.agg(savings.alias("saving"))
        .groupBy("bar")
        .agg(F.sum("saving").alias("saving"))
    )
    return max((row.saving, row.bar) for row in by_threshold.collect())[1]


def find_hubs(
    ratings: DataFrame,
    limits: BlockLimits,
    ranking: Ranking,
    counted: ItemPopularity | None = None,
) -> Hubs | None:
    """Select hubs by estimated savings and group their raters into classes. Return None if hubs would not save work.

    Too many hubs would put every user in a separate class, so several rater-count thresholds are evaluated.
    """
    counted = counted or count_raters(ratings, limits)
    if counted.crowded_meetings <= limits.meetings:
        return None

    hot_items = counted.items.filter(F.col("n_raters") > limits.crowded_raters)
    by_popularity = [F.desc("n_raters"), F.desc("item_id")]
    hot_ratings = top_k(
        skew_join(ratings, hot_items, "item_id"),
        ["user_id"],
        by_popularity,
        limits.hubs_per_user,
    )
    top_entries = F.sort_array(
        F.collect_list(F.struct("n_raters", "item_id", "rating")), asc=False
    )
    profiles = materialize(
        hot_ratings.groupBy("user_id").agg(top_entries.alias("tops")),
        "crowded-profiles",
    )
    shifts = range((counted.most_raters // limits.crowded_raters).bit_length() + 1)
    threshold = _choose_hub_threshold(
        profiles,
        [counted.most_raters >> shift for shift in shifts],
        ranking,
        limits.join_cost,
    )
    if threshold == counted.most_raters:
        return None

    members = (
        profiles.select("user_id", _hub_ratings(F.lit(threshold)))
        .filter(F.size("tops") > 1)
        .select("*", _rating_signature(ranking))
    )
    members = skew_join(
        members,
        members.groupBy("shape").agg(F.min("user_id").alias("class_id")),
        "shape",
    )
    members = materialize(
        running_total(members, ["class_id"], ["user_id"], F.lit(1), "position"),
        "classes",
    )
    return Hubs(max(threshold, limits.crowded_raters), members)


def class_ratings(hubs: Hubs) -> DataFrame:
    """Return the normalised ratings of each class, with the class id (its first member's id) as ``user_id``."""
    return hubs.members.filter("position = 1").select("user_id", F.inline("shape"))


def _leaders(
    class_pairs: DataFrame, hubs: Hubs, ranking: Ranking, depth: int
) -> DataFrame:
    """Return the ``depth`` users most similar to each class, with their rank in ``turn``."""
    pairs = ranking.admitted(class_pairs).withColumnsRenamed(
        {"user_id": "class_id", "neighbor_id": "other_class"}
    )
    first_members = hubs.members.filter(F.col("position") <= depth).select(
        "class_id", "user_id"
    )
    candidates = skew_join(
        pairs, first_members.toDF("other_class", "neighbor_id"), "other_class"
    ).drop("other_class")
    ranked = running_total(
        materialize(candidates, "class-pairs"),
        ["class_id"],
        [ranking.key()],
        F.lit(1),
        "turn",
    )
    return materialize(ranked.filter(F.col("turn") <= depth), "leaders")


def add_hub_neighbors(
    top_pairs: DataFrame,
    query_users: DataFrame,
    hubs: Hubs,
    ranking: Ranking,
    compare_classes: Callable[[DataFrame, int], DataFrame],
    compare_pairs: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge pairs that share only hubs into the block search's ``top_pairs``, for the class members in ``query_users``.

    ``compare_classes`` returns at least the requested number of top similarities for the classes in a ``user_id``
    column, including self-similarity. ``compare_pairs`` returns the exact similarities of the given user pairs.
    """

    def filter_above_cutoff(df: DataFrame) -> DataFrame:
        cutoffs = top_pairs.filter(F.col("place") == ranking.k).select(
            "user_id", ranking.key().alias("last")
        )
        return df.join(cutoffs, "user_id", "left").filter(
            F.isnull("last") | (ranking.key() < F.col("last"))
        )

    top_pairs, join_keys = materialize(top_pairs, "best-pairs"), [
        "user_id",
        "neighbor_id",
    ]
    query_users = query_users.select("user_id", "class_id")
    prev_depth = 0
    depth = ranking.first_depth
    while True:
        classes = query_users.select(F.col("class_id").alias("user_id")).distinct()
        candidates = _leaders(compare_classes(classes, depth), hubs, ranking, depth)
        candidate_pairs = skew_join(
            query_users, candidates.filter(F.col("turn") > prev_depth), "class_id"
        ).filter("user_id != neighbor_id")
        new_pairs = (
            filter_above_cutoff(candidate_pairs)
            .select(*join_keys)
            .join(top_pairs, join_keys, "left_anti")
        )
        top_pairs = materialize(
            ranking.best(top_pairs.drop("place").unionByName(compare_pairs(new_pairs))),
            "best-pairs",
        )

        unresolved = filter_above_cutoff(
            skew_join(
                query_users, candidates.filter(F.col("turn") == depth), "class_id"
            )
        )
        query_users, n_unresolved = materialize_with_count(
            unresolved.select("user_id", "class_id"), "seekers"
        )
        if not n_unresolved:
            return top_pairs
        prev_depth, depth = depth, depth * _DEEPENING
