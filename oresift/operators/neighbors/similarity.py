"""Pearson similarity between users, computed over co-rated items."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.functions.numbers import clamp, hash_bucket
from oresift.operators.neighbors.blocks import BlockLayout, BlockLimits, lay_out_blocks
from oresift.operators.neighbors.classes import (
    Ranking,
    add_hub_neighbors,
    class_ratings,
    find_hubs,
)
from oresift.operators.neighbors.kernel import NOISE
from oresift.operators.partitioning import fan_out_join
from oresift.operators.ratings import DECIMALS, PAIR_KEY
from oresift.operators.relational import bloom_prefilter, skew_join
from oresift.runtime import materialize

USER_PAIR = ["user_id", "neighbor_id"]

# With fewer common items there is no variance, so the weight would always be 0.
MIN_COMMON = 2

# Number of 64-bit words in a user profile's bitmap sketch. Each rated item sets one bit.
_SKETCH_WORDS = 2

_PAIR_SCHEMA = "user_id string, neighbor_code bigint, n_common bigint, neighbor_mean double, weight double"
_SIMILARITY_SCHEMA = f"{_PAIR_SCHEMA}, neighbor_id string"
_VOTE_SCHEMA = f"{_PAIR_SCHEMA}, item_id string, rating double"


def as_neighbors(df: DataFrame) -> DataFrame:
    """Rename ``user_id`` to ``neighbor_id``."""
    return df.withColumnRenamed("user_id", "neighbor_id")


def _neighbor_codes(layout: BlockLayout) -> DataFrame:
    return layout.codes.toDF("neighbor_id", "neighbor_code")


def _with_neighbor_ids(pairs: DataFrame, layout: BlockLayout) -> DataFrame:
    """Resolve each pair's ``neighbor_id``. Clustered layouts already supply most ids, so only the rest are shuffled."""

    def look_up_ids(df: DataFrame) -> DataFrame:
        return skew_join(
            df.drop("neighbor_id"), _neighbor_codes(layout), "neighbor_code"
        )

    if not layout.clustered:
        return look_up_ids(pairs)
    is_missing_id = F.isnull("neighbor_id")
    pairs = materialize(
        pairs.withColumn(
            "neighbor_code", F.when(is_missing_id, F.col("neighbor_code"))
        ),
        "pairs",
    )
    return pairs.filter(~is_missing_id).unionByName(
        look_up_ids(pairs.filter(is_missing_id))
    )


def _item_sketch() -> list[Column]:
    """Build a bitmap sketch with only the bit for the row's item set."""
    bit_index = hash_bucket(64 * _SKETCH_WORDS, "item_id").cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    return [
        F.when(F.shiftright(bit_index, 6) == word, bit).otherwise(0)
        for word in range(_SKETCH_WORDS)
    ]


def correlate(corated: DataFrame, min_common: int = MIN_COMMON) -> DataFrame:
    """Compute ``n_common``, ``neighbor_mean`` and the Pearson ``weight`` per user pair from aligned ratings.

    Sums of whole and half stars are exact, so zero variance or covariance gives a weight of exactly 0 regardless
    of row order. Spark's ``corr`` fails on a constant column.
    """
    x = F.col("user_rating")
    y = F.col("neighbor_rating")
    n = F.count("*")
    sum_x, sum_y, sum_xx, sum_yy, sum_xy = map(F.sum, (x, y, x * x, y * y, x * y))
    variance_x = n * sum_xx - sum_x * sum_x
    variance_y = n * sum_yy - sum_y * sum_y
    covariance = n * sum_xy - sum_x * sum_y
    is_defined = (
        (variance_x > NOISE * n * sum_xx)
        & (variance_y > NOISE * n * sum_yy)
        & (F.abs(covariance) > NOISE * n * F.sqrt(sum_xx * sum_yy))
    )
    weight = F.when(is_defined, covariance / F.sqrt(variance_x * variance_y)).otherwise(
        0.0
    )
    return (
        corated.groupBy(*USER_PAIR)
        .agg(
            n.alias("n_common"),
            (sum_y / n).alias("neighbor_mean"),
            weight.alias("weight"),
        )
        .filter(F.col("n_common") >= min_common)
        .withColumn("weight", clamp(F.col("weight"), -1.0, 1.0))
    )


@dataclass(frozen=True)
class Neighborhoods:
    """User similarity queries over ``ratings``, which has one row per user-item pair and is read several times.

    With ``skip_zeros``, items the neighbour rated 0 are excluded from the common items while the user's own zeros
    still count, so similarity can be asymmetric. All results are exact regardless of ``limits``.
    """

    ratings: DataFrame
    skip_zeros: bool = True
    limits: BlockLimits = BlockLimits()

    def similarities(
        self, users: DataFrame | None = None, min_common: int = MIN_COMMON
    ) -> DataFrame:
        """Return one row per ordered pair of distinct users with at least ``min_common`` common items (minimum 2).

        ``users`` restricts the first user of the pair. Weights are rounded.
        """
        if min_common < MIN_COMMON:
            raise ValueError(f"min_common must be at least {MIN_COMMON}")
        return self._laid_out(
            lay_out_blocks(self.ratings, self.limits, users), min_common
        )

    def similarities_involving(self, users: DataFrame) -> DataFrame:
        """Return the :meth:`similarities` with one of ``users`` on either side, without computing other pairs."""
        items = (
            skew_join(self.ratings, users, "user_id", "left_semi")
            .select("item_id")
            .distinct()
        )
        relevant_ratings = skew_join(
            self.ratings.select(*PAIR_KEY, "rating"), items, "item_id", "left_semi"
        )
        subset = replace(self, ratings=materialize(relevant_ratings, "ratings"))
        layout = lay_out_blocks(subset.ratings, self.limits, users)
        incoming_layout = replace(
            layout,
            codes=layout.codes.join(users, "user_id", "left_anti"),
            clustered=False,
        )
        incoming = subset._laid_out(incoming_layout, MIN_COMMON, mirrored=True)
        if layout.oversized is not None:
            incoming = skew_join(incoming, users, "user_id", "left_anti")
        return subset._laid_out(layout, MIN_COMMON).unionByName(incoming)

    def most_similar(self, k: int, users: DataFrame | None = None) -> DataFrame:
        """Return each user's top ``k`` neighbours by positive weight, optionally restricted to ``users``.

        Ties are broken by most common items, then by lowest id.
        """
        return self._best(Ranking(("weight", "n_common"), k), users)

    def most_overlapping(self) -> DataFrame:
        """Return each user's neighbour with the most common items, breaking ties by lowest id."""
        return self._best(Ranking(("n_common",), 1))

    def votes(self, targets: DataFrame) -> DataFrame:
        """Return one row per distinct target and rater of its item who shares at least two items with its user.

        Each row has the neighbour's ``rating`` of the item, the unrounded similarity and a ``neighbor_code`` with
        the same sort order as the neighbour's id. Users who rated their target item count as their own neighbours.
        """
        layout = lay_out_blocks(
            self.ratings, self.limits, wanted=targets, targets=targets
        )
        votes = layout.run(
            lambda block: block.votes(), _VOTE_SCHEMA, MIN_COMMON, self.skip_zeros
        )
        if layout.oversized is None:
            return votes
        oversized_votes = self.votes_of(
            skew_join(targets.select(*PAIR_KEY), layout.oversized, "user_id"),
            self.ratings,
        )
        return votes.unionByName(
            skew_join(oversized_votes, _neighbor_codes(layout), "neighbor_id").drop(
                "neighbor_id"
            )
        )

    def votes_of(self, targets: DataFrame, voter_ratings: DataFrame) -> DataFrame:
        """Compute :meth:`votes` from ``voter_ratings``, keyed by ``neighbor_id``, without forming other user pairs."""
        raters = as_neighbors(voter_ratings.select(*PAIR_KEY, "rating"))
        candidates = materialize(
            fan_out_join(targets.select(*PAIR_KEY), raters, "item_id"), "asked-votes"
        )
        return skew_join(
            candidates,
            correlate(self.corated(candidates.select(*USER_PAIR).distinct())),
            USER_PAIR,
        )

    def corated(self, user_pairs: DataFrame) -> DataFrame:
        """Return one row per user pair and common item, with ``user_rating`` and ``neighbor_rating``.

        The shorter profile is expanded and probed against the longer one, so very active users add no extra cost
        per pair. An item whose bit is unset in the longer profile's sketch cannot be common and is filtered out
        before the shuffle, as are profiles that no pair references.
        """
        sketch = F.array(*map(F.bit_or, _item_sketch()))
        profiles = self.ratings.groupBy("user_id").agg(
            F.count("*").alias("_own"), sketch.alias("_own_sketch")
        )
        pairs = skew_join(user_pairs, profiles, "user_id")
        pairs = skew_join(
            pairs,
            profiles.toDF("neighbor_id", "_other", "_other_sketch"),
            "neighbor_id",
        )
        is_shorter = F.col("_own") <= F.col("_other")
        long_sketch = (
            F.when(is_shorter, F.col("_other_sketch"))
            .otherwise(F.col("_own_sketch"))
            .alias("_long_sketch")
        )
        pairs = materialize(
            pairs.select(
                *user_pairs.columns, is_shorter.alias("_is_shorter"), long_sketch
            ),
            "pairs",
        )

        def select_by_length(if_user_is_shorter: str, otherwise: str) -> Column:
            return F.when(F.col("_is_shorter"), F.col(if_user_is_shorter)).otherwise(
                F.col(otherwise)
            )

        sides = pairs.withColumns(
            {
                "_short": select_by_length(*USER_PAIR),
                "_long": select_by_length(*reversed(USER_PAIR)),
            }
        )
        ratings = self.ratings.select(*PAIR_KEY, "rating")
        short_ratings, long_ratings = (
            bloom_prefilter(
                ratings.toDF(side, "item_id", f"{side}_rating"), sides, side
            )
            for side in ("_short", "_long")
        )
        candidates = skew_join(sides, short_ratings, "_short")
        sketch_hits = (
            F.col("_long_sketch")[word].bitwiseAND(bit)
            for word, bit in enumerate(_item_sketch())
        )
        candidates = candidates.filter(sum(sketch_hits) != 0)
        matched = skew_join(candidates, long_ratings, ["_long", "item_id"])
        return self._counted(
            matched.select(
                *user_pairs.columns,
                "item_id",
                select_by_length("_short_rating", "_long_rating").alias("user_rating"),
                select_by_length("_long_rating", "_short_rating").alias(
                    "neighbor_rating"
                ),
            )
        )

    def _counted(self, corated: DataFrame) -> DataFrame:
        return (
            corated.filter(F.col("neighbor_rating") != 0)
            if self.skip_zeros
            else corated
        )

    def _best(self, ranking: Ranking, users: DataFrame | None = None) -> DataFrame:
        hubs = find_hubs(self.ratings, self.limits, ranking)
        layout = lay_out_blocks(self.ratings, self.limits, users, hubs=hubs)
        best = ranking.best(
            self._laid_out(layout, MIN_COMMON, ranking.measures, ranking.k)
        )
        if hubs is None:
            return best
        hub_users = (
            hubs.members
            if users is None
            else hubs.members.join(users, "user_id", "left_semi")
        )
        if layout.oversized is not None:
            hub_users = hub_users.join(layout.oversized, "user_id", "left_anti")
        classes = replace(
            self, ratings=materialize(class_ratings(hubs), "class-ratings")
        )
        return add_hub_neighbors(
            best,
            hub_users,
            hubs,
            ranking,
            partial(classes._with_own, ranking.measures),
            self._of_pairs,
        )

    def _of_pairs(self, user_pairs: DataFrame) -> DataFrame:
        return correlate(self.corated(user_pairs)).withColumn(
            "weight", F.round("weight", DECIMALS)
        )

    def _with_own(self, rank_by: Sequence[str], users: DataFrame, k: int) -> DataFrame:
        """Return at least the top ``k`` similarities for each of ``users``, plus their self-similarity."""
        others = self._laid_out(
            lay_out_blocks(self.ratings, self.limits, users), MIN_COMMON, rank_by, k
        )
        return others.unionByName(
            self._of_pairs(users.withColumn("neighbor_id", F.col("user_id")))
        )

    def _laid_out(
        self,
        layout: BlockLayout,
        min_common: int,
        rank_by: Sequence[str] = (),
        k: int | None = None,
        *,
        mirrored: bool = False,
    ) -> DataFrame:
        """Compute similarities from the layout's members to other users, or the reverse if ``mirrored``."""
        pairs = layout.run(
            lambda block: block.similarities(DECIMALS, rank_by, k, mirrored),
            _SIMILARITY_SCHEMA,
            min_common,
            self.skip_zeros,
        )
        member, other = ("neighbor", "user") if mirrored else ("user", "neighbor")
        measures = ["n_common", "neighbor_mean", "weight"]
        pairs = _with_neighbor_ids(pairs, layout).select(*USER_PAIR, *measures)
        pairs = pairs.toDF(f"{member}_id", f"{other}_id", *measures)
        if layout.oversized is None:
            return pairs
        ratings = self.ratings.select(*PAIR_KEY, "rating")
        oversized = skew_join(ratings, layout.oversized, "user_id").toDF(
            f"{member}_id", "item_id", f"{member}_rating"
        )
        corated = fan_out_join(
            ratings.toDF(f"{other}_id", "item_id", f"{other}_rating"),
            oversized,
            "item_id",
        )
        oversized_pairs = correlate(
            self._counted(corated.filter("user_id != neighbor_id")), min_common
        )
        return pairs.unionByName(
            oversized_pairs.withColumn("weight", F.round("weight", DECIMALS))
        )
