"""Rating prediction from the neighbours' weighted deviations (Resnick et al., 1994).

A prediction is the user's mean plus ``sum(w * (r - c)) / sum(|w|)`` over the raters of the item, where ``w`` is
the rater's similarity to the user, ``r`` their rating of the item and ``c`` their mean over the common items.
It falls back to the user's mean when there is no deviation, and to the default rating for an unknown user.

``targets`` holds distinct (``user_id``, ``item_id``) pairs; each produces exactly one output row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.operators.neighbors.similarity import Neighborhoods
from oresift.operators.neighbors.tally import (
    SUMS,
    sum_votes,
    tally_chosen_votes,
    tally_votes,
)
from oresift.operators.ratings import (
    DECIMALS,
    DEFAULT_RATING,
    PAIR_KEY,
    clip_rating,
    rating_means,
    transpose_ratings,
)
from oresift.operators.relational import skew_join, top_k
from oresift.runtime import materialize


def _aggregate_votes(
    ratings: DataFrame, targets: DataFrame, vote_sums: DataFrame
) -> DataFrame:
    """Join each target to its ``user_mean`` (null for an unknown user) and its vote sums."""
    user_means = ratings.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    # Join the vote sums last so that they are shuffled only once.
    return (
        skew_join(targets, user_means, "user_id", "left")
        .join(vote_sums, PAIR_KEY, "left")
        .fillna(0, list(SUMS))
    )


def _has_no_deviation() -> Column:
    return F.abs("numerator") < 0.5 * 10**-DECIMALS


def _prediction(use_mean: Column) -> Column:
    mean = F.col("user_mean")
    adjusted = clip_rating(mean + F.try_divide("numerator", "denominator"))
    prediction = (
        F.when(mean.isNull(), DEFAULT_RATING).when(use_mean, mean).otherwise(adjusted)
    )
    return F.round(prediction, DECIMALS).alias("prediction")


def _with_item_stats(df: DataFrame, ratings: DataFrame) -> DataFrame:
    return skew_join(df, rating_means(ratings, "item_id"), "item_id", "left").fillna(
        0, ["n_ratings"]
    )


def predict(neighborhoods: Neighborhoods, targets: DataFrame) -> DataFrame:
    """Compute a ``prediction`` for each target from all raters of its item."""
    totals = _aggregate_votes(
        neighborhoods.ratings, targets, tally_votes(neighborhoods, targets)
    )
    return totals.select(*PAIR_KEY, _prediction(_has_no_deviation()))


def predict_by_items(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Run item-based :func:`predict`: adjust the item's mean by the user's ratings of similar items."""
    predictions = predict(
        Neighborhoods(transpose_ratings(ratings), skip_zeros=False),
        transpose_ratings(targets),
    )
    return transpose_ratings(predictions).select(*PAIR_KEY, "prediction")


def predict_from_nearest(
    neighborhoods: Neighborhoods, targets: DataFrame, k: int = 20
) -> DataFrame:
    """Predict each target from its top ``k`` raters by positive weight; ``n_neighbors`` is the number used."""
    votes = neighborhoods.votes(targets).filter(F.col("weight") >= 0.5 * 10**-DECIMALS)
    votes = votes.withColumn("weight", F.round("weight", DECIMALS))
    nearest = top_k(
        votes, PAIR_KEY, [F.desc("weight"), F.desc("n_common"), "neighbor_code"], k
    )
    return _aggregate_votes(neighborhoods.ratings, targets, sum_votes(nearest)).select(
        *PAIR_KEY,
        F.col("n_weighted").cast("int").alias("n_neighbors"),
        _prediction(F.col("n_weighted") == 0),
    )


def predict_from_sample(
    neighborhoods: Neighborhoods,
    targets: DataFrame,
    sample_size: int = 200,
    seed: int = 1,
) -> DataFrame:
    """Predict each target from a uniform sample of its item's raters. Weights still use all ratings.

    Sampling happens first: a target with more than ``sample_size`` raters gets votes from the sampled ones only.
    """
    ratings = neighborhoods.ratings
    is_sampled = F.col("n_ratings") > sample_size
    targets = materialize(_with_item_stats(targets, ratings), "sized-targets")
    ratings_to_sample = skew_join(
        ratings, targets.filter(is_sampled).select("item_id").distinct(), "item_id"
    )
    hashed = ratings_to_sample.withColumn("draw", F.xxhash64(F.lit(seed), *PAIR_KEY))
    sample = materialize(
        top_k(hashed, ["item_id"], ["draw", "user_id"], sample_size).select(
            *PAIR_KEY, "rating"
        ),
        "sample",
    )
    return _aggregate_votes(
        ratings, targets, tally_chosen_votes(neighborhoods, targets, sample)
    ).select(
        *PAIR_KEY,
        F.col("n_ratings").alias("n_raters"),
        is_sampled.alias("is_sampled"),
        _prediction(_has_no_deviation()),
    )


def explain_predictions(neighborhoods: Neighborhoods, targets: DataFrame) -> DataFrame:
    """Return the ``basis`` of each target's prediction and the terms used to compute it."""
    totals = _aggregate_votes(
        neighborhoods.ratings, targets, tally_votes(neighborhoods, targets)
    )
    basis = (
        F.when(F.col("user_mean").isNull(), "cold_user")
        .when(F.col("n_ratings") == 0, "cold_item")
        .when(_has_no_deviation(), "user_mean")
        .otherwise("neighbors")
    )
    return _with_item_stats(totals, neighborhoods.ratings).select(
        *PAIR_KEY,
        basis.alias("basis"),
        "user_mean",
        "n_weighted",
        *(F.round(name, DECIMALS).alias(name) for name in ("numerator", "denominator")),
    )


def neighborhood_stats(neighborhoods: Neighborhoods, targets: DataFrame) -> DataFrame:
    """Return each target's rater count, mean item rating and number of raters with enough overlap to be weighted."""
    overlap_counts = tally_votes(neighborhoods, targets).select(
        *PAIR_KEY, "n_overlapping"
    )
    targets_with_counts = targets.join(overlap_counts, PAIR_KEY, "left").fillna(
        0, ["n_overlapping"]
    )
    return _with_item_stats(targets_with_counts, neighborhoods.ratings).select(
        *PAIR_KEY,
        F.col("n_ratings").alias("n_candidates"),
        "mean_rating",
        "n_overlapping",
    )
