"""Cleaning, profiling and mean baselines for star ratings with ``user_id``, ``item_id`` and ``rating`` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.functions.numbers import clamp, is_finite
from oresift.operators.relational import skew_join

# Predictions are clipped to these bounds and fall back to the default when there is no training data.
MIN_RATING = 0.0
MAX_RATING = 5.0
DEFAULT_RATING = 3.0

# Weights, scores and errors are compared at this many decimal places so results do not depend on summation order.
DECIMALS = 9

PAIR_KEY = ["user_id", "item_id"]


def is_valid_rating() -> Column:
    """Return a predicate for rows with non-null ids and a finite rating. Never evaluates to null."""
    return (
        F.col("user_id").isNotNull()
        & F.col("item_id").isNotNull()
        & is_finite(F.col("rating"))
    )


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating."""
    return df.filter(is_valid_rating())


def clip_rating(score: Column) -> Column:
    """Clip a score to the valid rating range."""
    return clamp(score, MIN_RATING, MAX_RATING)


def latest_rating() -> Column:
    """Return an aggregate expression for the rating with the highest ``rating_id``."""
    return F.max_by("rating", "rating_id")


def latest_ratings(df: DataFrame) -> DataFrame:
    """Deduplicate ratings by user-item pair, keeping the one with the highest ``rating_id``."""
    return df.groupBy(*PAIR_KEY).agg(latest_rating().alias("rating"))


def latest_ratings_by_user(df: DataFrame) -> DataFrame:
    """Return :func:`latest_ratings` sorted by user and item, with no extra shuffle, for frequently read tables.

    Co-locating a user's ratings lets per-user sums be partially aggregated before any later shuffle, and the
    repeated id compresses well. A very active user still spans several partitions.
    """
    return latest_ratings(df.repartitionByRange(*PAIR_KEY)).sortWithinPartitions(
        *PAIR_KEY
    )


def aggregate_by_pair(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the rating count (``times``), mean ``rating`` and any ``extra_aggs`` per user-item pair.

    The output is sorted by user and item, so repeated user ids compress well in storage and in shuffles by user.
    """
    grouped = df.repartitionByRange(*PAIR_KEY).groupBy(*PAIR_KEY)
    pair_stats = grouped.agg(
        F.count("*").alias("times"), F.avg("rating").alias("rating"), *extra_aggs
    )
    return pair_stats.sortWithinPartitions(*PAIR_KEY)


def latest_updates(updates: DataFrame) -> DataFrame:
    """Keep the latest update per user-item pair by ``rated_at``, breaking ties by highest ``update_id``."""
    latest = F.max(F.struct("rated_at", "update_id", "rating")).alias("latest")
    return updates.groupBy(*PAIR_KEY).agg(latest).select(*PAIR_KEY, "latest.*")


def split_by_arrival(updates: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split all updates by ``received_at`` into consecutive batches of roughly equal size."""
    fractions = [batch / n_batches for batch in range(n_batches)]
    bounds = (
        updates.agg(
            F.percentile_approx("received_at", fractions, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    exceeds_bound = [
        (F.col("received_at") > F.lit(bound).cast("timestamp_ntz")).cast("int")
        for bound in bounds[1:]
    ]
    return [
        updates.filter(sum(exceeds_bound, F.lit(0)) == batch)
        for batch in range(n_batches)
    ]


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct user-item pairs, without ratings."""
    return df.select(*PAIR_KEY).distinct()


def distinct_pairs_by_user(df: DataFrame) -> DataFrame:
    """Return :func:`distinct_pairs` sorted by user and item, for the same reasons as :func:`latest_ratings_by_user`."""
    return distinct_pairs(
        df.select(*PAIR_KEY).repartitionByRange(*PAIR_KEY)
    ).sortWithinPartitions(*PAIR_KEY)


def transpose_ratings(df: DataFrame) -> DataFrame:
    """Swap the roles of users and items, which turns a user-based method into an item-based one."""
    renames = {"user_id": "item_id", "item_id": "user_id"}
    return df.toDF(*(renames.get(name, name) for name in df.columns))


def rating_means(ratings: DataFrame, key: str) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_rating`` per ``user_id`` or ``item_id``."""
    return ratings.groupBy(key).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def with_mean_prediction(
    df: DataFrame, ratings: DataFrame, key: str, output_col: str = "prediction"
) -> DataFrame:
    """Add the mean rating of each row's user or item, falling back to the default rating."""
    means = ratings.groupBy(key).agg(F.avg("rating").alias(output_col))
    return skew_join(df, means, key, "left").withColumn(
        output_col, F.coalesce(output_col, F.lit(DEFAULT_RATING))
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Return one row per user with sorted ``item_ids`` and their ``ratings`` in the same order."""
    item_ratings = F.sort_array(F.collect_list(F.struct("item_id", "rating")))
    return ratings.groupBy("user_id").agg(
        F.count("*").cast("int").alias("n_items"),
        F.avg("rating").alias("mean_rating"),
        item_ratings["item_id"].alias("item_ids"),
        item_ratings["rating"].alias("ratings"),
    )


def item_index(ratings: DataFrame) -> DataFrame:
    """Return one row per item and rater, with the item's rating count and mean, sorted for lookups by item.

    When stored as Parquet, a filter on ``item_id`` skips all other row groups, and a popular item spans many files.
    """
    enriched = skew_join(ratings, rating_means(ratings, "item_id"), "item_id")
    n_raters = F.col("n_ratings").alias("n_raters")
    return enriched.select(
        "item_id", "user_id", "rating", n_raters, "mean_rating"
    ).orderBy("item_id", "user_id")


def cold_start_status(test_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Label each distinct test pair cold or warm and flag those in ``train_df``, which must have one row per pair."""
    pairs = test_df.groupBy(*PAIR_KEY).agg(F.count("*").alias("n_test_rows"))
    pairs = pairs.join(
        train_df.select(*PAIR_KEY, F.lit(True).alias("knows_pair")), PAIR_KEY, "left"
    )
    for key in PAIR_KEY:
        train_ids = (
            train_df.select(key).distinct().withColumn(f"knows_{key}", F.lit(True))
        )
        pairs = skew_join(pairs, train_ids, key, "left")
    status = (
        F.when(F.col("knows_user_id").isNull(), "cold_user")
        .when(F.col("knows_item_id").isNull(), "cold_item")
        .otherwise("warm")
    )
    in_train = F.col("knows_pair").isNotNull()
    return pairs.select(
        *PAIR_KEY, status.alias("status"), in_train.alias("in_train"), "n_test_rows"
    )


def audit_lines(classified_lines: DataFrame) -> DataFrame:
    """Count each file's lines by problem type, plus valid lines with a zero, out-of-range or duplicate rating."""
    problem = F.col("problem")
    rating = F.col("rating")
    is_valid = problem.isNull()
    conditions = {
        "n_lines": F.lit(True),
        **{
            f"n_{name}": problem == name
            for name in ("header", "short", "empty_id", "bad_rating")
        },
        "n_good": is_valid,
        "n_zero": is_valid & (rating == 0),
        "n_out_of_range": is_valid & ~rating.between(MIN_RATING, MAX_RATING),
    }
    pair_counts = classified_lines.groupBy("file_name", *PAIR_KEY).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    n_duplicates = F.sum(F.greatest(F.col("n_good") - 1, F.lit(0))).alias("n_repeats")
    return pair_counts.groupBy("file_name").agg(
        *(F.sum(name).alias(name) for name in conditions), n_duplicates
    )
