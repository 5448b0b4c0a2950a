"""Rating queries: user and item profiles, ID encoding, cold-start status and baseline predictors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.jobs.ratings import export_dense_core
from oresift.maintenance.ratings import ID_CODES, extend_id_codes
from oresift.operators import dictionary, evaluation, ratings
from oresift.operators.relational import union_all
from oresift.plans import inputs
from oresift.runtime import materialize_with_metrics
from oresift.sources import rating_files
from oresift.sources.tables import read_table


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rated items, ratings and mean rating."""
    return ratings.user_profiles(
        ratings.latest_ratings(inputs.read_training_rows(spark, data_dir))
    )


def item_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the inverted index from items to raters, sorted to support lookups by item."""
    return inputs.write_output(
        ratings.item_index(inputs.read_training_ratings(spark, data_dir)), output_dir
    )


def ratings_dense_core(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_items: int = 10,
    min_raters: int = 10,
) -> DataFrame:
    """Export the k-core of the training ratings as rating files.

    This is the largest subset with at least ``min_items`` items per user and ``min_raters`` raters per item.
    """
    train_df = read_table(spark, data_dir, "ratings_train")
    return export_dense_core(
        train_df, inputs.output_path(spark, output_dir), min_items, min_raters
    )


def cold_start_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test pair, report whether the user, the item and the pair itself appear in the training data."""
    train_pairs = ratings.distinct_pairs(inputs.read_training_rows(spark, data_dir))
    return ratings.cold_start_status(
        inputs.read_test_rows(spark, data_dir), train_pairs
    )


def baseline_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error histograms for the baseline predictors: constant, overall mean, user mean and item mean."""
    latest_ratings = ratings.latest_ratings(inputs.read_training_rows(spark, data_dir))
    latest_ratings, metrics = materialize_with_metrics(
        latest_ratings, "ratings", mean=F.avg("rating")
    )
    default_rating = F.lit(ratings.DEFAULT_RATING)
    predictions = inputs.read_test_rows(spark, data_dir).withColumns(
        {
            "constant": default_rating,
            "overall_mean": F.coalesce(F.lit(metrics["mean"]), default_rating),
        }
    )
    predictions = ratings.with_mean_prediction(
        predictions, latest_ratings, "user_id", "user_mean"
    )
    predictions = ratings.with_mean_prediction(
        predictions, latest_ratings, "item_id", "item_mean"
    )
    summaries = evaluation.compare_models(
        predictions, ["constant", "overall_mean", "user_mean", "item_mean"]
    )
    return evaluation.by_error_range(summaries).select(
        "model", "error_range", "n", "mse", "rmse"
    )


def sorted_predictions_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the user-mean prediction of every test pair as sorted text files, and read them back in order."""
    latest_ratings = ratings.latest_ratings(inputs.read_training_rows(spark, data_dir))
    test_pairs = ratings.distinct_pairs(inputs.read_test_rows(spark, data_dir))
    path = inputs.output_path(spark, output_dir)
    predictions = ratings.with_mean_prediction(test_pairs, latest_ratings, "user_id")
    rating_files.write_predictions(predictions, path, rating_files.NEIGHBOR_HEADER)
    return rating_files.read_numbered_predictions(spark, path)


def encode_rating_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store integer codes for all IDs, dictionary-encode the training rows, and decode them back to IDs."""
    train_df = inputs.read_training_rows(spark, data_dir)
    store = inputs.output_store(spark, output_dir)
    extend_id_codes(store, train_df)
    codes = store.read(ID_CODES)
    decoded_df = dictionary.decode(dictionary.encode(train_df, codes), codes)
    return decoded_df.select(
        "rating_id", "user_code", "item_code", "rating", *ratings.PAIR_KEY
    )


def string_hash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hash collisions: the 32-bit string hash of each user and item ID, and how many IDs share it."""
    tables = [
        read_table(spark, data_dir, name).select(*ratings.PAIR_KEY)
        for name in ("ratings_train", "ratings_test")
    ]
    return dictionary.hash_collisions(dictionary.id_counts(union_all(tables)))
