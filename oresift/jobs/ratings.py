"""Jobs on ``user,item,rating`` files: prediction to a sorted export, with its evaluation, and cutting out the core."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from oresift.operators.evaluation import ERROR_RANGES, evaluate
from oresift.operators.factors.model import AlsSettings
from oresift.operators.factors.training import train
from oresift.operators.graph.core import k_core
from oresift.operators.neighbors.prediction import predict
from oresift.operators.neighbors.similarity import Neighborhoods
from oresift.operators.ratings import (
    distinct_pairs,
    distinct_pairs_by_user,
    latest_ratings,
    latest_ratings_by_user,
    filter_valid_ratings,
)
from oresift.runtime import materialize, run_concurrently, create_small_df
from oresift.sources import rating_files


@dataclass(frozen=True)
class PredictionRun:
    """Result of a prediction job: its ``predictions`` (read back from the export, if any) and their ``evaluation``.

    ``report`` holds the evaluation as text lines: the count for each error range, in order, followed by the RMSE.
    """

    predictions: DataFrame
    evaluation: DataFrame
    report: list[str]


def _export_and_evaluate(
    predictions: DataFrame, test_df: DataFrame, path: str | None, header: str
) -> PredictionRun:
    predictions = materialize(predictions, "predictions")
    if path is not None:
        rating_files.write_predictions(predictions, path, header)
        predictions = rating_files.read_predictions(
            predictions.sparkSession, path, header
        )
    evaluation = evaluate(test_df, predictions)
    rows = sorted(
        evaluation.collect(), key=lambda row: ERROR_RANGES.index(row.error_range)
    )
    report = [*(f"{row.error_range}: {row.n}" for row in rows), f"RMSE: {rows[0].rmse}"]
    return PredictionRun(
        predictions,
        create_small_df(predictions.sparkSession, rows, evaluation.schema.toDDL()),
        report,
    )


def predict_with_factors(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_path: str | None = None,
    settings: AlsSettings = AlsSettings(),
) -> PredictionRun:
    """Train an ALS model and predict ratings for the test pairs, skipping cold-start users and items."""
    model, test_df = run_concurrently(
        spark,
        lambda: train(
            filter_valid_ratings(
                rating_files.read_ratings_skip_first(spark, train_path)
            ),
            settings,
        ),
        lambda: filter_valid_ratings(
            rating_files.read_ratings_skip_first(spark, test_path)
        ),
    )
    predictions = model.predict(distinct_pairs(test_df))
    return _export_and_evaluate(
        predictions, test_df, output_path, rating_files.FACTOR_HEADER
    )


def predict_with_neighbors(
    spark: SparkSession, train_path: str, test_path: str, output_path: str | None = None
) -> PredictionRun:
    """Predict every test pair with user-based collaborative filtering, using the latest training rating per pair."""
    train_df = filter_valid_ratings(
        rating_files.read_ratings_drop_header(spark, train_path)
    )
    test_df = filter_valid_ratings(
        rating_files.read_ratings_drop_header(spark, test_path)
    )
    ratings, targets = run_concurrently(
        spark,
        lambda: materialize(latest_ratings_by_user(train_df), "ratings"),
        lambda: materialize(distinct_pairs_by_user(test_df), "targets"),
    )
    predictions = predict(Neighborhoods(ratings), targets)
    return _export_and_evaluate(
        predictions, test_df, output_path, rating_files.NEIGHBOR_HEADER
    )


def export_dense_core(
    df: DataFrame, output_path: str, min_items: int = 10, min_raters: int = 10
) -> DataFrame:
    """Write the k-core of the latest valid rating per pair as rating files, and return it with its counts."""
    core = k_core(
        materialize(latest_ratings(filter_valid_ratings(df)), "ratings"),
        min_items,
        min_raters,
    )
    core = materialize(core, "core")
    rating_files.write_ratings(core, output_path)
    return core


def cut_out_dense_core(
    spark: SparkSession,
    train_path: str,
    output_path: str,
    min_items: int = 10,
    min_raters: int = 10,
) -> DataFrame:
    """Write the k-core: the largest subset of ratings in which every user and item meets its minimum count."""
    raw_ratings = rating_files.read_ratings_drop_header(spark, train_path)
    return export_dense_core(raw_ratings, output_path, min_items, min_raters)
