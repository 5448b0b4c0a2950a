"""Readers for the cleaned input tables used by most queries, and helpers for writing query output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oresift.operators.ratings import (
    distinct_pairs_by_user,
    latest_ratings_by_user,
    transpose_ratings,
    filter_valid_ratings,
)
from oresift.operators.salaries import blank_answers_to_null
from oresift.runtime import materialize, scratch_path
from oresift.sources.editions import current_version_path, new_edition
from oresift.sources.store import Store
from oresift.sources.tables import read_table


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read survey responses, converting empty answers to null."""
    return blank_answers_to_null(read_table(spark, data_dir, "survey_responses"))


def read_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid training ratings, including duplicate user-item pairs."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings_train"))


def read_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest training rating for each user-item pair, materialized for reuse."""
    return materialize(
        latest_ratings_by_user(read_training_rows(spark, data_dir)), "ratings"
    )


def read_training_ratings_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same rows as :func:`read_training_ratings`, clustered by item for item-based methods."""
    return materialize(
        transpose_ratings(
            latest_ratings_by_user(
                transpose_ratings(read_training_rows(spark, data_dir))
            )
        ),
        "ratings",
    )


def read_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid test ratings, including duplicates."""
    return filter_valid_ratings(read_table(spark, data_dir, "ratings_test"))


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item pairs in the test set, materialized for reuse."""
    return materialize(
        distinct_pairs_by_user(read_test_rows(spark, data_dir)), "targets"
    )


def read_update_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid updates from the rating feed, including redelivered messages."""
    return filter_valid_ratings(read_table(spark, data_dir, "rating_updates"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read non-null basket-item pairs, including duplicates."""
    return read_table(spark, data_dir, "basket_pairs").filter(
        "basket_id IS NOT NULL AND item IS NOT NULL"
    )


def output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir or scratch_path(spark, "output")


def output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Return the store at :func:`output_path`."""
    return Store(spark, output_path(spark, output_dir))


def write_output(
    df: DataFrame, output_dir: str | None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Publish a table at :func:`output_path`, replacing any previous version, and read it back."""
    spark = df.sparkSession
    path = output_path(df.sparkSession, output_dir)
    with new_edition(spark, path) as version_dir:
        df.write.parquet(version_dir, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(current_version_path(spark, path))
