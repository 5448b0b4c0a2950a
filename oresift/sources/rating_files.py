"""Read and write ratings and predictions as unquoted ``user,item,number`` lines with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.functions.numbers import parse_decimal
from oresift.functions.text import empty_to_null, field_count, leading_fields
from oresift.operators.relational import skew_join, with_columns_no_inline
from oresift.runtime import materialize
from oresift.sources.editions import current_version_path, new_edition
from oresift.sources.lines import (
    read_headers,
    assign_global_row_numbers,
    read_lines,
    scan_lines,
    write_lines,
)

# Prediction file headers for the neighbourhood model and the factor model.
NEIGHBOR_HEADER = "UserID,MovieId,Pred_rating"
FACTOR_HEADER = "userID,movieID,rating"

RATING_HEADER = "user_id,item_id,rating"


def _with_typed_fields(lines: DataFrame, value_col: str) -> DataFrame:
    user_id, item_id, raw_value = leading_fields(F.col("line_text"), 3)
    return with_columns_no_inline(
        lines,
        {"user_id": user_id, "item_id": item_id, value_col: parse_decimal(raw_value)},
    )


def read_ratings_skip_first(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings, skipping the first line of each file even if it is blank. Unparseable ratings are null.

    The files are parsed once and materialized to scratch storage.
    """
    parsed_df = materialize(
        _with_typed_fields(scan_lines(spark, path), "rating").drop("line_text"),
        "rating-lines",
    )
    first_lines_df = (
        parsed_df.filter(F.col("split_start") == 0)
        .groupBy("file_name")
        .agg(F.min("tick").alias("tick"))
    )
    # Safe to broadcast: one ID per file is smaller than the file listing.
    return parsed_df.join(
        F.broadcast(first_lines_df.select("tick")), "tick", "left_anti"
    ).select("user_id", "item_id", "rating")


def read_ratings_drop_header(spark: SparkSession, path: str) -> DataFrame:
    """Read ratings, dropping every line that equals the first line of its file. Unparseable ratings are null.

    ``rating_id`` sorts by file name and line position, so it can identify the latest rating for a user-item pair.
    """
    lines = skew_join(scan_lines(spark, path), read_headers(spark, path), "file_name")
    ratings_df = _with_typed_fields(
        lines.filter(F.col("line_text") != F.col("header")), "rating"
    )
    return ratings_df.select(
        F.struct("file_no", "split_start", "tick").alias("rating_id"),
        "user_id",
        "item_id",
        "rating",
    )


def rating_fields(lines: DataFrame) -> DataFrame:
    """Extract the raw string fields from numbered lines, skipping the first line of each file."""
    text = F.col("line_text")
    fields = zip(("user_id", "item_id", "rating_text"), leading_fields(text, 3))
    return lines.filter(F.col("line_no") != 1).select(
        "file_name",
        "line_no",
        field_count(text).alias("n_fields"),
        *(empty_to_null(field).alias(name) for name, field in fields),
    )


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Add typed fields to numbered lines, plus a ``problem`` column naming the first failed validation check.

    The checks run in this order: ``header``, ``short``, ``empty_id``, ``bad_rating``.
    """
    headers_df = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line_text").alias("header")
    )
    reject_reason = (
        F.when(F.col("line_text") == F.col("header"), "header")
        .when(field_count(F.col("line_text")) < 3, "short")
        .when((F.col("user_id") == "") | (F.col("item_id") == ""), "empty_id")
        .when(F.col("rating").isNull(), "bad_rating")
    )
    parsed_df = _with_typed_fields(
        skew_join(lines, materialize(headers_df, "headers"), "file_name", "left"),
        "rating",
    )
    return parsed_df.withColumn("problem", reject_reason).drop("header")


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Apply :func:`classify_rating_lines` and drop all header lines, including repeated ones."""
    return classify_rating_lines(lines).filter(~F.col("problem").eqNullSafe("header"))


def write_predictions(predictions_df: DataFrame, path: str, header: str) -> None:
    """Replace the export at ``path``. Each file has a header, and rows are sorted by IDs across files in name order."""
    line = F.concat_ws(",", "user_id", "item_id", F.col("prediction").cast("string"))
    with new_edition(predictions_df.sparkSession, path) as staging_dir:
        write_lines(
            predictions_df.withColumn("line_text", line),
            staging_dir,
            header,
            ["user_id", "item_id"],
        )


def write_ratings(ratings_df: DataFrame, path: str) -> None:
    """Replace the rating files at ``path``. Each file has a header so both recommenders can train on them."""
    line = F.concat_ws(",", "user_id", "item_id", F.col("rating").cast("string"))
    with new_edition(ratings_df.sparkSession, path) as staging_dir:
        write_lines(
            ratings_df.withColumn("line_text", line), staging_dir, RATING_HEADER
        )


def read_predictions(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read the current version of the exported predictions."""
    lines = spark.read.text(current_version_path(spark, path)).toDF("line_text")
    return _with_typed_fields(
        lines.filter(F.col("line_text") != header), "prediction"
    ).drop("line_text")


def read_numbered_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read the exported predictions with a 1-based ``row_no`` across all files."""
    lines = assign_global_row_numbers(
        read_lines(spark, current_version_path(spark, path)), header_lines=1
    )
    return _with_typed_fields(lines, "prediction").select(
        "row_no", "user_id", "item_id", "prediction"
    )
