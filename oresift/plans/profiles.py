"""Queries that profile the inputs and their partition layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.operators import partitioning, profiling
from oresift.operators.salaries import filter_has_salary
from oresift.plans import inputs
from oresift.sources.tables import read_table

LAYOUT_PARTITIONS = 20


def survey_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column of the raw responses: missing and distinct counts, mode and maximum length."""
    responses = read_table(spark, data_dir, "survey_responses")
    return profiling.profile_columns(
        responses, [name for name, dtype in responses.dtypes if dtype == "string"]
    )


def survey_spread_evenly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all responses in 20 evenly sized partitions and return the row count of each."""
    repartitioned_df = partitioning.repartition_round_robin(
        read_table(spark, data_dir, "survey_responses"), LAYOUT_PARTITIONS
    )
    output_df = inputs.write_output(repartitioned_df, output_dir)
    sizes = partitioning.partition_sizes(output_df, LAYOUT_PARTITIONS)
    return sizes.withColumn("total_rows", F.lit(output_df.count()).cast("bigint"))


def survey_partition_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the skew across 20 partitions when responses with a salary are partitioned by country."""
    countries = filter_has_salary(inputs.read_responses(spark, data_dir)).select(
        "country"
    )
    repartitioned_df = partitioning.repartition_by_key(
        countries, "country", LAYOUT_PARTITIONS
    )
    return partitioning.key_counts_by_partition(repartitioned_df, "country")


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each grouping and join key used by the jobs."""
    return profiling.top_keys_by_count(
        [
            (read_table(spark, data_dir, "survey_responses"), ["country"]),
            (read_table(spark, data_dir, "ratings_train"), ["user_id", "item_id"]),
            (read_table(spark, data_dir, "basket_pairs"), ["basket_id", "item"]),
        ]
    )


def approx_input_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, items, baskets, words and pairs without shuffling the values."""
    rating_cardinalities = profiling.estimate_distinct(
        inputs.read_training_rows(spark, data_dir),
        {
            "users": ["user_id"],
            "rated_items": ["item_id"],
            "rated_pairs": ["user_id", "item_id"],
        },
    )
    basket_cardinalities = profiling.estimate_distinct(
        inputs.basket_pairs(spark, data_dir),
        {
            "baskets": ["basket_id"],
            "words": ["item"],
            "basket_words": ["basket_id", "item"],
        },
    )
    return rating_cardinalities.unionByName(basket_cardinalities)


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that account for at least 0.1% of all occurrences, without keeping a counter for every word."""
    return profiling.heavy_hitters(inputs.basket_pairs(spark, data_dir), "item")
