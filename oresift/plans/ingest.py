"""Queries that validate incoming files and ingest them, along with the rating update feed, into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.functions.itemsets import itemset_columns
from oresift.maintenance import baskets, deliveries, ratings, salaries
from oresift.operators.ratings import PAIR_KEY, audit_lines, split_by_arrival
from oresift.operators.salaries import mean_pay
from oresift.plans import inputs
from oresift.sources.rating_files import classify_rating_lines, rating_fields
from oresift.sources.store import Store
from oresift.sources.survey_files import SURVEY_RECORD_FIELDS
from oresift.sources.tables import read_table


def survey_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load survey files as string columns and return all records, with ``accepted`` false for malformed quoting."""
    store = inputs.output_store(spark, output_dir)
    deliveries.load_files(
        store, read_table(spark, data_dir, "survey_lines"), deliveries.SURVEY_FILES
    )
    accepted = store.read(deliveries.SURVEY_FILES.table).withColumn(
        "accepted", F.lit(True)
    )
    quarantined = store.read(deliveries.QUARANTINE).withColumn("accepted", F.lit(False))
    records = accepted.unionByName(quarantined, allowMissingColumns=True)
    return records.select("file_name", "line_no", "accepted", *SURVEY_RECORD_FIELDS)


def ratings_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load rating files into a typed table, dropping all header lines and quarantining invalid lines."""
    store = inputs.output_store(spark, output_dir)
    deliveries.load_files(
        store, read_table(spark, data_dir, "rating_lines"), deliveries.RATING_FILES
    )
    return store.read(deliveries.RATING_FILES.table)


def basket_files_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load basket files into a table of basket-item pairs, quarantining lines without a comma."""
    store = inputs.output_store(spark, output_dir)
    deliveries.load_files(
        store, read_table(spark, data_dir, "basket_lines"), deliveries.BASKET_FILES
    )
    return store.read(deliveries.BASKET_FILES.table)


def ratings_scan_skip_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw fields of the rating files, skipping the first line of each file."""
    return rating_fields(read_table(spark, data_dir, "rating_lines"))


def rating_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per rating file, the lines that would break a recommender or distort its results."""
    return audit_lines(
        classify_rating_lines(read_table(spark, data_dir, "rating_lines"))
    )


def ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 2,
) -> DataFrame:
    """Upsert all rating updates into the stored training ratings in batches and report each pair's outcome."""
    store = inputs.output_store(spark, output_dir)
    ratings.store_training_ratings(store, inputs.read_training_rows(spark, data_dir))
    for batch in split_by_arrival(inputs.read_update_rows(spark, data_dir), n_batches):
        ratings.merge_updates(store, batch)
    outcome = (
        F.when(F.col("update_id").isNull(), "kept")
        .when(F.col("in_training"), "replaced")
        .otherwise("inserted")
    )
    return store.read(ratings.CURRENT_RATINGS).select(
        *PAIR_KEY, "rating", "update_id", outcome.alias("outcome")
    )


def baskets_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming basket files into the stored baskets and report the number of items added to each."""
    store = inputs.output_store(spark, output_dir)
    baskets.init_baskets_table(store, inputs.basket_pairs(spark, data_dir))
    baskets.merge_basket_files(store, read_table(spark, data_dir, "basket_lines"))
    return store.read(baskets.BASKETS).select(
        "basket_id", *itemset_columns(), "n_added"
    )


def salary_stats_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming survey files into the stored pay statistics by country."""
    store = inputs.output_store(spark, output_dir)
    salaries.init_pay_summary(store, inputs.read_responses(spark, data_dir))
    salaries.merge_survey_files(store, read_table(spark, data_dir, "survey_lines"))
    return (
        store.read(salaries.PAY_SUMMARY)
        .withColumn("avg_salary", mean_pay())
        .drop("total_salary")
    )


def id_dictionary_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the training ids, extend the stored dictionary with ids from the feed, and compare it to version 1."""
    store = inputs.output_store(spark, output_dir)
    ratings.extend_id_codes(store, read_table(spark, data_dir, "ratings_train"))
    ratings.extend_id_codes(store, read_table(spark, data_dir, "rating_updates"))
    initial_codes = (
        Store(spark, store.path, version=1)
        .read(ratings.ID_CODES)
        .withColumnRenamed("code", "first_code")
    )
    joined = store.read(ratings.ID_CODES).join(initial_codes, ["kind", "id"], "left")
    return joined.select(
        "kind", "id", F.col("first_code").isNull().alias("is_new"), "first_code", "code"
    )
