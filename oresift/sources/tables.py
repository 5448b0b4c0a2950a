"""Read schemas and a reader for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "survey_responses": (
        "respondent bigint, country string, employment string, years_coding string, tools string, "
        "currency string, salary string, salary_type string, remark string"
    ),
    "ratings_train": "rating_id bigint, user_id string, item_id string, rating double",
    "ratings_test": "user_id string, item_id string, rating double",
    "rating_updates": (
        "update_id bigint, user_id string, item_id string, rating double, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "basket_pairs": "basket_id string, item string",
    "watched_itemsets": "watch_id bigint, words array<string>",
    "survey_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "basket_lines": LINES_SCHEMA,
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_brand string",
    "documents": "doc_id bigint, text string, lang string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
