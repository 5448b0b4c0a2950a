"""Read baskets from unquoted, headerless ``basket_id,item`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.functions.text import leading_fields


def _with_fields(lines: DataFrame) -> DataFrame:
    basket_id, item = leading_fields(F.col("line_text"), 2)
    return lines.withColumns({"basket_id": basket_id, "item": item})


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """Add ``basket_id`` and ``item`` columns, plus a ``problem`` column that flags lines without a comma."""
    return _with_fields(lines).withColumn(
        "problem", F.when(~F.col("line_text").contains(","), "no_comma")
    )


def parse_basket_pairs(lines: DataFrame) -> DataFrame:
    """Return the first two fields, unmodified, of each line that contains a comma."""
    return _with_fields(lines.filter(F.col("line_text").contains(","))).select(
        "basket_id", "item"
    )


def read_basket_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``basket_id`` and ``item`` from the text files at ``path``."""
    return parse_basket_pairs(spark.read.text(path).toDF("line_text"))
