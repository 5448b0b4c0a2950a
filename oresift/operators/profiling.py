"""Data profiling for sizing a run before it starts: missing values, key skew and cardinality."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.operators.relational import top_k, union_all
from oresift.operators.salaries import NOT_ANSWERED


def _counts_by_column(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per column ``name`` and ``value`` in a single scan."""
    unpivoted = df.unpivot([], list(columns), "name", "value")
    return unpivoted.groupBy("name", "value").agg(F.count("*").alias("n_rows"))


def profile_columns(responses: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per text column with its missing and distinct counts, most frequent answer and max length."""
    placeholder_rows = responses.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(columns))).alias("name"), F.lit(0).alias("n_rows")
    )
    counts = _counts_by_column(responses, columns).unionByName(
        placeholder_rows, allowMissingColumns=True
    )
    value = F.coalesce("value", F.lit(""))
    n_rows = F.col("n_rows")
    is_answered = ~value.isin("", NOT_ANSWERED)
    conditions = {
        "n_null": value == "",
        "n_na": value == NOT_ANSWERED,
        "n_answered": is_answered,
    }
    most_frequent = F.min(
        F.when(is_answered, F.struct((-n_rows).alias("rarity"), value.alias("answer")))
    )
    return counts.groupBy(F.col("name").alias("column_name")).agg(
        *(
            F.sum(F.when(condition, n_rows).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        F.count_if(is_answered).alias("n_distinct"),
        most_frequent["answer"].alias("top_answer"),
        (-most_frequent["rarity"]).alias("top_count"),
        F.max(F.when(is_answered, F.length(value))).alias("max_length"),
    )


def top_keys_by_count(
    tables: Sequence[tuple[DataFrame, Sequence[str]]], k: int = 10
) -> DataFrame:
    """Return the ``k`` most frequent values of each key column, given ``(df, key_columns)`` pairs."""
    counts = union_all(_counts_by_column(df, keys) for df, keys in tables)
    totals = counts.groupBy("name").agg(
        F.sum("n_rows").alias("total"), F.count("*").alias("n_values")
    )
    return (
        top_k(counts, ["name"], [F.desc("n_rows"), "value"], k)
        .join(totals, "name")
        .select(
            F.col("name").alias("key_name"),
            "place",
            F.col("value").alias("key_value"),
            "n_rows",
            (F.col("n_rows") / F.col("total")).alias("row_share"),
            "n_values",
        )
    )


def estimate_distinct(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate the distinct counts of several column combinations in one scan, with about 1% error.

    A theta sketch retains the smallest hashes, so the estimate is unaffected by row order or duplicates.
    """
    estimates = [
        F.theta_sketch_estimate(F.theta_sketch_agg(F.xxhash64(*columns), 14)).alias(
            name
        )
        for name, columns in column_groups.items()
    ]
    return (
        df.agg(F.count("*").alias("n_rows"), *estimates)
        .unpivot("n_rows", list(column_groups), "quantity", "estimate")
        .select("quantity", "n_rows", "estimate")
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float = 0.001) -> DataFrame:
    """Find all values in at least ``min_share`` of the non-null rows, and none below half that, in fixed memory.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of the row count. It is sized
    to keep the error below a quarter of ``min_share``, and the threshold is halfway between the two guarantees.
    """
    sketch = F.call_function(
        "approx_top_k",
        F.col(column),
        F.lit(math.ceil(2 / min_share)),
        F.lit(math.ceil(16 / min_share)),
    )
    return (
        df.filter(F.col(column).isNotNull())
        .agg(F.count("*").alias("total_rows"), sketch.alias("top"))
        .select(F.inline("top").alias(column, "estimate"), "total_rows")
        .filter(F.col("estimate") >= 0.75 * min_share * F.col("total_rows"))
    )
