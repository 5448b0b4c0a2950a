"""Exact and approximate quantiles per group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.operators.relational import running_total, skew_join
from oresift.runtime import materialize


def value_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Count the occurrences (``times``) of each ``value`` of a column per group, materialized for reuse."""
    counts = df.groupBy(*keys, F.col(column).alias("value")).agg(
        F.count("*").alias("times")
    )
    return materialize(counts, "value-counts")


def exact_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return the size ``n`` and the values at ranks ``ceil(n * fraction)`` for each group of :func:`value_counts`.

    Unlike Spark's exact ``percentile``, this never holds a group's values in the memory of one task.
    """
    group_sizes = counts.groupBy(*keys).agg(F.sum("times").alias("n"))
    cumulative_counts = running_total(
        counts, keys, ["value"], F.col("times"), "last_place"
    )
    quantile_aggs = []
    for name, fraction in quantiles.items():
        reaches_rank = (
            F.col("last_place") * fraction.denominator
            >= F.col("n") * fraction.numerator
        )
        quantile_aggs.append(F.min(F.when(reaches_rank, F.col("value"))).alias(name))
    return (
        skew_join(cumulative_counts, group_sizes, keys, null_safe=True)
        .groupBy(*keys, "n")
        .agg(*quantile_aggs)
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Return one row per group and percentile (``pct``), with a rank error of at most ``n / accuracy``."""
    sketch = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.count(column).alias("n"),
            F.map_from_arrays(F.lit(list(percentiles)), sketch).alias("found"),
        )
        .select(*keys, "n", F.explode("found").alias("pct", column))
        .select(*keys, "pct", "n", column)
    )
