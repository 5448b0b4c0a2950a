"""Joins, rankings and running totals that stay parallel under key skew."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oresift.functions.numbers import ceil_div, hash_bucket
from oresift.runtime import materialize

_MAX_PARTITIONS = 2**24
_PAGE_SIZE = 16

# Maximum size of the broadcast Bloom filter bitmap, in 64-bit words.
_BITMAP_WORDS = 2**18


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    The optimizer inlines an ordinary column's expression into every downstream filter that references it, but
    it does not inline through a generator, so the columns are wrapped in one that yields exactly one row.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def _reset_partitioning(df: DataFrame) -> DataFrame:
    """Hide the partitioning from the optimizer. Coalescing to a higher partition count moves no data."""
    return df.coalesce(_MAX_PARTITIONS)


def _join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only if both inputs come directly from their shuffles and nothing downstream
    relies on the join's partitioning. Joining facts to their own per-key aggregate, or grouping by the join key
    afterwards, silently disables this, so partitioning is reset on both inputs and on the output. Spark still
    broadcasts a side that is small enough. With ``null_safe``, null keys match each other.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left = _reset_partitioning(left)
    right = _reset_partitioning(right)
    joined = (
        _join_null_safe(left, right, join_keys, how)
        if null_safe
        else left.join(right, join_keys, how)
    )
    return _reset_partitioning(joined)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus a few false positives, without a semi join's shuffle of ``df``.

    Keys are hashed into a bitmap of bounded size, so the false positive rate rises with many millions of keys.
    """
    bit_index = hash_bucket(64 * _BITMAP_WORDS, key).cast("int")
    word = F.shiftright(bit_index, 6)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    bitmap = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return df.join(
        F.broadcast(bitmap),
        (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0),
        "left_semi",
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task applies the limit before the
    shuffle, so no single task receives all the rows of a skewed group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group. ``order_by`` must be unique within a group.

    A plain window sorts each group in one task. Here groups are range-partitioned, each partition is summed
    independently, and only the partition totals are accumulated per group.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    partitioned = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )
    range_keys = [*keys, "_range"]
    offset = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_range")) - F.col(
        "_total"
    )
    totals = partitioned.groupBy(*range_keys).agg(F.sum(weight).alias("_total"))
    offsets = totals.select(*range_keys, offset.alias("_before"))
    local_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _join_null_safe(partitioned, offsets, range_keys, "inner")
        .withColumn(output_col, F.col("_before") + F.sum(weight).over(local_window))
        .drop("_range", "_before")
    )


def join_top_n(
    requests: DataFrame,
    candidates: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Join each request to the first ``depth`` candidates with the same ``key``, ranked by ``order_by``.

    ``depth`` is a column of ``requests`` and must be at least 1. Candidates are paginated and each request joins
    only the pages it needs, so its cost does not depend on the number of candidates.
    """
    ranked = running_total(candidates, [key], order_by, F.lit(1), "_position")
    paginated = ranked.withColumn("_page", ceil_div(F.col("_position"), _PAGE_SIZE))
    required_pages = F.sequence(
        F.lit(1).cast("bigint"), ceil_div(F.col("depth"), _PAGE_SIZE)
    )
    return (
        skew_join(
            requests.withColumn("_page", F.explode(required_pages)),
            paginated,
            [key, "_page"],
        )
        .filter(F.col("_position") <= F.col("depth"))
        .drop("_page", "_position")
    )
