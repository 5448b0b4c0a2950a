"""Column expressions for searching sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted, non-empty array that are less than ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(F.log2(F.size(sorted_array) + 0.5).cast("int"), F.lit(0), F.lit(-1)),
        F.lit(0),
        search_step,
    )
