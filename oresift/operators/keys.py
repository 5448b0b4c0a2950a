"""Compact surrogate keys that replace long ids in a shuffle. Unlike dictionary encoding, they need no join."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.operators.relational import union_all

KeyEncoder = Callable[[Column], Column]


def whole_id(value: Column) -> Column:
    """Use the id unchanged as its key."""
    return value


def _hashed(value: Column) -> Column:
    return F.when(value.isNotNull(), F.xxhash64(value))


def choose_key_encoder(*id_dfs: DataFrame) -> KeyEncoder:
    """Return an encoder that is collision-free within each DataFrame, given as a single column of distinct ids.

    Uses a 64-bit hash, and falls back to the original ids if there is a hash collision.
    """
    keys = union_all(
        ids.select(F.lit(i), _hashed(ids[0])).toDF("kind", "key")
        for i, ids in enumerate(id_dfs)
    )
    return (
        _hashed
        if keys.groupBy("kind", "key").count().filter(F.col("count") > 1).isEmpty()
        else whole_id
    )
