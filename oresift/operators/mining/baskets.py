"""Helpers for building, counting and sampling baskets, and for computing single-item support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.functions.numbers import hash_bucket
from oresift.runtime import materialize

_SAMPLE_BUCKETS = 2**40


def build_baskets(pairs: DataFrame) -> DataFrame:
    """Return one row per basket with its sorted distinct ``items`` and ``n_rows``, which includes duplicates."""
    items = F.sort_array(F.collect_set("item"))
    return pairs.groupBy("basket_id").agg(
        items.alias("items"), F.count("*").alias("n_rows")
    )


def count_baskets(pairs: DataFrame) -> int:
    """Return the number of distinct baskets."""
    return pairs.select("basket_id").distinct().count()


def item_supports(pairs: DataFrame) -> DataFrame:
    """Return one row per item with its ``support`` and ``n_rows``, which includes duplicates."""
    pair_counts = pairs.groupBy("basket_id", "item").agg(F.count("*").alias("n_rows"))
    return pair_counts.groupBy("item").agg(
        F.count("*").alias("support"), F.sum("n_rows").alias("n_rows")
    )


def assign_basket_ids(df: DataFrame) -> DataFrame:
    """Assign a ``basket_id`` to each row with a non-empty ``basket`` array, and materialize to keep the ids stable."""
    with_ids = df.withColumn("basket_id", F.monotonically_increasing_id())
    return materialize(with_ids.filter(F.size("basket") > 0), "baskets")


def explode_baskets(baskets: DataFrame) -> DataFrame:
    """Explode the ``basket`` array into one row per item."""
    return baskets.withColumn("item", F.explode("basket")).drop("basket")


def sample_baskets(pairs: DataFrame, rate: float, seed: int) -> DataFrame:
    """Return all pairs from a random fraction of the baskets. Sampling by a hash of the id avoids a shuffle."""
    return pairs.filter(
        hash_bucket(_SAMPLE_BUCKETS, F.lit(seed), "basket_id") < rate * _SAMPLE_BUCKETS
    )
