"""Find the baskets that contain given itemsets, using an equi-join on each itemset's rarest item."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.functions.itemsets import canonical_itemset, is_subset
from oresift.operators.relational import skew_join
from oresift.runtime import materialize


def parse_watchlist(watchlist: DataFrame) -> DataFrame:
    """Return ``watch_id`` and ``items`` for the watchlist entries whose ``words`` contain at least one item."""
    itemsets = watchlist.select(
        "watch_id", canonical_itemset(F.col("words")).alias("items")
    )
    return itemsets.filter(F.size("items") > 0)


def distinct_items(itemsets: DataFrame) -> DataFrame:
    """Return the distinct ``item`` values across all itemsets."""
    return itemsets.select(F.explode("items").alias("item")).distinct()


def project_baskets(pairs: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Restrict each ``basket`` to the items in ``itemsets``, which bounds its length. Empty baskets are dropped."""
    relevant_pairs = skew_join(pairs, distinct_items(itemsets), "item", "left_semi")
    return relevant_pairs.groupBy("basket_id").agg(
        F.collect_set("item").alias("basket")
    )


def containment_join(
    baskets: DataFrame, itemsets: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row of ``baskets`` to each distinct row of ``itemsets`` whose ``items`` are a subset of its ``basket``.

    ``by`` lists additional join keys. The baskets are scanned twice: the first pass finds each itemset's
    rarest item, since only the baskets that contain that item need to be checked.
    """
    join_keys = [*by, "item"]
    basket_items = baskets.withColumn("item", F.explode("basket"))
    frequencies = basket_items.groupBy(*join_keys).agg(F.count("*").alias("frequency"))
    items_by_frequency = F.sort_array(F.collect_list(F.struct("frequency", "item")))[
        "item"
    ]
    anchors = (
        skew_join(
            itemsets.withColumn("item", F.explode("items")),
            frequencies,
            join_keys,
            "left",
            null_safe=True,
        )
        .groupBy(*itemsets.columns)
        .agg(
            items_by_frequency[0].alias("item"),
            F.slice(items_by_frequency, 2, F.size("items")).alias("others"),
        )
    )
    candidates = skew_join(
        basket_items, materialize(anchors, "anchors"), join_keys, null_safe=True
    )
    return candidates.filter(is_subset("others", "basket")).drop(
        "item", "others", "basket"
    )


def count_itemsets(pairs: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return the distinct rows of ``itemsets`` that occur in at least one basket, with their ``support``."""
    baskets = materialize(project_baskets(pairs, itemsets).drop("basket_id"), "baskets")
    return (
        containment_join(baskets, itemsets)
        .groupBy(*itemsets.columns)
        .agg(F.count("*").alias("support"))
    )


def find_containing_baskets(pairs: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return each itemset row with the ``basket_id`` and full ``basket_size`` of every basket that contains it."""
    baskets = materialize(project_baskets(pairs, itemsets), "baskets")
    sizes = pairs.groupBy("basket_id").agg(
        F.count_distinct("item").cast("int").alias("basket_size")
    )
    return containment_join(baskets, itemsets).join(sizes, "basket_id")
