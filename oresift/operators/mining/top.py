"""Top-k frequent itemset mining, which needs no support threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.operators.mining.containment import containment_join, project_baskets
from oresift.operators.mining.frequent import mine_vocabulary
from oresift.operators.mining.index import (
    MiningLimits,
    build_vocabulary,
    count_items_and_baskets,
)
from oresift.operators.mining.support import MinSupport
from oresift.operators.relational import top_k
from oresift.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


def _leaders(itemsets: DataFrame, k: int) -> DataFrame:
    return (
        itemsets.select("items", "support")
        .orderBy(F.desc("support"), F.size("items"), "items")
        .limit(k)
    )


def _first_lexicographic_pairs(basket_items: DataFrame, k: int) -> DataFrame:
    """Return the pairs among each basket's first ``k + 1`` items. Any other pair sorts after at least ``k`` of these."""
    first_items = top_k(
        basket_items.select("basket_id", "item").distinct(),
        ["basket_id"],
        ["item"],
        k + 1,
    ).drop("place")
    item_pairs = first_items.join(
        first_items.toDF("basket_id", "later"), "basket_id"
    ).filter(F.col("item") < F.col("later"))
    return item_pairs.select(F.array("item", "later").alias("items"))


def _top_k_pairs(basket_items: DataFrame, k: int, limits: MiningLimits) -> DataFrame:
    """Return the top ``k`` item pairs by lowering the support threshold until enough pairs meet it.

    The initial threshold is based on the ``3 * k`` most frequent items. If pairs with a support of 1 are needed,
    they are ranked lexicographically.
    """
    item_counts = count_items_and_baskets(basket_items)
    top_items = (
        item_counts.filter(F.col("item").isNotNull()).orderBy(F.desc("n")).limit(3 * k)
    )
    threshold = max(2, top_items.agg(F.min("n")).first()[0] or 0)
    while True:
        itemsets = mine_vocabulary(
            basket_items,
            build_vocabulary(item_counts, MinSupport(threshold), limits),
            2,
            limits,
        )
        top_pairs, n_top_pairs = materialize_with_count(
            _leaders(itemsets.filter(F.size("items") == 2), k), "leaders"
        )
        if n_top_pairs == k:
            return top_pairs
        if threshold == 2:
            rare_pairs = (
                _first_lexicographic_pairs(basket_items, k)
                .join(top_pairs, "items", "left_anti")
                .withColumn("support", F.lit(1))
            )
            return materialize(
                _leaders(top_pairs.unionByName(rare_pairs), k), "leaders"
            )
        threshold = max(2, threshold // 4)


def _generate_candidates(top_itemsets: DataFrame, size: int) -> DataFrame:
    """Generate Apriori candidates by joining itemsets of the given size that differ only in their last item."""
    prefixed = top_itemsets.filter(F.size("items") == size).select(
        "items", F.slice("items", 1, size - 1).alias("prefix")
    )
    last_item = F.element_at("items", -1)
    joined = prefixed.join(
        prefixed.select("prefix", last_item.alias("tail")), "prefix"
    ).filter(last_item < F.col("tail"))
    return joined.select(F.array_append("items", F.col("tail")).alias("items"))


def top_k_itemsets(
    basket_items: DataFrame, k: int = 100, limits: MiningLimits = MiningLimits()
) -> DataFrame:
    """Return the top ``k`` itemsets of two or more items, by descending support, then size, then lexicographic order.

    An itemset ranks after all of its subsets, so only itemsets in the current top ``k`` need to be extended.
    """
    top_itemsets = _top_k_pairs(basket_items, k, limits)
    baskets = materialize(
        project_baskets(basket_items, top_itemsets)
        .select("basket")
        .filter(F.size("basket") > 2),
        "baskets",
    )
    size, n_of_size = 2, k
    while n_of_size > size:
        matches = containment_join(baskets, _generate_candidates(top_itemsets, size))
        candidate_supports = matches.groupBy("items").agg(F.count("*").alias("support"))
        size += 1
        top_itemsets, metrics = materialize_with_metrics(
            _leaders(top_itemsets.unionByName(candidate_supports), k),
            "leaders",
            n_of_size=F.count_if(F.size("items") == size),
        )
        n_of_size = metrics["n_of_size"]
    sorted_itemsets = F.sort_array(
        F.collect_list(F.struct(-F.col("support"), F.size("items"), "items", "support"))
    )
    ranked = top_itemsets.agg(sorted_itemsets.alias("ranked")).select(
        F.posexplode("ranked").alias("at", "leader")
    )
    return ranked.select(
        (F.col("at") + 1).alias("place"), "leader.items", "leader.support"
    )
