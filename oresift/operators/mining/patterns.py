"""Association rules and summaries derived from a complete frequent itemset table, without rescanning the baskets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.operators.mining.support import MinSupport
from oresift.operators.relational import skew_join


def _leave_one_out_subsets(itemsets: DataFrame) -> DataFrame:
    """Explode itemsets of two or more items into one row per ``item``, with the remaining items in ``rest``."""
    exploded = itemsets.filter(F.size("items") > 1).withColumn(
        "item", F.explode("items")
    )
    return exploded.withColumn("rest", F.array_remove("items", F.col("item")))


def association_rules(itemsets: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Generate rules from an ``antecedent`` itemset to one ``consequent`` item, with support, confidence and lift."""
    antecedents = itemsets.select("segment", "items", "support").toDF(
        "segment", "rest", "rest_support"
    )
    singletons = itemsets.filter(F.size("items") == 1)
    consequents = singletons.select("segment", F.get("items", 0), "support").toDF(
        "segment", "item", "item_support"
    )
    rules = (
        skew_join(
            _leave_one_out_subsets(itemsets),
            antecedents,
            ["segment", "rest"],
            null_safe=True,
        )
        .withColumn("confidence", F.col("support") / F.col("rest_support"))
        .filter(F.col("confidence") >= min_confidence)
    )
    return skew_join(rules, consequents, ["segment", "item"], null_safe=True).select(
        "segment",
        F.col("rest").alias("antecedent"),
        F.col("item").alias("consequent"),
        "support",
        "confidence",
        (F.col("confidence") * F.col("n_baskets") / F.col("item_support")).alias(
            "lift"
        ),
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return itemsets with no superset of equal support. ``is_maximal`` flags those with no frequent superset."""
    superset_supports = (
        _leave_one_out_subsets(itemsets)
        .groupBy("segment", F.col("rest").alias("items"))
        .agg(F.max("support").alias("best_extension"))
    )
    max_superset_support = F.col("best_extension")
    return (
        skew_join(
            itemsets, superset_supports, ["segment", "items"], "left", null_safe=True
        )
        .filter(
            max_superset_support.isNull() | (max_superset_support < F.col("support"))
        )
        .select(*itemsets.columns, max_superset_support.isNull().alias("is_maximal"))
    )


def count_at_thresholds(
    itemsets: DataFrame, thresholds: Mapping[int, MinSupport], label_col: str
) -> DataFrame:
    """Count the frequent itemsets and their distinct items per segment, support threshold and itemset size.

    The itemsets must have been mined at the lowest threshold. The keys of ``thresholds`` are written to ``label_col``.
    """
    threshold_structs = [
        F.struct(
            F.lit(key).alias(label_col),
            threshold.threshold(F.col("n_baskets")).alias("min_support"),
        )
        for key, threshold in thresholds.items()
    ]
    return (
        itemsets.select(
            "segment", "items", "support", F.inline(F.array(*threshold_structs))
        )
        .filter(F.col("support") >= F.col("min_support"))
        .select("*", F.posexplode("items").alias("position", "item"))
        .groupBy("segment", label_col, F.size("items").alias("n_items"), "min_support")
        .agg(
            F.count_if(F.col("position") == 0).alias("n_itemsets"),
            F.count_distinct("item").alias("n_distinct_items"),
        )
    )
