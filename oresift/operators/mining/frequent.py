"""Mine all frequent itemsets with the exact algorithm best suited to the data."""

from __future__ import annotations

import contextlib
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.operators.mining import apriori, son
from oresift.operators.mining.baskets import count_baskets, sample_baskets
from oresift.operators.mining.index import (
    BasketIndex,
    MiningLimits,
    Vocabulary,
    build_vocabulary,
    count_items_and_baskets,
)
from oresift.operators.mining.support import MinSupport
from oresift.operators.neighbors.similarity import Neighborhoods
from oresift.operators.relational import skew_join, union_all
from oresift.runtime import materialize, materialize_with_metrics

_RESULT_COLUMNS = ["segment", "n_baskets", "items", "support"]
_ANCHORED_COLUMNS = ["anchor", "rest", "support"]


def frequent_itemsets(
    pairs: DataFrame,
    min_support: MinSupport,
    max_size: float = math.inf,
    limits: MiningLimits = MiningLimits(),
) -> DataFrame:
    """Return all non-empty frequent itemsets as ``segment``, the segment's ``n_baskets``, ``items`` and ``support``."""
    return mine_vocabulary(
        pairs,
        build_vocabulary(count_items_and_baskets(pairs), min_support, limits),
        max_size,
        limits,
    )


def mine_vocabulary(
    pairs: DataFrame, vocabulary: Vocabulary, max_size: float, limits: MiningLimits
) -> DataFrame:
    """Compute :func:`frequent_itemsets` from a prebuilt vocabulary of candidate items and their thresholds.

    SON is preferred because it takes two passes regardless of itemset size. If the threshold is too low to split
    across the chunks, or a chunk overflows, mining falls back to level-wise Apriori. For a very large
    vocabulary, the problem is first split into one small subproblem per item.
    """
    if vocabulary.size > limits.dense_items and "segment" not in pairs.columns:
        return _mine_by_rarest_item(pairs, vocabulary, max_size, limits)
    return _mine_bitmaps(pairs, vocabulary, max_size, limits)


def _mine_bitmaps(
    pairs: DataFrame, vocabulary: Vocabulary, max_size: float, limits: MiningLimits
) -> DataFrame:
    index = BasketIndex.of_pairs(pairs, vocabulary, limits)
    if vocabulary.chunks_can_be_mined:
        with contextlib.suppress(son.ChunkOverflowError):
            supports = son.verified_candidates(
                index, max_size, limits.itemsets_per_task
            )
            return supports.filter(apriori.is_frequent()).select(*_RESULT_COLUMNS)
    return apriori.mine_levels(index, max_size).select(*_RESULT_COLUMNS)


def _mine_by_rarest_item(
    pairs: DataFrame, vocabulary: Vocabulary, max_size: float, limits: MiningLimits
) -> DataFrame:
    """Find the frequent pairs among co-occurring items, then mine larger itemsets separately for each ``anchor``.

    An itemset's anchor is its rarest item. The remaining items are frequent within the baskets that contain the
    anchor, and each is a more common item that forms a frequent pair with it. Even a very common anchor has few.
    """
    basket_items = (
        skew_join(pairs, vocabulary.items, "item", "left_semi")
        .select("basket_id", "item")
        .distinct()
    )
    basket_items = materialize(basket_items, "members")
    supports = basket_items.groupBy("item").agg(F.count("*").alias("support"))
    frequent_items, metrics = materialize_with_metrics(
        supports.join(vocabulary.items, "item").filter(apriori.is_frequent()),
        "singles",
        min_count=F.max("min_count"),
    )
    min_count = metrics["min_count"]
    if min_count == 1:
        return _mine_bitmaps(basket_items, vocabulary, max_size, limits)

    results = [
        frequent_items.select("item", F.array().cast("array<string>"), "support")
    ]
    if min_count and max_size >= 2:
        anchor_pairs = materialize(
            _frequent_anchor_pairs(basket_items, frequent_items, min_count), "partners"
        )
        results.append(anchor_pairs.select("anchor", F.array("item"), "support"))
        if max_size >= 3:
            conditional_baskets = _conditional_baskets(basket_items, anchor_pairs)
            conditional_itemsets = frequent_itemsets(
                conditional_baskets, MinSupport(min_count), max_size - 1, limits
            )
            results.append(
                conditional_itemsets.filter(F.size("items") > 1).select(
                    "segment", "items", "support"
                )
            )
    anchor_metadata = frequent_items.select(
        "segment", "n_baskets", F.col("item").alias("anchor")
    )
    itemsets = skew_join(
        union_all(df.toDF(*_ANCHORED_COLUMNS) for df in results),
        anchor_metadata,
        "anchor",
    )
    return itemsets.withColumn(
        "items", F.sort_array(F.array_append("rest", F.col("anchor")))
    ).select(*_RESULT_COLUMNS)


def _frequent_anchor_pairs(
    basket_items: DataFrame, frequent_items: DataFrame, min_count: int
) -> DataFrame:
    """Return the frequent pairs as ``anchor`` and ``item``.

    Reuses the user similarity join to count co-occurrences, treating items as users and baskets as rated items.
    """
    ratings = basket_items.select(
        "item", F.col("basket_id").cast("string"), F.lit(1.0)
    ).toDF("user_id", "item_id", "rating")
    cooccurrences = Neighborhoods(ratings).similarities(min_common=min_count)
    symmetric_pairs = cooccurrences.select("user_id", "neighbor_id", "n_common").toDF(
        "anchor", "item", "support"
    )
    for side in ("anchor", "item"):
        ranks = frequent_items.select("item", F.struct("support", "item")).toDF(
            side, f"{side}_rank"
        )
        symmetric_pairs = skew_join(symmetric_pairs, ranks, side)
    return symmetric_pairs.filter("anchor_rank < item_rank").select(
        "anchor", "item", "support"
    )


def _conditional_baskets(basket_items: DataFrame, anchor_pairs: DataFrame) -> DataFrame:
    """Build one segment per anchor with at least two paired items, holding its baskets restricted to those items.

    To intersect a basket's items with an anchor's paired items, the shorter list is expanded and then
    semi-joined against the longer one.
    """
    anchor_pairs = anchor_pairs.select("anchor", "item")
    anchor_sizes = (
        anchor_pairs.groupBy("anchor")
        .agg(F.count("*").alias("n_partners"))
        .filter("n_partners > 1")
    )
    candidate_items = skew_join(
        basket_items, anchor_pairs.select("item").distinct(), "item", "left_semi"
    )
    basket_sizes = (
        candidate_items.groupBy("basket_id")
        .agg(F.count("*").alias("n_offered"))
        .filter("n_offered > 1")
    )
    anchor_baskets = skew_join(
        basket_items.withColumnRenamed("item", "anchor"), anchor_sizes, "anchor"
    )
    anchor_baskets = materialize(
        skew_join(anchor_baskets, basket_sizes, "basket_id"), "holders"
    )
    by_basket = skew_join(
        anchor_baskets.filter("n_offered < n_partners"), candidate_items, "basket_id"
    )
    by_anchor = skew_join(
        anchor_baskets.filter("n_offered >= n_partners"), anchor_pairs, "anchor"
    )
    matches = skew_join(
        by_basket, anchor_pairs, ["anchor", "item"], "left_semi"
    ).unionByName(
        skew_join(by_anchor, basket_items, ["basket_id", "item"], "left_semi")
    )
    matches = matches.select("anchor", "basket_id", "item")
    return materialize(
        matches.withColumnRenamed("anchor", "segment"), "anchored-baskets"
    )


def estimate_frequent_itemsets(
    pairs: DataFrame,
    min_support: MinSupport,
    sample_size: int = 100_000,
    max_rate: float = 0.5,
    seed: int = 1,
) -> DataFrame:
    """Return the itemsets whose ``est_support``, extrapolated from a sample of whole baskets, meets the threshold."""
    n_baskets = count_baskets(pairs)
    rate = min(Fraction(str(max_rate)), Fraction(sample_size, max(n_baskets, 1)))
    threshold = max(Fraction(str(min_support.count)), min_support.share * n_baskets)
    sample = materialize(sample_baskets(pairs, float(rate), seed), "sample")
    return frequent_itemsets(sample, MinSupport(math.ceil(threshold * rate))).select(
        "items",
        (F.col("support").cast("double") * rate.denominator / rate.numerator).alias(
            "est_support"
        ),
        F.lit(float(rate)).alias("sample_rate"),
    )
