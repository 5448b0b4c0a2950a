"""Apriori (Agrawal and Srikant, 1994): count all candidates of one size, then self-join the frequent ones."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.operators.mining.baskets import item_supports
from oresift.operators.mining.index import (
    SEGMENT_COLUMNS,
    BasketIndex,
    MiningLimits,
    build_vocabulary,
    count_items_and_baskets,
)
from oresift.operators.mining.support import MinSupport
from oresift.operators.partitioning import repartition_for_expansion
from oresift.operators.relational import skew_join, union_all
from oresift.runtime import (
    materialize_with_count,
    materialize_with_metrics,
    create_small_df,
)
from oresift.sources.store import Merge, Store, Table

LEVEL_ITEMSETS = Table(
    "itemsets", "segment string, n_items int, items array<string>, support bigint"
)

_SUMMARY_SCHEMA = (
    "n_items int, n_candidates bigint, n_frequent bigint, max_support bigint"
)


def is_frequent() -> Column:
    """Return a predicate for itemsets that meet their segment's minimum support."""
    return F.col("support") >= F.col("min_count")


@dataclass(frozen=True)
class Level:
    """All candidate itemsets of one size. ``counted`` holds their support across all baskets."""

    n_items: int
    counted: DataFrame
    n_candidates: int
    n_frequent: int
    max_support: int | None

    @property
    def frequent(self) -> DataFrame:
        """The candidates that meet the minimum support."""
        return self.counted.filter(is_frequent())


def extend(frequent: DataFrame, n_frequent: int) -> DataFrame:
    """Generate candidates by joining same-size itemsets that differ only in their last item."""
    prefix = F.slice("items", 1, F.size("items") - 1)
    last_item = F.element_at("items", -1)
    left = frequent.select(*SEGMENT_COLUMNS, "items", prefix.alias("prefix"))
    right = frequent.select("segment", prefix.alias("prefix"), last_item.alias("tail"))
    left = repartition_for_expansion(left, math.comb(n_frequent, 2), "segment", "items")
    return (
        skew_join(left, right, ["segment", "prefix"], null_safe=True)
        .filter(last_item < F.col("tail"))
        .select(*SEGMENT_COLUMNS, F.array_append("items", F.col("tail")).alias("items"))
    )


def _count_level(
    index: BasketIndex, n_items: int, candidates: DataFrame, n_candidates: int
) -> Level:
    if not n_candidates:
        return Level(
            n_items,
            candidates.withColumn("support", F.lit(0).cast("bigint")),
            0,
            0,
            None,
        )
    supports, metrics = materialize_with_metrics(
        index.count(candidates, n_candidates),
        "level",
        n_frequent=F.count_if(is_frequent()),
        max_support=F.max("support"),
    )
    return Level(n_items, supports, n_candidates, **metrics)


def first_level(index: BasketIndex) -> Level:
    """Count the vocabulary items as 1-itemsets."""
    singletons = index.vocabulary.items.select(
        *SEGMENT_COLUMNS, F.array("item").alias("items")
    )
    return _count_level(index, 1, singletons, index.vocabulary.size)


def next_level(index: BasketIndex, level: Level) -> Level:
    """Generate and count the next level's candidates, without subset pruning."""
    candidates, n_candidates = materialize_with_count(
        extend(level.frequent, level.n_frequent), "candidates"
    )
    return _count_level(index, level.n_items + 1, candidates, n_candidates)


def mine_levels(index: BasketIndex, max_size: float = math.inf) -> DataFrame:
    """Return the frequent itemsets of every level up to ``max_size``, stopping once fewer than two remain to join."""
    levels = [first_level(index)]
    while levels[-1].n_frequent > 1 and len(levels) < max_size:
        levels.append(next_level(index, levels[-1]))
    return union_all(level.frequent for level in levels)


def mine_first_levels(
    pairs: DataFrame,
    min_support: MinSupport,
    n_levels: int,
    limits: MiningLimits = MiningLimits(),
) -> list[Level]:
    """Return the first ``n_levels`` levels, including empty ones."""
    index = BasketIndex.of_pairs(
        pairs,
        build_vocabulary(count_items_and_baskets(pairs), min_support, limits),
        limits,
    )
    levels = [first_level(index)]
    while len(levels) < n_levels:
        levels.append(next_level(index, levels[-1]))
    return levels


def mine_with_checkpoints(
    pairs: DataFrame,
    min_support: MinSupport,
    store: Store,
    limits: MiningLimits = MiningLimits(),
) -> DataFrame:
    """Mine unsegmented pairs level by level and return one summary row per level that has candidates.

    Each level commits its frequent itemsets and its summary together, so a later run resumes from the last commit.
    """
    if store.notes.get("min_support", repr(min_support)) != repr(min_support):
        raise ValueError(f"{store.path} holds a run with another threshold")
    if not store.notes.get("finished"):
        _mine_remaining_levels(pairs, min_support, store, limits)
    return create_small_df(store.spark, store.notes["levels"], _SUMMARY_SCHEMA)


def _mine_remaining_levels(
    pairs: DataFrame, min_support: MinSupport, store: Store, limits: MiningLimits
) -> None:
    counts = count_items_and_baskets(pairs)
    index = BasketIndex.of_pairs(
        pairs, build_vocabulary(counts, min_support, limits), limits
    )
    level = _load_last_level(store, index)
    while not store.notes.get("finished"):
        level = (
            next_level(index, level)
            if level
            else _unpruned_first_level(pairs, counts, index)
        )
        summary = [
            level.n_items,
            level.n_candidates,
            level.n_frequent,
            level.max_support,
        ]
        store.commit(
            Merge(
                LEVEL_ITEMSETS,
                level.frequent.withColumn("n_items", F.lit(level.n_items)),
            ),
            levels=store.notes.get("levels", [])
            + ([summary] if level.n_candidates else []),
            min_support=repr(min_support),
            finished=level.n_frequent < 2,
        )


def _load_last_level(store: Store, index: BasketIndex) -> Level | None:
    if not store.notes.get("levels"):
        return None
    n_items, *stats = store.notes["levels"][-1]
    frequent = store.read(LEVEL_ITEMSETS).filter(F.col("n_items") == n_items)
    return Level(
        n_items,
        frequent.join(
            index.vocabulary.items.select(*SEGMENT_COLUMNS).distinct(), "segment"
        ),
        *stats,
    )


def _unpruned_first_level(
    pairs: DataFrame, counts: DataFrame, index: BasketIndex
) -> Level:
    """Return the first level with statistics that treat every item as a candidate.

    If no item is frequent, the one with the highest support may have been pruned from the vocabulary.
    """
    level = first_level(index)
    max_support = (
        level.max_support
        if level.n_frequent
        else item_supports(pairs).agg(F.max("support")).first()[0]
    )
    return replace(
        level,
        n_candidates=counts.filter(F.col("item").isNotNull()).count(),
        max_support=max_support,
    )
