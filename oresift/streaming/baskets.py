"""Incremental item and itemset support counts for baskets whose items may span several micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oresift.functions.itemsets import is_subset
from oresift.operators.mining.containment import (
    containment_join,
    project_baskets,
    parse_watchlist,
)
from oresift.operators.mining.support import MinSupport
from oresift.runtime import materialize
from oresift.sources.basket_files import parse_basket_pairs
from oresift.sources.store import Change, Merge, Replace, Store, Table
from oresift.streaming.sink import StoreSink

COMMON_ITEMS = Table("common_items", "item string, support bigint", ("item",))
FREQUENT_ITEMS = Table(
    "frequent_items", "item string, support bigint, n_baskets bigint"
)
WATCHED_SUPPORT = Table(
    "watched_support",
    "watch_id bigint, items array<string>, n_items int, support bigint",
)
WATCHED_BASKETS = Table(
    "watched_baskets",
    "basket_id string, basket array<string>",
    ("basket_id",),
    "basket_id",
)


def maintain_frequent_items(
    lines: DataFrame, min_support: MinSupport, sink: StoreSink
) -> StreamingQuery:
    """Maintain frequent items from streamed ``basket_id,item`` lines, scaling the threshold with the basket count.

    The state store counts every item, so an initially infrequent item does not lose its earlier support. A null
    sentinel item is added to every basket, and its support gives the total basket count.
    """
    items = F.explode(F.array(F.col("item"), F.lit(None))).alias("item")
    basket_items = parse_basket_pairs(lines).select("basket_id", items).dropDuplicates()
    supports = basket_items.groupBy("item").agg(F.count("*").alias("support"))
    is_total = F.col("item").isNull()

    def apply_threshold(store: Store, updated_supports: DataFrame) -> list[Change]:
        merge = Merge(
            COMMON_ITEMS,
            updated_supports.filter(is_total | (F.col("support") >= min_support.count)),
        )
        common_items = store.preview(merge)
        [(n_baskets,)] = common_items.filter(is_total).agg(F.max("support")).collect()
        candidates = common_items.filter(~is_total).withColumn(
            "n_baskets", F.lit(n_baskets).cast("bigint")
        )
        frequent_items = candidates.filter(
            F.col("support") >= min_support.least_count(F.col("n_baskets"))
        )
        return [merge, Replace(FREQUENT_ITEMS, frequent_items)]

    return sink.start(supports, "update", apply_threshold)


def maintain_watched_support(
    pairs: DataFrame, watchlist: DataFrame, sink: StoreSink
) -> StreamingQuery:
    """Maintain the support of each watched itemset. The watchlist is fixed when the job first starts.

    Only watched items are stored per basket. A basket counts toward an itemset in the batch where it first contains it.
    """
    initial_store = Store(pairs.sparkSession, sink.path)
    if not initial_store.has(WATCHED_SUPPORT):
        initial_supports = parse_watchlist(watchlist).withColumns(
            {"n_items": F.size("items"), "support": F.lit(0)}
        )
        initial_store.commit(Replace(WATCHED_SUPPORT, initial_supports))

    def update_supports(store: Store, batch_df: DataFrame) -> list[Change]:
        watched_itemsets = store.read(WATCHED_SUPPORT)
        existing_baskets = store.read(WATCHED_BASKETS, among=batch_df)
        updated_baskets = (
            project_baskets(batch_df, watched_itemsets)
            .join(existing_baskets.toDF("basket_id", "before"), "basket_id", "left")
            .withColumn("before", F.coalesce("before", F.array()))
            .withColumn("basket", F.array_union("before", "basket"))
            .filter(F.size("basket") > F.size("before"))
        )
        updated_baskets = materialize(updated_baskets, "grown-baskets")
        matches = containment_join(
            updated_baskets, watched_itemsets.select("watch_id", "items")
        )
        increments = matches.groupBy("watch_id").agg(
            F.count_if(~is_subset("items", "before")).alias("gain")
        )
        joined_df = watched_itemsets.join(increments, "watch_id", "left")
        supports = joined_df.withColumn(
            "support", F.col("support") + F.coalesce("gain", F.lit(0))
        )
        return [
            Merge(WATCHED_BASKETS, updated_baskets),
            Replace(WATCHED_SUPPORT, supports),
        ]

    return sink.start(
        pairs.dropna(subset=["basket_id", "item"]), "append", update_supports
    )
