"""Maintenance of the stored baskets and frequent itemsets as new basket files are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.maintenance.deliveries import apply_new_files
from oresift.operators.mining.baskets import build_baskets
from oresift.operators.mining.containment import count_itemsets
from oresift.operators.mining.frequent import frequent_itemsets
from oresift.operators.mining.support import MinSupport
from oresift.runtime import materialize, run_concurrently
from oresift.sources.basket_files import parse_basket_pairs
from oresift.sources.store import Change, Merge, Replace, Store, Table

BASKETS = Table(
    "baskets",
    "basket_id string, items array<string>, n_added int",
    ("basket_id",),
    "basket_id",
)
ITEMSETS = Table("itemsets", "items array<string>, support bigint")
ITEMSET_CHANGES = Table(
    "itemset_changes",
    "items array<string>, support_before bigint, support_after bigint, outcome string",
)
DELIVERED_PAIRS = Table("delivered_pairs", "basket_id string, item string")


def init_baskets_table(store: Store, pairs: DataFrame) -> None:
    """Create the baskets table from ``pairs`` if it does not exist."""
    if not store.has(BASKETS):
        store.commit(
            Replace(BASKETS, build_baskets(pairs).withColumn("n_added", F.lit(0)))
        )


def merge_basket_files(store: Store, lines: DataFrame) -> None:
    """Upsert items from new files into their baskets. Only changed baskets are written; ``n_added`` counts additions."""

    def build_upserts(new_lines: DataFrame) -> list[Change]:
        incoming_baskets = build_baskets(parse_basket_pairs(new_lines)).select(
            "basket_id", F.col("items").alias("arrived")
        )
        incoming_baskets = materialize(incoming_baskets, "arrived-baskets")
        stored_baskets = store.read(BASKETS, among=incoming_baskets)
        existing_items = F.coalesce("items", F.array())
        new_items = F.array_except("arrived", existing_items)
        changed_baskets = incoming_baskets.join(
            stored_baskets, "basket_id", "left"
        ).filter(F.size(new_items) > 0)
        updated_columns = {
            "items": F.sort_array(F.concat(existing_items, new_items)),
            "n_added": F.coalesce("n_added", F.lit(0)) + F.size(new_items),
        }
        return [Merge(BASKETS, changed_baskets.withColumns(updated_columns))]

    apply_new_files(store, lines, build_upserts)


def init_itemsets_table(
    store: Store, pairs: DataFrame, min_support: MinSupport
) -> None:
    """Create the itemsets table by mining ``pairs`` if it does not exist."""
    if not store.has(ITEMSETS):
        store.commit(Replace(ITEMSETS, frequent_itemsets(pairs, min_support)))


def refresh_itemsets(
    store: Store, initial_pairs: DataFrame, lines: DataFrame, min_support: MinSupport
) -> None:
    """Recompute the stored itemsets from ``initial_pairs`` and all files delivered so far, and record the changes.

    This is a full refresh: new lines may extend existing baskets and the support threshold depends on the number
    of baskets, so any itemset can become frequent or infrequent.
    """

    def recompute_itemsets(new_lines: DataFrame) -> list[Change]:
        new_pairs = parse_basket_pairs(new_lines)
        old_pairs = initial_pairs.unionByName(store.read(DELIVERED_PAIRS))
        all_pairs = old_pairs.unionByName(new_pairs)
        old_itemsets = store.read(ITEMSETS)
        new_itemsets = materialize(
            frequent_itemsets(all_pairs, min_support).select("items", "support"),
            "itemsets",
        )
        outcome = F.when(~F.col("frequent_before"), "emerged").when(
            ~F.col("frequent_after"), "dropped"
        )
        old_supports, new_supports = run_concurrently(
            store.spark,
            lambda: _snapshot_supports(old_itemsets, new_itemsets, old_pairs, "before"),
            lambda: _snapshot_supports(new_itemsets, old_itemsets, all_pairs, "after"),
        )
        changes = old_supports.join(new_supports, "items").withColumn(
            "outcome", outcome.otherwise("stayed")
        )
        return [
            Replace(ITEMSETS, new_itemsets),
            Replace(ITEMSET_CHANGES, changes),
            Merge(DELIVERED_PAIRS, new_pairs),
        ]

    apply_new_files(store, lines, recompute_itemsets)


def _snapshot_supports(
    frequent_df: DataFrame, other_df: DataFrame, pairs: DataFrame, suffix: str
) -> DataFrame:
    """Return one snapshot's support for its frequent itemsets, plus the rest of ``other_df`` counted in ``pairs``."""
    missing_df = other_df.select("items").join(frequent_df, "items", "left_anti")
    infrequent_df = missing_df.join(
        count_itemsets(pairs, missing_df), "items", "left"
    ).fillna(0, ["support"])
    combined_df = frequent_df.withColumn("frequent", F.lit(True)).unionByName(
        infrequent_df.withColumn("frequent", F.lit(False))
    )
    return combined_df.toDF("items", f"support_{suffix}", f"frequent_{suffix}")
