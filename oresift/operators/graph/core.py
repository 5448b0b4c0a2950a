"""K-core filtering, which keeps only users and items with enough ratings to train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.operators.graph.blocks import RatingGraph
from oresift.operators.graph.kernel import KCorePeeling
from oresift.operators.ratings import PAIR_KEY
from oresift.operators.relational import skew_join

_ROUNDS_PER_CHECK = 6


def k_core(
    ratings: DataFrame,
    min_items: int,
    min_raters: int,
    block_ratings: int | None = None,
) -> DataFrame:
    """Return the largest subset in which each user has at least ``min_items`` ratings and each item ``min_raters``.

    Expects one rating per user-item pair. Each output row includes the degrees within the core, ``n_items`` and
    ``n_raters``. Low-degree ids are peeled off until convergence, shuffling only one count per id and no ratings.
    """
    if min_items < 1 or min_raters < 1:
        raise ValueError("min_items and min_raters must be positive")
    peel_items = KCorePeeling(min_raters)
    peel_users = KCorePeeling(min_items)
    degree = F.col("values")[0].cast("bigint")
    with RatingGraph(ratings, 1, block_ratings=block_ratings) as graph:
        users = graph.ids("user_id").withColumn("values", F.lit([1.0]))
        while True:
            items = graph.run(
                "user_id",
                users,
                [*[peel_items, peel_users] * _ROUNDS_PER_CHECK, peel_items],
            )
            users = graph.run("item_id", items, [peel_users])
            # Convergence check: item and user degree totals match only if the last step removed no users.
            signed_degrees = items.select(degree.alias("n")).union(
                users.select(-degree)
            )
            if not signed_degrees.agg(F.sum("n")).first()[0]:
                break
    core = skew_join(
        ratings,
        users.select("user_id", degree.alias("n_items")).filter("n_items > 0"),
        "user_id",
    )
    core = skew_join(
        core,
        items.select("item_id", degree.alias("n_raters")).filter("n_raters > 0"),
        "item_id",
    )
    return core.select(*PAIR_KEY, "rating", "n_items", "n_raters")
