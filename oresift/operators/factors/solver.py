"""Alternating least squares of any rank on the block-partitioned rating graph.

MLlib can neither warm-start from given factors nor split one id's ratings across tasks, and its result depends on the
number of blocks. Here initialisation depends only on the seed and the ids, and each id's normal equations are plain
sums over its ratings, so they can be partially aggregated and give the same result on any cluster.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.functions.numbers import hash_bucket
from oresift.functions.vectors import dot
from oresift.operators.factors import least_squares
from oresift.operators.factors.model import AlsSettings, FactorModel
from oresift.operators.graph.blocks import OTHER_SIDE, RatingGraph
from oresift.operators.relational import skew_join, union_all
from oresift.runtime import materialize

# Pickle the kernel by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(least_squares)


def init_user_factors(users: DataFrame, settings: AlsSettings) -> DataFrame:
    """Add positive pseudo-random ``factors`` that depend only on the seed and the ``user_id``."""
    n_buckets = 2**20
    indices = F.sequence(F.lit(0), F.lit(settings.rank - 1))
    factors = F.transform(
        indices,
        lambda i: (hash_bucket(n_buckets, F.lit(settings.seed), i, "user_id") + 1)
        / n_buckets,
    )
    return users.withColumn("factors", factors)


def _run_half_steps(
    graph: RatingGraph,
    key: str,
    factors: DataFrame,
    settings: AlsSettings,
    n_steps: int,
) -> DataFrame:
    """Run ``n_steps`` half-steps from the factors of side ``key`` and return the factors of the side solved last."""
    rules = [
        least_squares.LeastSquares(settings.rank, settings.regularization)
    ] * n_steps
    return graph.run(
        key, factors.withColumnRenamed("factors", "values"), rules
    ).withColumnRenamed("values", "factors")


def iterate(
    graph: RatingGraph,
    settings: AlsSettings,
    iterations: int,
    users: DataFrame | None = None,
) -> FactorModel:
    """Run ALS iterations, each solving items and then users. Warm-start from the ``users`` factors if given."""
    users = (
        init_user_factors(graph.ids("user_id"), settings) if users is None else users
    )
    items = _run_half_steps(graph, "user_id", users, settings, 2 * iterations - 1)
    return FactorModel(
        _run_half_steps(graph, "item_id", items, settings, 1), items, settings
    )


def training_loss(
    graph: RatingGraph, model: FactorModel, ratings: DataFrame
) -> DataFrame:
    """Compute :meth:`FactorModel.loss` for a model that :func:`iterate` trained on the graph of these ratings.

    Each user's error is derived from their normal equations, which avoids joining ratings to both factor tables.
    """
    rank = model.settings.rank
    regularization = model.settings.regularization
    items = model.items.withColumnRenamed("factors", "values")
    explained = graph.run(
        "item_id", items, [least_squares.ExplainedSumOfSquares(rank, regularization)]
    )
    zero = F.lit(0)
    weighted_squared_norm = F.col("n_ratings") * dot("factors", "factors", rank)
    terms = (
        ratings.select(F.lit(1), F.pow("rating", 2), zero),
        explained.select(zero, -F.col("values")[0], zero),
        *(
            df.select(zero, zero, weighted_squared_norm)
            for df in (model.users, model.items)
        ),
    )
    mse = F.try_divide(F.greatest(F.sum("squares"), zero), F.sum("n"))
    penalty = regularization * F.try_divide(F.sum("lengths"), F.sum("n"))
    return union_all(term.toDF("n", "squares", "lengths") for term in terms).agg(
        F.coalesce(F.sum("n"), zero).alias("n_ratings"),
        F.sqrt(mse).alias("train_rmse"),
        penalty.alias("penalty"),
        (mse + penalty).alias("loss"),
    )


def solve_factors(
    ratings: DataFrame, key: str, fixed_factors: DataFrame, settings: AlsSettings
) -> DataFrame:
    """Solve for the factors of each ``user_id`` or ``item_id``, using only ratings that match ``fixed_factors``."""
    other_key = OTHER_SIDE[key]
    fixed_factors = materialize(
        fixed_factors.join(
            ratings.select(other_key).distinct(), other_key, "left_semi"
        ),
        "fixed-factors",
    )
    with RatingGraph(
        skew_join(ratings, fixed_factors, other_key, "left_semi"), settings.rank
    ) as graph:
        return _run_half_steps(graph, other_key, fixed_factors, settings, 1)
