"""Factor model training: single runs, grid search and resumable training with checkpoints."""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.functions.vectors import dot
from oresift.operators import dictionary
from oresift.operators.evaluation import error_measures
from oresift.operators.factors.model import AlsSettings, FactorModel
from oresift.operators.factors.solver import iterate, training_loss
from oresift.operators.graph.blocks import RatingGraph
from oresift.operators.ratings import PAIR_KEY, clip_rating
from oresift.operators.relational import skew_join
from oresift.runtime import ensure_checkpoint_dir, materialize, run_concurrently
from oresift.sources.store import Merge, Store, Table

TRAINING_CURVE = Table(
    "training_curve",
    "iteration int, n_ratings bigint, train_rmse double, penalty double, loss double",
)


def _train_with_mllib(ratings: DataFrame, settings: AlsSettings) -> FactorModel:
    """Train with MLlib, which requires at least one rating, 32-bit ids, and that each id's ratings fit in one task."""
    ensure_checkpoint_dir(ratings.sparkSession)
    codes = materialize(dictionary.assign_codes(dictionary.id_counts(ratings)), "codes")
    als_model = ALS(
        rank=settings.rank,
        maxIter=settings.iterations,
        regParam=settings.regularization,
        seed=settings.seed,
        userCol="user_code",
        itemCol="item_code",
        numUserBlocks=settings.blocks,
        numItemBlocks=settings.blocks,
        checkpointInterval=5,
    ).fit(
        materialize(
            dictionary.encode(ratings.select(*PAIR_KEY, "rating"), codes),
            "coded-ratings",
        )
    )
    encoded = als_model.userFactors.withColumn("kind", F.lit("user")).unionByName(
        als_model.itemFactors.withColumn("kind", F.lit("item"))
    )
    decoded = encoded.withColumnRenamed("id", "code").join(codes, ["kind", "code"])
    factors = materialize(
        decoded.withColumn("features", F.col("features").cast("array<double>")),
        "factors",
    )
    users, items = (
        factors.filter(F.col("kind") == kind)
        .select("id", "n_rows", "features")
        .toDF(key, "n_ratings", "factors")
        for kind, (key, _) in dictionary.COLUMNS_BY_KIND.items()
    )
    return FactorModel(users, items, settings)


def train(
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(),
    pairs: DataFrame | None = None,
) -> FactorModel:
    """Train a model on valid ratings, including duplicates: explicit feedback, no bias terms, users solved last.

    If the output of :func:`oresift.operators.ratings.aggregate_by_pair` is already stored for these ratings, pass it
    as ``pairs`` to skip the aggregation shuffle.
    """
    if settings.solver == "mllib":
        return _train_with_mllib(ratings, settings)
    grouped = pairs is not None
    with RatingGraph(
        pairs if grouped else ratings, settings.rank, settings.blocks, grouped=grouped
    ) as graph:
        return iterate(graph, settings, settings.iterations)


@dataclass(frozen=True)
class Trial:
    """A model with its RMSE on the training set and on the ``n_scored`` test rows that it can predict."""

    model: FactorModel
    n_scored: int
    train_rmse: float | None
    test_rmse: float | None

    def sort_key(self) -> tuple[float, int, float]:
        """Order by ascending test RMSE, breaking ties by lower rank and then stronger regularisation."""
        settings = self.model.settings
        return (
            math.inf if self.test_rmse is None else self.test_rmse,
            settings.rank,
            -settings.regularization,
        )


def _evaluate_models(
    models: Sequence[FactorModel], train_df: DataFrame, test_df: DataFrame
) -> list[Trial]:
    """Evaluate models trained on the same data, joining the ratings once to the factors of all models."""
    ratings = train_df.select(
        *PAIR_KEY, "rating", F.lit(False).alias("is_held_out")
    ).unionByName(test_df.select(*PAIR_KEY, "rating", F.lit(True).alias("is_held_out")))
    for key, factor_dfs in (
        ("item_id", [m.items for m in models]),
        ("user_id", [m.users for m in models]),
    ):
        aliased = (
            df.select(key, F.col("factors").alias(f"{key}_{i}"))
            for i, df in enumerate(factor_dfs)
        )
        ratings = skew_join(
            ratings,
            functools.reduce(functools.partial(DataFrame.join, on=key), aliased),
            key,
        )
    ranks = enumerate(model.settings.rank for model in models)
    scores = [
        clip_rating(dot(f"user_id_{i}", f"item_id_{i}", rank)) for i, rank in ranks
    ]
    metric_columns = (
        F.array(
            *(
                error_measures(F.when(F.col("is_held_out") == is_test, score))
                for score in scores
            )
        )
        for is_test in (False, True)
    )
    [errors] = ratings.agg(*metric_columns).collect()
    return [
        Trial(model, test_err.n_scored, train_err.rmse, test_err.rmse)
        for model, train_err, test_err in zip(models, *errors)
    ]


def grid_search(
    train_df: DataFrame, test_df: DataFrame, grid: Sequence[AlsSettings]
) -> list[Trial]:
    """Train a model for each grid entry concurrently, evaluate them, and return the trials sorted best first."""

    def fit(graph: RatingGraph, settings: AlsSettings) -> FactorModel:
        return (
            iterate(graph, settings, settings.iterations)
            if settings.blocks is None
            else train(train_df, settings)
        )

    with RatingGraph(train_df, max(settings.rank for settings in grid)) as shared_graph:
        models = run_concurrently(
            train_df.sparkSession,
            *(functools.partial(fit, shared_graph, params) for params in grid),
        )
    return sorted(_evaluate_models(models, train_df, test_df), key=Trial.sort_key)


def train_with_checkpoints(
    ratings: DataFrame,
    store: Store,
    checkpoints: Sequence[int],
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Train up to each iteration number in ``checkpoints`` and return the loss at each.

    Each checkpoint commits the factors and the loss together, and a later run resumes from the latest checkpoint.
    """
    if settings.solver != "joins":
        raise ValueError("Only the joins solver can go on from saved factors")
    last_checkpoint = store.notes.get("iteration", 0)
    if last_checkpoint and FactorModel.load(store).settings != settings:
        raise ValueError(f"{store.path} holds a run with other settings")
    remaining = sorted(
        checkpoint for checkpoint in set(checkpoints) if checkpoint > last_checkpoint
    )
    if remaining:
        users = FactorModel.load(store).users if last_checkpoint else None
        with RatingGraph(ratings, settings.rank, settings.blocks) as graph:
            for start, checkpoint in itertools.pairwise([last_checkpoint, *remaining]):
                model = iterate(graph, settings, checkpoint - start, users)
                loss = training_loss(graph, model, ratings).withColumn(
                    "iteration", F.lit(checkpoint)
                )
                users = model.save(
                    store, Merge(TRAINING_CURVE, loss), iteration=checkpoint
                ).users
    return store.read(TRAINING_CURVE)
