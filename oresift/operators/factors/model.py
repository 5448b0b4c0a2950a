"""A factor model stored as user and item tables keyed by the original ids."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.functions.vectors import dot
from oresift.operators.ratings import (
    DEFAULT_RATING,
    PAIR_KEY,
    clip_rating,
    rating_means,
)
from oresift.operators.relational import skew_join
from oresift.sources.store import Change, Replace, Store, Table

USER_FACTORS = Table(
    "user_factors",
    "user_id string, n_ratings bigint, factors array<double>",
    ("user_id",),
    "user_id",
)
ITEM_FACTORS = Table(
    "item_factors",
    "item_id string, n_ratings bigint, factors array<double>",
    ("item_id",),
    "item_id",
)

SOLVERS = ("joins", "mllib")


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. The L2 penalty on a factor vector is ``regularization`` times its number of ratings.

    Users and items are each split into ``blocks`` partitions. The ``joins`` solver, which joins each partition's
    ratings with the factors it needs, produces the same model for any block count and picks one if none is given.
    The ``mllib`` solver's factors depend on the block count, so it requires ``blocks``.
    """

    rank: int = 2
    iterations: int = 20
    regularization: float = 0.25
    seed: int = 1
    blocks: int | None = None
    solver: str = "joins"

    def __post_init__(self):
        if self.rank < 1 or self.iterations < 1 or self.regularization <= 0:
            raise ValueError("rank, iterations and regularization must be positive")
        if self.solver not in SOLVERS:
            raise ValueError(f"solver must be one of {SOLVERS}")
        if self.solver == "mllib" if self.blocks is None else self.blocks < 1:
            raise ValueError("blocks must be positive, and the mllib solver needs it")


@dataclass(frozen=True)
class FactorModel:
    """A trained ALS model. ``users`` and ``items`` each hold an id, its training ``n_ratings`` and its ``factors``."""

    users: DataFrame
    items: DataFrame
    settings: AlsSettings

    @classmethod
    def load(cls, store: Store, keys: DataFrame | None = None) -> FactorModel:
        """Load the model from a store, optionally restricted to the users and items in ``keys``."""
        if not store.has(USER_FACTORS):
            raise FileNotFoundError(f"No factor model is saved in {store.path}")
        users = store.read(USER_FACTORS, keys)
        items = store.read(ITEM_FACTORS, keys)
        return cls(users, items, AlsSettings(**store.notes["settings"]))

    def save(self, store: Store, *changes: Change, **metadata: Any) -> FactorModel:
        """Commit the model and its settings together with any other changes, and return the reloaded model."""
        factor_changes = Replace(USER_FACTORS, self.users), Replace(
            ITEM_FACTORS, self.items
        )
        store.commit(
            *factor_changes, *changes, settings=asdict(self.settings), **metadata
        )
        return FactorModel.load(store)

    def by_kind(self) -> dict[str, DataFrame]:
        """Return both tables with one schema: ``kind`` (``user`` or ``item``), ``id``, ``n_ratings``, ``factors``."""
        return {
            kind: df.select(
                F.lit(kind).alias("kind"),
                F.col(f"{kind}_id").alias("id"),
                "n_ratings",
                "factors",
            )
            for kind, df in (("user", self.users), ("item", self.items))
        }

    def transposed(self) -> FactorModel:
        """Return the model with users and items swapped."""
        users = self.items.withColumnRenamed("item_id", "user_id")
        return FactorModel(
            users, self.users.withColumnRenamed("user_id", "item_id"), self.settings
        )

    def with_factors(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``user_factors`` and ``item_factors`` by joining on ``user_id`` and ``item_id``."""
        users = self.users.select("user_id", F.col("factors").alias("user_factors"))
        items = self.items.select("item_id", F.col("factors").alias("item_factors"))
        return skew_join(skew_join(df, users, "user_id", how), items, "item_id", how)

    def score(self) -> Column:
        """Return the unclipped dot product of the columns added by :meth:`with_factors`."""
        return dot("user_factors", "item_factors", self.settings.rank)

    def predict(
        self, df: DataFrame, how: str = "inner", output_column: str = "prediction"
    ) -> DataFrame:
        """Add the clipped score. Rows with an unknown id are dropped, or get null if ``how`` is ``left``."""
        return self.with_factors(df, how).select(
            *df.columns, clip_rating(self.score()).alias(output_column)
        )

    def predict_with_fallback(
        self, targets: DataFrame, ratings: DataFrame
    ) -> DataFrame:
        """Predict every target, falling back to the user's mean and then the default. ``basis`` records the source."""
        scored = skew_join(
            self.predict(targets, "left"),
            rating_means(ratings, "user_id"),
            "user_id",
            "left",
        )
        basis = (
            F.when(F.col("prediction").isNotNull(), "model")
            .when(F.col("mean_rating").isNotNull(), "user_mean")
            .otherwise("default")
        )
        prediction = F.coalesce("prediction", "mean_rating", F.lit(DEFAULT_RATING))
        return scored.select(
            *PAIR_KEY, basis.alias("basis"), prediction.alias("prediction")
        )

    def loss(self, ratings: DataFrame) -> DataFrame:
        """Return one row with the training objective (``loss``) on the ratings, along with its RMSE and penalty."""
        rank = self.settings.rank
        residual = F.col("rating") - self.score()
        squared_norms = dot("user_factors", "user_factors", rank) + dot(
            "item_factors", "item_factors", rank
        )
        mse = F.avg(residual * residual)
        penalty = self.settings.regularization * F.avg(squared_norms)
        return self.with_factors(ratings).agg(
            F.count("*").alias("n_ratings"),
            F.sqrt(mse).alias("train_rmse"),
            penalty.alias("penalty"),
            (mse + penalty).alias("loss"),
        )
