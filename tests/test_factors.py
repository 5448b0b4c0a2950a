"""Tests for the ALS factor model: optimality conditions, reproducibility and checkpoint recovery."""

import itertools
import math
import os

import numpy as np
import pytest

from oresift.operators.factors import solver, training
from oresift.operators.factors.model import (
    ITEM_FACTORS,
    USER_FACTORS,
    AlsSettings,
    FactorModel,
)
from oresift.operators.graph.blocks import RatingGraph
from oresift.plans import inputs, ratings
from oresift.sources.store import Store
from tests.comparison import assert_rows_equal

FAST_ALS_SETTINGS = AlsSettings(rank=3, iterations=2)


def vectors(factors_df):
    return {row[0]: np.array(row.factors) for row in factors_df.collect()}


def solve_ridge_regression(item_vectors, targets, regularization=0.25):
    ys = np.array(item_vectors)
    return np.linalg.solve(
        ys.T @ ys + regularization * len(ys) * np.eye(ys.shape[1]),
        ys.T @ np.array(targets),
    )


def assert_user_factors_optimal(rows, users, items):
    assert set(users) == {row.user_id for row in rows} and set(items) == {
        row.item_id for row in rows
    }
    for user, vector in users.items():
        user_rows = [row for row in rows if row.user_id == user]
        assert vector == pytest.approx(
            solve_ridge_regression(
                [items[r.item_id] for r in user_rows], [r.rating for r in user_rows]
            ),
            abs=1e-4,
        )


def make_random_model(table, rank, n_users, n_items, rating_count_fn):
    """Build a random factor model with zero user and item vectors, an outlier item and many identical items."""
    rng = np.random.default_rng(rank)
    users = rng.normal(1, 1, (n_users, rank))
    items = rng.normal(1, 1, (n_items, rank))
    users[0], items[0], items[1], items[2:40] = 0, 0, 300, items[40]
    return FactorModel(
        table(
            [(f"u{n}", rating_count_fn(n), list(x)) for n, x in enumerate(users)],
            USER_FACTORS.schema,
        ),
        table(
            [(f"i{n}", 1, list(y)) for n, y in enumerate(items)], ITEM_FACTORS.schema
        ),
        AlsSettings(rank=rank),
    )


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return inputs.read_training_rows(spark, odd_dir)


@pytest.fixture(scope="module")
def trained(rows):
    return training.train(rows)


def test_same_seed_gives_same_model_regardless_of_partitioning(rows, trained):
    expected = vectors(trained.users)
    with RatingGraph(rows.repartition(3), 2, n_tasks=5, block_ratings=50) as graph:
        users = vectors(solver.iterate(graph, AlsSettings(), 20).users)
    assert users.keys() == expected.keys() and all(
        users[u] == pytest.approx(expected[u], abs=1e-9) for u in users
    )


def test_mllib_solver_is_selectable_and_does_not_outperform_default(rows, trained):
    baseline = training.train(rows, AlsSettings(solver="mllib", blocks=2))
    assert_user_factors_optimal(
        rows.collect(), vectors(baseline.users), vectors(baseline.items)
    )
    assert trained.loss(rows).first().loss <= 1.02 * baseline.loss(rows).first().loss
    with pytest.raises(ValueError, match="blocks"):
        AlsSettings(solver="mllib")


def test_training_resumes_from_checkpoint_with_same_loss_curve(
    spark, rows, tmp_path, monkeypatch
):
    def run(name, checkpoint_iterations):
        return training.train_with_checkpoints(
            rows, Store(spark, str(tmp_path / name)), checkpoint_iterations
        )

    uninterrupted = run("unbroken", [1, 2, 4]).orderBy("iteration").collect()
    assert [row.loss for row in uninterrupted] == sorted(
        (row.loss for row in uninterrupted), reverse=True
    )
    assert all(
        row.loss == pytest.approx(row.train_rmse**2 + row.penalty)
        for row in uninterrupted
    )

    run("stopped", [1, 2])
    iteration_counts = []
    monkeypatch.setattr(
        training,
        "iterate",
        lambda *args: iteration_counts.append(args[2]) or solver.iterate(*args),
    )
    assert_rows_equal(run("stopped", [1, 2, 4]), uninterrupted)
    assert iteration_counts == [2]
    with pytest.raises(ValueError, match="other settings"):
        training.train_with_checkpoints(
            rows, Store(spark, str(tmp_path / "stopped")), [5], FAST_ALS_SETTINGS
        )
