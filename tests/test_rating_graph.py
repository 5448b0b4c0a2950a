"""Test iterative algorithms on the block-partitioned rating graph: high-rank ALS, factor clustering, and k-core."""

import random
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from oresift import cli
from oresift.operators.factors import solver, training
from oresift.operators.factors.least_squares import LeastSquares, solve_ridge
from oresift.operators.factors.model import AlsSettings, FactorModel
from oresift.operators.graph.blocks import RatingGraph
from oresift.operators.graph.core import k_core
from oresift.operators.graph.kernel import Block
from oresift.runtime import materialize
from oresift.sources import filesystem, rating_files
from tests.comparison import assert_rows_equal
from tests.test_factors import solve_ridge_regression, vectors

FACTORS_SCHEMA = "id int, factors array<double>"


def make_skewed_ratings():
    """Build ratings with an item rated by every user, a user who rated every item, and duplicate pairs."""
    rng = random.Random(4)
    pairs = [(f"u{rng.randrange(150)}", f"i{rng.randrange(120)}") for _ in range(500)]
    pairs += (
        [(f"u{n}", "hit") for n in range(150)]
        + [("all", f"i{n}") for n in range(120)]
        + [("all", "hit")] * 9
    )
    return [(*pair, float(rng.randint(0, 5))) for pair in pairs]


def make_clustered_ratings(n_clusters):
    """Build ratings in disjoint clusters of 30 users, where each user rates 6 of the cluster's 12 items."""
    rng = random.Random(6)
    return [
        (f"u{n}-{cluster}", f"i{item}-{cluster}", float(rng.randint(1, 5)))
        for cluster in range(n_clusters)
        for n in range(30)
        for item in rng.sample(range(12), 6)
    ]


def reference_als_half_step(rows, fixed_factors):
    observations_by_id = defaultdict(list)
    for dst_id, src_id, rating in rows:
        observations_by_id[dst_id].append((fixed_factors[src_id], rating))
    return {
        dst_id: solve_ridge_regression(*zip(*observations))
        for dst_id, observations in observations_by_id.items()
    }


def reference_k_core(rows, min_items, min_raters):
    while True:
        n_items, n_raters = Counter(row[0] for row in rows), Counter(
            row[1] for row in rows
        )
        filtered_rows = [
            row
            for row in rows
            if n_items[row[0]] >= min_items and n_raters[row[1]] >= min_raters
        ]
        if filtered_rows == rows:
            return [(*row, n_items[row[0]], n_raters[row[1]]) for row in rows]
        rows = filtered_rows


def assert_valid_segments(members, centroids, n_segments):
    points = np.array([row.factors for row in members])
    segments = np.array([row.segment for row in members])
    assert (
        sorted(set(segments))
        == [row.segment for row in centroids]
        == list(range(1, n_segments + 1))
    )
    means = np.array(
        [points[segments == row.segment].mean(axis=0) for row in centroids]
    )
    assert np.array([row.centre for row in centroids]) == pytest.approx(means)
    assert [row.n_members for row in centroids] == np.bincount(segments)[1:].tolist()
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    assert [row.distance for row in members] == pytest.approx(
        distances[np.arange(len(points)), segments - 1]
    )
    assert np.mean(distances.argmin(axis=1) == segments - 1) >= 0.98


@pytest.mark.parametrize("rank", [1, 50])
def test_factors_match_reference_als_with_hot_keys_split_across_blocks(table, rank):
    rows = make_skewed_ratings()
    settings = AlsSettings(rank=rank)
    with RatingGraph(
        table(rows, "ratings_test"), rank, n_tasks=2, block_ratings=200
    ) as graph:
        user_factors = vectors(solver.init_user_factors(graph.ids("user_id"), settings))
        model = solver.iterate(graph, settings, 2)
        blocks = graph._blocks["item_id"].toArrow()
    assert (
        max(
            np.diff(Block(blocks[i : i + 1]).own.bounds).max()
            for i in range(len(blocks))
        )
        <= 50
    )
    for _ in range(2):
        item_factors = reference_als_half_step(
            [(item, user, rating) for user, item, rating in rows], user_factors
        )
        user_factors = reference_als_half_step(rows, item_factors)
    for actual, expected in (
        (vectors(model.users), user_factors),
        (vectors(model.items), item_factors),
    ):
        assert actual.keys() == expected.keys()
        assert all(
            actual[key] == pytest.approx(expected[key], abs=1e-9) for key in actual
        )
    assert_rows_equal(
        model.items.drop("factors"), Counter(row[1] for row in rows).items()
    )


def test_each_step_uses_one_message_shuffle_regardless_of_rank(table):
    def summarize_plan(graph, rank, n_steps):
        user_factors = solver.init_user_factors(
            graph.ids("user_id"), AlsSettings(rank=rank)
        ).toDF("user_id", "values")
        result_df = graph.plan(
            "user_id",
            materialize(user_factors, "users"),
            [LeastSquares(rank, 0.25)] * n_steps,
        )
        nodes = [result_df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
        shuffle_columns = [
            node.schema().fieldNames()[:]
            for node in nodes
            if node.nodeName() == "Exchange"
        ]
        return [node.expressions().size() for node in nodes], [
            list(names) for names in shuffle_columns
        ]

    with RatingGraph(
        table(make_skewed_ratings(), "ratings_test"), 200, n_tasks=3
    ) as graph:
        assert summarize_plan(graph, 2, 3) == summarize_plan(graph, 200, 3)
        *step_shuffles, initial_shuffle = summarize_plan(graph, 200, 3)[1]
    assert (
        step_shuffles == [["block", "sender", "is_sum", "numbers", "task"]] * 3
        and "rating" not in initial_shuffle
    )


def test_solve_ridge_handles_regularization_lost_to_rounding():
    solution = solve_ridge(
        np.full((1, 3, 3), 1e30), np.array([0.25]), np.full((1, 3), 3e30)
    )
    assert solution.sum() == pytest.approx(3)


@pytest.mark.parametrize(
    ("min_items", "min_raters", "block_ratings"), [(4, 4, 250), (9, 9, None)]
)
def test_k_core_matches_reference(table, min_items, min_raters, block_ratings):
    rows = list({row[:2]: row for row in make_skewed_ratings()}.values())
    expected = reference_k_core(rows, min_items, min_raters)
    assert bool(expected) == (min_items == 4) and len(expected) < len(rows)
    assert_rows_equal(
        k_core(table(rows, "ratings_test"), min_items, min_raters, block_ratings),
        expected,
    )


def test_k_core_prunes_long_chain_and_output_round_trips(spark, write_file, tmp_path):
    core_rows = [(user, item, 0.1) for user in ("a", "b") for item in ("i0", "x")]
    chain_rows = [
        (f"u{n}", f"i{n + offset}", 3.0) for n in range(9) for offset in (0, 1)
    ]
    lines = "".join(
        f"{user},{item},{rating}\n"
        for user, item, rating in [("a", "x", 5.0), *core_rows, *chain_rows]
    )
    threshold_args = ["--min-items", "2", "--min-raters", "2"]
    cli.main(
        [
            "dense-core",
            write_file("train.csv", f"u,i,r\n{lines}"),
            str(tmp_path / "core"),
            *threshold_args,
        ]
    )
    for read_ratings in (
        rating_files.read_ratings_skip_first,
        rating_files.read_ratings_drop_header,
    ):
        assert_rows_equal(
            read_ratings(spark, str(tmp_path / "core/current")).drop("rating_id"),
            core_rows,
        )


def test_empty_ratings_produce_empty_factors_and_k_core(table):
    empty_df = table([], "ratings_test")
    assert (
        training.train(empty_df, AlsSettings(iterations=1)).users.isEmpty()
        and k_core(empty_df, 1, 1).isEmpty()
    )


def test_completed_steps_clean_up_shuffle_and_intermediate_files(
    spark, table, monkeypatch
):
    local_dirs = [
        Path(d.getPath())
        for d in spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ]

    def get_shuffle_ids():
        return {
            path.name.split("_")[1]
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    written_paths, write = [], RatingGraph._write
    monkeypatch.setattr(
        RatingGraph,
        "_write",
        lambda *args: written_paths.append(write(*args)) or written_paths[-1],
    )
    with RatingGraph(
        table(make_skewed_ratings(), "ratings_test"), 2, n_tasks=2
    ) as graph:
        solver.iterate(graph, AlsSettings(), 1)
        baseline_ids = get_shuffle_ids()
        solver.iterate(graph, AlsSettings(), 8)
        deadline = time.monotonic() + 5
        while get_shuffle_ids() - baseline_ids and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not get_shuffle_ids() - baseline_ids
        assert [filesystem.exists(spark, path) for path in written_paths[-3:]] == [
            False,
            True,
            True,
        ]


@pytest.mark.parametrize("rank", [2, 50])
def test_training_loss_is_computed_without_joining_ratings_to_factors(
    table, store, monkeypatch, rank
):
    ratings = table(make_skewed_ratings(), "ratings_test")
    with monkeypatch.context() as patch:
        patch.delattr(FactorModel, "with_factors")
        patch.setattr(
            training,
            "RatingGraph",
            lambda *args: RatingGraph(*args[:2], n_tasks=2, block_ratings=200),
        )
        [metrics] = training.train_with_checkpoints(
            ratings, store, [2], AlsSettings(rank=rank)
        ).collect()
    assert metrics[1:] == pytest.approx(
        tuple(FactorModel.load(store).loss(ratings).first()), rel=1e-11
    )


def test_high_rank_factor_replication_is_bounded_for_clustered_ratings(table):
    with RatingGraph(
        table(make_clustered_ratings(40), "ratings_test"),
        50,
        n_tasks=2,
        block_ratings=400,
    ) as graph:
        for key, n_ids in (("user_id", 40 * 30), ("item_id", 40 * 12)):
            blocks = graph._blocks[key].toArrow()
            assert (
                sum(len(Block(blocks[i : i + 1]).routes) for i in range(len(blocks)))
                < 2 * n_ids
            )
