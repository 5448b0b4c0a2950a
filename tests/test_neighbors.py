"""Compare neighborhood-based recommenders with a brute-force reference across execution strategies."""

import itertools
import random
import statistics

import pytest

from oresift.operators.neighbors import prediction
from oresift.operators.neighbors.blocks import BlockLimits, lay_out_blocks
from oresift.operators.neighbors.similarity import Neighborhoods
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.test_rating_graph import make_clustered_ratings

PAIRS_SCHEMA = "user_id string, item_id string"

LIMITS_BY_STRATEGY = {
    "nothing withheld": BlockLimits(),
    "every top item withheld": BlockLimits(crowded_raters=1),
    "some users oversized": BlockLimits(crowded_raters=12, meetings=230),
    "active users oversized": BlockLimits(lists_per_user=6),
    "all users oversized": BlockLimits(meetings=1),
}


def make_profiles():
    """Build user profiles with two hot items, a user who rated every item, zeros, and non-half-star ratings."""
    rng = random.Random(5)
    rating_values = [0.0, 1.0, 2.0, 3.0, 3.7, 4.5, 5.0]
    item_probs = {
        "hot": 0.95,
        "warm": 0.7,
        "": 0.3,
        **{f"i{n}": 0.2 for n in range(12)},
    }
    profiles = {
        user: {
            item: rng.choice(rating_values)
            for item, prob in item_probs.items()
            if rng.random() < prob
        }
        for user in ("", "\ufffd", "\U0001f642", *(f"u{n}" for n in range(30)))
    }
    profiles["everything"] = {item: rng.choice(rating_values) for item in item_probs}
    profiles["constant"] = dict.fromkeys(list(item_probs)[:7], 3.7)
    profiles["beyond the scale"] = {"hot": 10.0}
    return {user: profile for user, profile in profiles.items() if profile}


PROFILES = make_profiles()
TARGET_PAIRS = list(
    itertools.product([*PROFILES, "unknown"], [*PROFILES["everything"], "unknown"])
)


@pytest.fixture(scope="module")
def ratings(table):
    return table(
        [(user, *entry) for user in PROFILES for entry in PROFILES[user].items()],
        "ratings_test",
    )


def test_mixed_strategy_marks_only_some_users_oversized(ratings, table):
    layout = lay_out_blocks(
        ratings,
        LIMITS_BY_STRATEGY["some users oversized"],
        targets=table(TARGET_PAIRS, PAIRS_SCHEMA),
    )
    assert 0 < layout.oversized.count() < len(PROFILES)


@pytest.mark.parametrize("route", LIMITS_BY_STRATEGY)
def test_similarities_match_brute_force(ratings, route):
    assert_rows_equal(
        Neighborhoods(ratings, limits=LIMITS_BY_STRATEGY[route]).similarities(),
        brute_force.similarities(PROFILES),
    )


@pytest.mark.parametrize("route", LIMITS_BY_STRATEGY)
def test_predictions_match_brute_force(ratings, table, route):
    actual = prediction.predict(
        Neighborhoods(ratings, limits=LIMITS_BY_STRATEGY[route]),
        table(TARGET_PAIRS, PAIRS_SCHEMA),
    )
    assert_rows_equal(
        actual, [(*pair, brute_force.predict(PROFILES, *pair)) for pair in TARGET_PAIRS]
    )


@pytest.mark.parametrize("route", ["every top item withheld", "all users oversized"])
def test_most_similar_users_match_brute_force(ratings, route):
    neighbors = brute_force.find_nearest_neighbors(PROFILES, 3).values()
    expected = [(*row, rank) for rows in neighbors for rank, row in enumerate(rows, 1)]
    assert_rows_equal(
        Neighborhoods(ratings, limits=LIMITS_BY_STRATEGY[route]).most_similar(3),
        expected,
    )


def test_item_rated_by_all_users_is_not_self_joined(spark):
    n_users = 60_000
    ratings_expr = "inline(array(('hot', id % 2 + 1D), (string(id div 2), 5D))) AS (item_id, rating)"
    ratings = spark.range(n_users).selectExpr("string(id) AS user_id", ratings_expr)
    [(n_shuffled,)] = (
        lay_out_blocks(ratings, BlockLimits())
        .rows.selectExpr("sum(size(raters))")
        .collect()
    )
    assert n_shuffled <= 2 * n_users
    assert_rows_equal(
        Neighborhoods(ratings).similarities().groupBy("n_common", "weight").count(),
        [(2, 1.0, n_users)],
    )


@pytest.mark.parametrize(
    "route", ["nothing withheld", "every top item withheld", "active users oversized"]
)
def test_similarities_involving_matches_either_user_in_pair(ratings, table, route):
    users = {"everything", "u1", "u2", "u3", "u4", ""}
    actual = Neighborhoods(
        ratings, limits=LIMITS_BY_STRATEGY[route]
    ).similarities_involving(table(zip(users), "user_id string"))
    assert_rows_equal(
        actual,
        [row for row in brute_force.similarities(PROFILES) if users & set(row[:2])],
    )


def test_pair_count_scales_linearly_with_targets_given_two_hot_items(
    table, monkeypatch
):
    pair_counts, corated = [], Neighborhoods.corated
    monkeypatch.setattr(
        Neighborhoods,
        "corated",
        lambda *args: pair_counts.append(args[1].count()) or corated(*args),
    )
    for n_users in (3000, 6000):
        profiles = {
            str(n): {"a": n % 5 + 1.0, "b": n % 3 + 1.0, str(n // 10): n % 4 + 1.0}
            for n in range(n_users)
        }
        ratings = table(
            [(user, *entry) for user in profiles for entry in profiles[user].items()],
            "ratings_test",
        )
        target_item_by_user = {
            str(n): (n // 10 + 1) % (n_users // 10) for n in range(n_users)
        }
        targets = table(
            [(user, str(item)) for user, item in target_item_by_user.items()],
            PAIRS_SCHEMA,
        )
        assert lay_out_blocks(ratings, BlockLimits(), targets, targets).rows.isEmpty()
        expected = [
            (
                user,
                str(item),
                brute_force.predict(
                    profiles,
                    user,
                    str(item),
                    map(str, range(10 * item, 10 * item + 10)),
                ),
            )
            for user, item in target_item_by_user.items()
        ]
        assert_rows_equal(prediction.predict(Neighborhoods(ratings), targets), expected)
    assert pair_counts == [30_000, 60_000]


def test_hot_item_raters_are_sampled_before_pair_generation(table, monkeypatch):
    rng = random.Random(1)
    loadings = {"hot": 1.0, "a": 1.0, "b": -1.0, "c": 0.5, "d": -0.5}

    def make_profile(factor):
        return {
            item: float(min(5, max(1, round(3 + factor * x + rng.gauss(0, 0.5)))))
            for item, x in loadings.items()
        }

    profiles = {str(n): make_profile(rng.gauss(0, 1)) for n in range(5200)}
    holdout = {str(n): profiles[str(n)].pop("hot") for n in range(200)}
    rows = [(user, *entry) for user in profiles for entry in profiles[user].items()]
    neighborhoods = Neighborhoods(table(rows, "ratings_test"))
    targets = table([(user, "hot") for user in holdout], PAIRS_SCHEMA)

    def rmse(predictions):
        return (
            statistics.fmean(
                (row.prediction - holdout[row.user_id]) ** 2
                for row in predictions.collect()
            )
            ** 0.5
        )

    exact_rmse = rmse(prediction.predict(neighborhoods, targets))
    captured_pairs = []
    corated = Neighborhoods.corated
    monkeypatch.setattr(
        Neighborhoods,
        "corated",
        lambda self, pairs: captured_pairs.append(pairs) or corated(self, pairs),
    )
    assert (
        rmse(prediction.predict_from_sample(neighborhoods, targets, 200))
        <= 1.05 * exact_rmse
    )
    [pairs] = captured_pairs
    assert_rows_equal(
        pairs.groupBy("user_id").count(), [(user, 200) for user in holdout]
    )


def test_prediction_falls_back_to_user_mean_when_only_rating_is_withheld(table):
    single_ratings = table([("a", "x", 1.0), ("b", "x", 2.0)], "ratings_test")
    neighborhoods = Neighborhoods(single_ratings, limits=BlockLimits(crowded_raters=1))
    assert_rows_equal(
        prediction.predict(neighborhoods, table([("a", "x")], PAIRS_SCHEMA)),
        [("a", "x", 1.0)],
    )


@pytest.mark.parametrize("route", ["nothing withheld", "all users oversized"])
def test_sampled_predictions_match_brute_force_on_a_rater_subset(ratings, table, route):
    raters = [user for user in PROFILES if "i0" in PROFILES[user]]
    sample_size = len(raters) - 2
    targets = table([(user, "i0") for user in PROFILES], PAIRS_SCHEMA)
    rows = prediction.predict_from_sample(
        Neighborhoods(ratings, limits=LIMITS_BY_STRATEGY[route]), targets, sample_size
    ).collect()
    assert len(rows) == len(PROFILES) and all(
        row.is_sampled and row.n_raters == len(raters) for row in rows
    )
    assert any(
        all(
            row.prediction
            == pytest.approx(brute_force.predict(PROFILES, row.user_id, "i0", sample))
            for row in rows
        )
        for sample in itertools.combinations(raters, sample_size)
    )


@pytest.mark.parametrize("route", ["nothing withheld", "every top item withheld"])
def test_sampled_predictions_do_not_materialize_corated_rows(
    ratings, table, monkeypatch, route
):
    hash_ordered_rows = sorted(
        ratings.selectExpr(
            "xxhash64(1, user_id, item_id)", "user_id", "item_id"
        ).collect()
    )
    raters = {
        item: [row.user_id for row in hash_ordered_rows if row.item_id == item]
        for _, item in TARGET_PAIRS
    }
    monkeypatch.delattr(Neighborhoods, "corated")
    actual = prediction.predict_from_sample(
        Neighborhoods(ratings, limits=LIMITS_BY_STRATEGY[route]),
        table(TARGET_PAIRS, PAIRS_SCHEMA),
        8,
    )
    expected = [
        (user, item, brute_force.predict(PROFILES, user, item, raters[item][:8]))
        for user, item in TARGET_PAIRS
    ]
    assert_rows_equal(actual.select("user_id", "item_id", "prediction"), expected)


def test_join_fallback_is_skipped_when_shuffle_cost_exceeds_savings(table):
    ratings = table(
        [(str(n), str(n // 5), n % 3 + 1.0) for n in range(100)], "ratings_test"
    )
    targets = table([(str(n), "unknown") for n in range(100)], PAIRS_SCHEMA)
    assert (
        lay_out_blocks(ratings, BlockLimits(meetings=100), targets, targets).oversized
        is None
    )


def test_blocks_use_tinyint_arrays_without_losing_rating_precision(table):
    rating_values = [63.0, 63.5, -63.5, -64.0, 1e6, 0.1, 0.0, -0.5, 2.5, 5.0]
    profiles = {
        f"u{n}": {f"i{i}": rating_values[(n * i + n) % 10] for i in range(n % 3, 5)}
        for n in range(12)
    }
    ratings = table(
        [(user, *entry) for user in profiles for entry in profiles[user].items()],
        "ratings_test",
    )
    limits = LIMITS_BY_STRATEGY["every top item withheld"]
    dtypes = dict(lay_out_blocks(ratings, limits).rows.dtypes)
    assert {
        dtypes[name] for name in ("raters", "ratings", "n_tops", "top_ratings")
    } == {"array<tinyint>"}
    assert_rows_equal(
        Neighborhoods(ratings, limits=limits).similarities(),
        brute_force.similarities(profiles),
    )


def test_block_size_and_replication_are_bounded_for_clustered_ratings(table):
    rows = make_clustered_ratings(40)
    limits = BlockLimits(meetings=6000)
    profiles = {}
    ratings = table(rows, "ratings_test")
    rater_counts = lay_out_blocks(ratings, limits).rows.selectExpr(
        "block", "size(raters) AS n"
    )
    block_sizes = [n for _, n in rater_counts.groupBy("block").sum("n").collect()]
    assert sum(block_sizes) < 2 * len(rows) and max(block_sizes) <= 5 * len(rows) / 40
    for user, item, rating in rows:
        profiles.setdefault(user, {})[item] = rating
    assert_rows_equal(
        Neighborhoods(ratings, limits=limits).similarities(),
        brute_force.similarities(profiles),
    )
