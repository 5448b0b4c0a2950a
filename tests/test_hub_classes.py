"""Tests for nearest-neighbor search on data skewed by hub items, which nearly every user has rated."""

import random
from dataclasses import replace

import pytest

from oresift.operators.neighbors import classes, similarity
from oresift.operators.neighbors.blocks import BlockLimits
from oresift.operators.neighbors.classes import Ranking, find_hubs
from oresift.operators.neighbors.kernel import Block
from oresift.operators.neighbors.similarity import Neighborhoods
from tests import brute_force
from tests.comparison import assert_rows_equal

WEIGHT_RANKING = Ranking(("weight", "n_common"), 3)
SMALL_BLOCK_LIMITS = BlockLimits(crowded_raters=10, meetings=2000, join_cost=0)


def make_ratings_df(table, profiles):
    return table(
        [(user, *entry) for user in profiles for entry in profiles[user].items()],
        "ratings_test",
    )


@pytest.fixture(scope="module")
def profiles():
    """Generate profiles with three hub items and a long tail, including zero ratings.

    The users with the lowest IDs rate every item, so they overlap with all other users.
    """
    rng = random.Random(3)
    rating_values = [0.0, 2.0, 2.0, 5.0, 5.0]
    item_probs = {
        "hit": 0.97,
        "smash": 0.9,
        "classic": 0.8,
        "regional": 0.2,
        **{f"local{n}": 0.03 for n in range(20)},
    }
    user_profiles = {
        f"u{n:03}": {
            item: rng.choice(rating_values)
            for item in item_probs
            if n < 8 or rng.random() < item_probs[item]
        }
        for n in range(150)
    }
    return {user: profile for user, profile in user_profiles.items() if profile}


@pytest.mark.parametrize(
    "limits",
    [
        SMALL_BLOCK_LIMITS,
        replace(SMALL_BLOCK_LIMITS, hubs_per_user=2, lists_per_user=20),
    ],
    ids=["all", "two"],
)
def test_most_similar_matches_brute_force(table, profiles, limits):
    ratings = make_ratings_df(table, profiles)
    assert find_hubs(ratings, limits, WEIGHT_RANKING) is not None
    nearest = brute_force.find_nearest_neighbors(profiles, 3).values()
    expected = [(*row, rank) for rows in nearest for rank, row in enumerate(rows, 1)]
    assert_rows_equal(Neighborhoods(ratings, limits=limits).most_similar(3), expected)


def test_most_overlapping_matches_brute_force(table, profiles):
    worst_first = sorted(
        brute_force.similarities(profiles),
        key=lambda row: (-row[2], row[1]),
        reverse=True,
    )
    expected = {row[0]: (*row, 1) for row in worst_first}
    assert_rows_equal(
        Neighborhoods(
            make_ratings_df(table, profiles), limits=SMALL_BLOCK_LIMITS
        ).most_overlapping(),
        expected.values(),
    )


def test_search_deepens_when_top_candidates_differ_on_non_hub_items(table, monkeypatch):
    depths, original_leaders = [], classes._leaders
    monkeypatch.setattr(
        classes,
        "_leaders",
        lambda *args: depths.append(args[3]) or original_leaders(*args),
    )
    user_profiles = {
        f"u{n:02}": {"hit": 2.0, "smash": 3.0} | ({"local": 1.0} if n < 7 else {})
        for n in range(60)
    }
    user_profiles["u59"]["local"] = 5.0
    users = table([["u59"], ["u07"]], "user_id string")
    nearest = Neighborhoods(
        make_ratings_df(table, user_profiles), limits=SMALL_BLOCK_LIMITS
    ).most_similar(1, users)
    assert_rows_equal(
        nearest, [("u59", "u07", 2, 2.5, 1.0, 1), ("u07", "u00", 2, 2.5, 1.0, 1)]
    )
    assert depths == [4, 32]


def test_hub_selection_avoids_one_class_per_user(table):
    rng = random.Random(1)
    rating_values = [1.0, 2.0, 3.0, 4.0, 5.0]
    items_by_user = {
        str(n): ["hit", "smash", *map(str, rng.sample(range(80), 4))]
        for n in range(400)
    }
    user_profiles = {
        user: {item: rng.choice(rating_values) for item in items}
        for user, items in items_by_user.items()
    }
    hubs = find_hubs(
        make_ratings_df(table, user_profiles), SMALL_BLOCK_LIMITS, WEIGHT_RANKING
    )
    assert_rows_equal(
        hubs.members.selectExpr("count(DISTINCT class_id)", "max(size(tops))"), [(3, 2)]
    )


def test_high_cardinality_ratings_produce_few_classes(table):
    rng = random.Random(2)
    user_profiles = {
        str(n): {
            item: rng.randint(-300, 500) / 100 for item in ("hit", "smash", str(n % 40))
        }
        for n in range(120)
    }
    ratings = make_ratings_df(table, user_profiles)
    assert (
        find_hubs(ratings, SMALL_BLOCK_LIMITS, WEIGHT_RANKING)
        .members.select("class_id")
        .distinct()
        .count()
        <= 7
    )
    nearest = brute_force.find_nearest_neighbors(user_profiles, 3).values()
    expected = [(*row, rank) for rows in nearest for rank, row in enumerate(rows, 1)]
    assert_rows_equal(
        Neighborhoods(ratings, limits=SMALL_BLOCK_LIMITS).most_similar(3), expected
    )


def test_workload_scales_linearly_with_users_given_two_hub_items(table, monkeypatch):
    workloads = []
    original_lay_out_blocks = similarity.lay_out_blocks
    original_corated = Neighborhoods.corated

    def spy_lay_out_blocks(*args, **kwargs):
        layout = original_lay_out_blocks(*args, **kwargs)
        rows = layout.rows.toArrow()
        for block in set(rows["block"].to_pylist()):
            workloads[-1] += (
                Block(rows.filter(rows["block"].to_numpy() == block), 2, True)
                .rated["length"]
                .sum()
            )
        return layout

    def spy_corated(self, pairs):
        workloads[-1] += pairs.count()
        return original_corated(self, pairs)

    monkeypatch.setattr(similarity, "lay_out_blocks", spy_lay_out_blocks)
    monkeypatch.setattr(Neighborhoods, "corated", spy_corated)
    for n_users in (2500, 5000):
        workloads.append(0)
        user_profiles = {
            f"{n:04}": {"a": n % 5 + 1.0, "b": n % 3 + 1.0, str(n // 10): n % 4 + 1.0}
            for n in range(n_users)
        }
        actual = sorted(
            Neighborhoods(make_ratings_df(table, user_profiles))
            .most_similar(3)
            .collect(),
            key=lambda row: row.place,
        )
        for user in list(user_profiles)[:: n_users // 7]:
            pairs = [
                (
                    other,
                    *brute_force.compute_similarity(
                        user_profiles[user], user_profiles[other]
                    ),
                )
                for other in user_profiles
                if other != user
            ]
            ranked = sorted(
                (-round(weight, 9), -n, other)
                for other, n, _, weight in pairs
                if weight > 0
            )
            assert [row.neighbor_id for row in actual if row.user_id == user] == [
                other for *_, other in ranked[:3]
            ]
    assert workloads[0] < 25 * 2500 and workloads[1] < 2.1 * workloads[0]
