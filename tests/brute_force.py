"""Brute-force reference implementations for validating the distributed algorithms."""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction

Profiles = Mapping[str, Mapping[str, float]]


def compute_similarity(
    ratings: Mapping[str, float], other_ratings: Mapping[str, float]
) -> tuple[int, float, float]:
    """Return the count, the other user's mean and the Pearson correlation over co-rated items, using exact sums."""
    common_items = [item for item in ratings if other_ratings.get(item)]
    if not common_items:
        return 0, 0.0, 0.0
    xs, ys = (
        [Fraction(str(profile[item])) for item in common_items]
        for profile in (ratings, other_ratings)
    )
    mean_x = sum(xs) / len(xs)
    mean_y = sum(ys) / len(ys)
    covariance = sum((x - mean_x) * (y - mean_y) for x, y in zip(xs, ys))
    variance_product = sum((x - mean_x) ** 2 for x in xs) * sum(
        (y - mean_y) ** 2 for y in ys
    )
    return (
        len(common_items),
        float(mean_y),
        covariance / math.sqrt(variance_product) if covariance else 0.0,
    )


def similarities(profiles: Profiles) -> list[tuple[str, str, int, float, float]]:
    """Return the similarity of every ordered pair of distinct users with at least two co-rated items."""
    pairs = [
        (u, v, *compute_similarity(profiles[u], profiles[v]))
        for u, v in itertools.permutations(profiles, 2)
    ]
    return [
        (u, v, n, mean, round(weight, 9)) for u, v, n, mean, weight in pairs if n >= 2
    ]


def find_nearest_neighbors(
    profiles: Profiles, k: int
) -> dict[str, list[tuple[str, str, int, float, float]]]:
    """Return each user's top ``k`` neighbors with positive similarity, most similar first."""
    ranked = sorted(
        (row for row in similarities(profiles) if row[4] > 0),
        key=lambda row: (-row[4], -row[2], row[1]),
    )
    return {user: [row for row in ranked if row[0] == user][:k] for user in profiles}


def predict(
    profiles: Profiles, user: str, item: str, neighbors: Iterable[str] | None = None
) -> float:
    """Predict a rating by user-based collaborative filtering over all raters of the item, or only ``neighbors``."""
    if user not in profiles:
        return 3.0
    mean = sum(profiles[user].values()) / len(profiles[user])
    numerator = denominator = 0.0
    for other_ratings in (
        profiles[neighbor]
        for neighbor in (profiles if neighbors is None else neighbors)
    ):
        if item in other_ratings:
            _, other_mean, weight = compute_similarity(profiles[user], other_ratings)
            numerator += weight * (other_ratings[item] - other_mean)
            denominator += abs(weight)
    return (
        mean
        if abs(numerator) < 1e-10
        else min(5.0, max(0.0, mean + numerator / denominator))
    )


def count_itemset_support(baskets: Iterable[Iterable[str]]) -> Counter[tuple[str, ...]]:
    """Count the support of every itemset that occurs in at least one basket."""
    sorted_baskets = [sorted(set(basket)) for basket in baskets]
    return Counter(
        items
        for basket in sorted_baskets
        for size in range(len(basket))
        for items in itertools.combinations(basket, size + 1)
    )


def find_frequent_itemsets(
    baskets: Iterable[Iterable[str]], min_support: float
) -> list[tuple[list[str], int]]:
    """Return every itemset that occurs in at least ``min_support`` baskets, with its support."""
    return [
        (list(items), support)
        for items, support in count_itemset_support(baskets).items()
        if support >= min_support
    ]
