"""Test that relational and quantile operators stay correct and parallel under data skew."""

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from oresift.operators.quantiles import approx_quantiles, exact_quantiles, value_counts
from oresift.operators.relational import (
    join_top_n,
    running_total,
    skew_join,
    top_k,
    with_columns_no_inline,
)
from tests.comparison import assert_rows_equal

GROUP_SIZES = {"hot": 600, None: 7, "one": 1, "two": 2}


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def values():
    rng = random.Random(1)
    return {
        key: sorted(float(rng.randrange(-50, 200)) for _ in range(size))
        for key, size in GROUP_SIZES.items()
    }


@pytest.fixture(scope="module")
def value_rows(table, values):
    return table(
        [(key, value) for key in values for value in values[key]],
        "key string, x double",
    )


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "xxhash64(id) AS x"
    )
    joined = (
        skew_join(facts, facts.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max("x"), F.max("count"))
    )
    assert "skew=true" in get_executed_plan(joined)


def test_null_join_keys_match_only_when_null_safe(table):
    left = table([(None, 1), ("a", 2)], "key string, x int")
    right = table([(None, 3)], "key string, y int")
    assert_rows_equal(
        skew_join(left, right, "key", "left"), [(None, 1, None), ("a", 2, None)]
    )
    assert_rows_equal(
        skew_join(left, right, "key", "left", null_safe=True),
        [(None, 1, 3), ("a", 2, None)],
    )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    top_k_df = top_k(
        spark.range(0, 100, 1, 4).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [F.desc("id")],
        2,
    )
    assert_rows_equal(top_k_df, [(0, 98, 1), (0, 96, 2), (1, 99, 1), (1, 97, 2)])
    assert "Partial" in get_executed_plan(top_k_df)


def test_expensive_column_is_not_inlined_into_filters(spark):
    df = with_columns_no_inline(
        spark.range(5), {"costly": F.crc32(F.col("id").cast("string"))}
    )
    plan = (
        df.filter("costly > 5 AND costly % 2 = 0")
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("crc32") == 1


def test_running_total_accumulates_across_range_partitions(table):
    df = table(
        [(key, step) for key, size in GROUP_SIZES.items() for step in range(size)],
        "key string, step int",
    )
    expected = [
        (key, step, total)
        for key, size in GROUP_SIZES.items()
        for step, total in enumerate(itertools.accumulate(range(size)))
    ]
    assert_rows_equal(
        running_total(df, ["key"], ["step"], F.col("step"), "total"), expected
    )


def test_join_top_n_returns_top_rows_per_request(table):
    candidates = table(
        [(key, x) for key, size in (("long", 100), ("short", 2)) for x in range(size)],
        "key string, x int",
    )
    requests = table(
        [("long", 1), ("long", 17), ("short", 40), ("absent", 3)],
        "key string, depth bigint",
    )
    expected = [
        ("long", 1, 99),
        *(("long", 17, x) for x in range(83, 100)),
        ("short", 40, 0),
        ("short", 40, 1),
    ]
    assert_rows_equal(join_top_n(requests, candidates, "key", [F.desc("x")]), expected)


def test_exact_quantiles_use_nearest_rank(values, value_rows):
    fractions = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    expected = [
        (
            key,
            len(xs),
            *(xs[math.ceil(len(xs) * fraction) - 1] for fraction in fractions.values()),
        )
        for key, xs in values.items()
    ]
    assert_rows_equal(
        exact_quantiles(value_counts(value_rows, ["key"], "x"), ["key"], fractions),
        expected,
    )


def test_approx_quantiles_are_within_rank_error_bound(values, value_rows):
    actual = approx_quantiles(
        value_rows, ["key"], "x", [10, 50, 90], accuracy=100
    ).collect()
    assert len(actual) == 3 * len(GROUP_SIZES)
    for key, pct, n, value in actual:
        ranks = [rank for rank, x in enumerate(values[key], 1) if x == value]
        assert (
            n == GROUP_SIZES[key]
            and min(abs(rank - n * pct / 100) for rank in ranks) <= n / 100 + 1
        )
