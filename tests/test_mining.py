"""Compare itemset mining with a brute-force reference across algorithms and basket partitionings."""

import math
import random
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from oresift.operators.mining import apriori, kernel
from oresift.operators.mining.baskets import build_baskets
from oresift.operators.mining.frequent import frequent_itemsets
from oresift.operators.mining.index import (
    BasketIndex,
    MiningLimits,
    build_vocabulary,
    count_items_and_baskets,
)
from oresift.operators.mining.support import MinSupport
from oresift.operators.mining.top import top_k_itemsets
from oresift.plans import inputs, mining
from oresift.sources.store import Store
from tests import brute_force
from tests.comparison import assert_rows_equal

LIMITS_BY_ALGORITHM = {
    "one chunk": MiningLimits(),
    "SON": MiningLimits(largest_chunk=70, least_chunk_support=1),
    "Apriori, as the threshold is too low to divide": MiningLimits(largest_chunk=9),
    "Apriori, as a chunk overflows": MiningLimits(
        largest_chunk=70, least_chunk_support=1, itemsets_per_task=20
    ),
    "by rarest item": MiningLimits(dense_items=3),
}


def make_baskets(n_baskets, seed):
    rng = random.Random(seed)
    item_probs = {
        "hot": 0.9,
        "": 0.5,
        "10": 0.4,
        "2": 0.4,
        **dict.fromkeys("Aa\ufffd\U0001f642", 0.3),
        "x": 0.05,
    }
    return [
        [f"own{n}", *(item for item in item_probs if rng.random() < item_probs[item])]
        for n in range(n_baskets)
    ]


BASKETS = make_baskets(200, seed=3)


@pytest.fixture(scope="module")
def pairs_of(table):
    def make_pairs(baskets):
        rows_with_duplicates = [
            (str(n), item)
            for n, basket in enumerate(baskets)
            for item in [*basket, basket[-1]]
        ]
        return table(rows_with_duplicates, "basket_pairs")

    return make_pairs


@pytest.mark.parametrize("method", LIMITS_BY_ALGORITHM)
def test_frequent_itemsets_match_brute_force(pairs_of, method):
    actual = frequent_itemsets(
        pairs_of(BASKETS), MinSupport(19.5), limits=LIMITS_BY_ALGORITHM[method]
    )
    assert_rows_equal(
        actual.select("items", "support"),
        brute_force.find_frequent_itemsets(BASKETS, 19.5),
    )


def test_single_chunk_is_mined_in_parallel(pairs_of):
    pairs, limits = pairs_of(BASKETS), MiningLimits()
    vocabulary = build_vocabulary(
        count_items_and_baskets(pairs), MinSupport(20), limits
    )
    actual = BasketIndex.of_pairs(pairs, vocabulary, limits).mine_chunks()
    assert (
        vocabulary.most_chunks == 1
        and len(set(actual.select(F.spark_partition_id()).collect())) == 4
    )
    assert_rows_equal(
        actual.select("items", "support"),
        brute_force.find_frequent_itemsets(BASKETS, 20),
    )


def test_handles_vocabulary_larger_than_one_bitmask(pairs_of):
    baskets = [[f"i{(n + offset) % 900}" for offset in (0, 1, 450)] for n in range(900)]
    actual = frequent_itemsets(pairs_of(baskets), MinSupport(2))
    assert_rows_equal(
        actual.select("items", "support"),
        brute_force.find_frequent_itemsets(baskets, 2),
    )


def test_large_vocabulary_is_indexed_across_range_partitions(
    pairs_of, monkeypatch, configure
):
    monkeypatch.setattr("oresift.operators.mining.index._ITEMS_PER_SORT", 2)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual = frequent_itemsets(pairs_of(BASKETS), MinSupport(20))
    assert_rows_equal(
        actual.select("items", "support"),
        brute_force.find_frequent_itemsets(BASKETS, 20),
    )


def test_kernel_streams_itemsets_in_bounded_batches():
    chunk = pa.Table.from_pylist(
        [
            {
                "item": f"i{n}",
                "bits": b"\xff" * 8,
                "chunk_min": 1,
                "part": 0,
                "n_parts": 1,
            }
            for n in range(17)
        ]
    )
    batches = [
        batch["items"].to_pylist() for batch in kernel.mine(chunk, math.inf, math.inf)
    ]
    assert (
        len({tuple(items) for batch in batches for items in batch})
        == sum(map(len, batches))
        == 2**17 - 1
    )
    assert max(map(len, batches)) < 2**15
    assert list(kernel.mine(chunk, math.inf, 100_000))[-1]["items"].to_pylist() == [
        None
    ]


def test_duplicate_wide_baskets_below_min_support_avoid_candidate_explosion(pairs_of):
    words = [f"w{n}" for n in range(60)]
    baskets = 3 * [words] + [[word] for word in words]
    actual = frequent_itemsets(
        pairs_of(baskets), MinSupport(4), limits=MiningLimits(32, least_chunk_support=1)
    )
    assert_rows_equal(
        actual.select("items", "support"), [([word], 4) for word in words]
    )


def test_segments_are_mined_independently_with_per_segment_min_support(table):
    segments = {None: BASKETS, "small": make_baskets(30, seed=4), "tiny": [["hot"]]}
    rows = [
        (name, n, item)
        for name, baskets in segments.items()
        for n, items in enumerate(baskets)
        for item in items
    ]
    pairs = table(rows, "segment string, basket_id bigint, item string")
    expected = [
        (name, len(baskets), *itemset_row)
        for name, baskets in segments.items()
        for itemset_row in brute_force.find_frequent_itemsets(
            baskets, max(5, len(baskets) / 10)
        )
    ]
    assert_rows_equal(
        frequent_itemsets(
            pairs, MinSupport(5, Fraction(1, 10)), limits=LIMITS_BY_ALGORITHM["SON"]
        ),
        expected,
    )


def test_frequent_itemsets_match_fp_growth(spark, sample_dir):
    pairs = inputs.basket_pairs(spark, sample_dir)
    baskets = build_baskets(pairs)
    fp_growth_itemsets = (
        FPGrowth(minSupport=11.5 / baskets.count()).fit(baskets).freqItemsets
    )
    expected = fp_growth_itemsets.select(F.sort_array("items"), "freq").collect()
    assert_rows_equal(
        frequent_itemsets(pairs, MinSupport(12)).select("items", "support"), expected
    )


def test_min_support_avoids_floating_point_error(spark):
    counts = [
        MinSupport(1, Fraction(7, 100)).least_count(F.lit(100)),
        MinSupport(25).least_count(F.lit(25), F.lit(7)),
        MinSupport(6.5).least_count(F.lit(0)),
        MinSupport(7e11).least_count(F.lit(10**13), F.lit(100)),
    ]
    assert_rows_equal(spark.range(1).select(*counts), [(7, 7, 7, 7)])


def test_interrupted_run_resumes_from_last_checkpoint(
    spark, pairs_of, store, monkeypatch
):
    pairs = pairs_of(BASKETS)
    support = MinSupport(20)
    next_level = apriori.next_level
    attempted_levels = []

    def interrupt_once_before_level_three(index, level):
        attempted_levels.append(level.n_items)
        if attempted_levels == [1, 2]:
            raise InterruptedError
        return next_level(index, level)

    monkeypatch.setattr(apriori, "next_level", interrupt_once_before_level_three)
    with pytest.raises(InterruptedError):
        apriori.mine_with_checkpoints(pairs, support, store)
    reopened_store = Store(spark, store.path)
    summary = apriori.mine_with_checkpoints(pairs, support, reopened_store).collect()

    expected = brute_force.find_frequent_itemsets(BASKETS, 20)
    assert attempted_levels[:3] == [1, 2, 2] and sum(
        level.n_frequent for level in summary
    ) == len(expected)
    assert_rows_equal(
        reopened_store.read(apriori.LEVEL_ITEMSETS).select("items", "support"), expected
    )
    with pytest.raises(ValueError, match="another threshold"):
        apriori.mine_with_checkpoints(pairs, MinSupport(21), reopened_store)


@pytest.mark.parametrize(
    ("baskets", "k"),
    [
        (BASKETS, 40),
        (3 * [list("abcd")] + [list("cdefghijklmnopqr")], 13),
        ([list("abc"), ["d"]], 100),
    ],
    ids=["dense", "sets that occur once", "fewer sets than wanted"],
)
def test_top_k_itemsets_match_brute_force(pairs_of, baskets, k):
    ranked = sorted(
        (-n, len(items), items)
        for items, n in brute_force.count_itemset_support(baskets).items()
        if len(items) > 1
    )
    expected = [
        (rank, list(items), -n) for rank, (n, _, items) in enumerate(ranked[:k], 1)
    ]
    assert_rows_equal(top_k_itemsets(pairs_of(baskets), k), expected)


def test_sampled_itemsets_are_within_error_bounds_and_downward_closed(
    spark, pairs_of, tmp_path
):
    baskets = make_baskets(5000, seed=6)
    pairs_of(baskets).write.parquet(str(tmp_path / "basket_pairs.parquet"))
    sampled_itemsets = mining.sampled_frequent_itemsets(spark, str(tmp_path)).collect()
    estimates = {
        tuple(row.itemset.split(",")): row.est_support for row in sampled_itemsets
    }
    assert {row.sample_rate for row in sampled_itemsets} == {0.5} and min(
        estimates.values()
    ) >= 50
    for items, support in brute_force.count_itemset_support(baskets).items():
        margin = 6 * math.sqrt(support / 0.5)
        assert (
            abs(estimates[items] - support) <= margin
            if items in estimates
            else support - margin < 50
        )
    assert all(
        items[:i] + items[i + 1 :] in estimates
        for items in estimates
        if len(items) > 1
        for i in range(len(items))
    )


@pytest.mark.parametrize("n_names", [3, 255, 256, 70_000])
def test_candidate_encoding_round_trips(n_names):
    names = [f"item{n}" for n in range(n_names)]
    candidates = [names[:300], *(names[n : n + 2] for n in range(n_names))]
    [encoded] = kernel.bundle(pa.table({"items": candidates}))
    assert len(encoded["codes"][0].as_py()) <= (1 if n_names < 256 else 4) * sum(
        map(len, candidates)
    )
    bitmaps = pa.table(
        {
            "item": names[:2],
            "bits": [bits.to_bytes(8, "little") for bits in (0b0111, 0b1110)],
        }
    )
    rows = pa.concat_tables([encoded, bitmaps], promote_options="default")
    first_counts, second_counts = (
        next(kernel.count(rows.append_column("chunk", pa.repeat(chunk, 3))))
        for chunk in (0, 1)
    )
    assert first_counts.to_pydict() == {
        "items": candidates,
        "support": [0, 2] + [0] * (n_names - 1),
    }
    assert second_counts.to_pydict() == {"items": [names[:2]], "support": [2]}


def test_result_is_independent_of_candidate_bundle_size(pairs_of, monkeypatch):
    def collect_itemsets():
        return frequent_itemsets(
            pairs_of(BASKETS), MinSupport(12), limits=LIMITS_BY_ALGORITHM["SON"]
        ).collect()

    single_bundle_result = sorted(collect_itemsets())
    monkeypatch.setattr("oresift.operators.mining.index._COPIES_PER_BUNDLE", 20)
    assert sorted(collect_itemsets()) == single_bundle_result
