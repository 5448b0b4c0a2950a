"""Tests for the recommenders' shuffle volume, storage layout and memory usage, using synthetic ratings and IDs."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from oresift.jobs import ratings as jobs
from oresift.operators import keys, parcels
from oresift.operators.factors import solver, training
from oresift.operators.factors.model import AlsSettings
from oresift.operators.graph import blocks as graph_blocks
from oresift.operators.graph import kernel
from oresift.operators.graph.blocks import RatingGraph
from oresift.operators.neighbors import blocks, prediction
from oresift.operators.neighbors.blocks import BlockLimits, lay_out_blocks
from oresift.operators.neighbors.kernel import Block
from oresift.operators.neighbors.similarity import Neighborhoods
from oresift.operators.ratings import aggregate_by_pair
from oresift.plans import inputs
from oresift.runtime import materialize
from tests import brute_force
from tests.comparison import assert_rows_equal
from tests.test_rating_graph import make_clustered_ratings

ID_LENGTH = 400


def make_ratings():
    """Generate ratings of 30 out of 300 items for each of 60 users, in random order. Long IDs dominate the row size."""
    rng = random.Random(7)
    users, items = (
        [rng.randbytes(ID_LENGTH // 2).hex() for _ in range(n)] for n in (60, 300)
    )
    rows = [
        (user, item, float(rng.randint(0, 9)))
        for user in users
        for item in rng.sample(items, 30)
    ]
    return rng.sample(rows, len(rows))


RATINGS = make_ratings()
PROFILES = {
    user: {item: rating for rater, item, rating in RATINGS if rater == user}
    for user in {row[0] for row in RATINGS}
}
TRAINING_ROWS = [(rating_id, *row) for rating_id, row in enumerate(RATINGS)]


def get_shuffle_metrics(df, metric="shuffleRecordsWritten"):
    """Return the schema and the rows or bytes written for each shuffle in the plan. Requires AQE to be disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    shuffles = [node for node in nodes if node.nodeName() == "Exchange"]
    return [
        (shuffle.schema().catalogString(), shuffle.metrics().apply(metric).value())
        for shuffle in shuffles
    ]


def assert_partitioned_by_user(stored_df):
    file_dfs = (
        stored_df.sparkSession.read.parquet(path)
        for path in sorted(stored_df.inputFiles())
    )
    assert [
        (row.user_id, row.item_id, row.rating)
        for df in file_dfs
        for row in df.collect()
    ] == sorted(RATINGS)


def test_rating_graph_partitions_aggregated_ratings_by_user(spark, table, monkeypatch):
    paths, original_write = [], RatingGraph._write
    monkeypatch.setattr(
        RatingGraph,
        "_write",
        lambda *args: paths.append(original_write(*args)) or paths[-1],
    )
    with RatingGraph(table(RATINGS * 2, "ratings_test"), 2):
        assert_partitioned_by_user(spark.read.parquet(paths[0]))


def test_training_ratings_are_partitioned_by_user(spark, table, tmp_path):
    table([(-1, *RATINGS[0][:2], 0.5), *TRAINING_ROWS], "ratings_train").write.save(
        f"{tmp_path}/ratings_train.parquet"
    )
    assert_partitioned_by_user(inputs.read_training_ratings(spark, str(tmp_path)))


def test_user_workload_estimate_avoids_shuffling_ids_per_rating(
    table, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    captured, with_codes = [], blocks._with_codes
    monkeypatch.setattr(
        blocks, "_with_codes", lambda users: captured.append(users) or with_codes(users)
    )
    lay_out_blocks(
        materialize(table(RATINGS, "ratings_test"), "ratings"), BlockLimits()
    )
    n_raters = Counter(row[1] for row in RATINGS)
    expected_workload = Counter()
    for user, item, _ in RATINGS:
        expected_workload[user] += n_raters[item]
    assert {
        row.user_id: row.meetings for row in captured[0].collect()
    } == expected_workload
    assert (
        0
        < max(
            n_rows
            for schema, n_rows in get_shuffle_metrics(*captured)
            if "string" in schema
        )
        < len(RATINGS) / 4
    )


def test_partial_rater_lists_are_not_shuffled(table, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    shuffles = get_shuffle_metrics(
        lay_out_blocks(
            materialize(table(RATINGS, "ratings_test"), "ratings"), BlockLimits()
        ).rows
    )
    assert shuffles and not any("binary" in schema for schema, _ in shuffles)


def test_prediction_job_partitions_ratings_by_user(
    spark, write_file, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    captured = []
    lines = ["user,item,rating", *(",".join(map(str, row)) for row in RATINGS)]
    monkeypatch.setattr(
        jobs,
        "Neighborhoods",
        lambda ratings: captured.append(ratings) or Neighborhoods(ratings),
    )
    jobs.predict_with_neighbors(
        spark,
        write_file("train", "\n".join(lines)),
        write_file("test", "\n".join(lines[:3])),
    )
    assert_partitioned_by_user(*captured)


def test_corated_filters_most_unshared_items_before_shuffle(table, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rating_lookup = {row[:2]: row[2] for row in RATINGS}
    users = sorted({row[0] for row in RATINGS})
    pairs = [(user, neighbor) for user in users[:10] for neighbor in users[10:]]
    corated = Neighborhoods(table(RATINGS, "ratings_test")).corated(
        table(pairs, "user_id string, neighbor_id string")
    )
    assert sorted(corated.collect()) == sorted(
        (user, neighbor, item, rating, rating_lookup[neighbor, item])
        for user, item, rating in RATINGS
        for neighbor in users[10:]
        if user in users[:10] and rating_lookup.get((neighbor, item))
    )
    assert (
        0
        < max(n_rows for _, n_rows in get_shuffle_metrics(corated))
        < 30 * len(pairs) / 2
    )


def test_block_packing_has_bounded_memory_overhead():
    n_ratings, rng = 200_000, np.random.default_rng(8)
    ids = rng.integers(0, 9_000, n_ratings)
    other_ids = rng.permutation(n_ratings)
    zeros = np.zeros(n_ratings, bool)
    columns = {
        "id": ids.astype(str),
        "other_id": other_ids.astype(str),
        "block": zeros.astype(np.int32),
        "busy": zeros,
    }
    columns |= {
        "other_block": other_ids % 9,
        "other_busy": zeros,
        "times": zeros + 1,
        "rating": other_ids % 5 + 1.0,
    }
    batches = pa.table(columns).to_batches(10_000)
    tracemalloc.start()
    try:
        packed = pa.Table.from_batches(kernel.pack(iter(batches)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        kernel.Block(packed).n_ratings.sum() == n_ratings and peak < 3.5 * packed.nbytes
    )


def test_dense_list_replica_shuffles_about_one_byte_per_rater(table, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    rng = random.Random(9)
    rows = [
        (f"u{n}", f"i{i}", float(rng.randint(1, 5)))
        for n in range(300)
        for i in rng.sample(range(100), 50)
    ]
    ratings = materialize(table(rows, "ratings_test"), "ratings")
    [(n_sent,)] = (
        lay_out_blocks(ratings, BlockLimits())
        .rows.selectExpr("sum(size(raters))")
        .collect()
    )
    similarities = Neighborhoods(ratings).similarities(min_common=32)
    assert similarities.collect()
    [n_bytes] = [
        n
        for schema, n in get_shuffle_metrics(similarities, "shuffleBytesWritten")
        if "task" in schema
    ]
    assert 0 < n_bytes < 1.5 * n_sent


def test_serialized_rows_round_trip_to_each_destination_block(monkeypatch):
    monkeypatch.setattr(parcels, "_GATHERED_BYTES", 200)
    lists = pa.array(
        [[], [2**31 - 1, -(2**31), 0], [1, 2, 70_000], [5]] * 9, pa.list_(pa.int32())
    )
    payload = pa.table(
        {
            "n": range(36),
            "list": lists,
            "text": ["", None, "\U0001f642"] * 12,
            "x": [0.1, None] * 18,
        }
    )
    destinations = [[3, 0], [], [0], [1, 0], [3], [2, 1]] * 6
    batches = payload.append_column("blocks", pa.array(destinations)).to_batches(3)
    received = []
    for serialized in parcels.wrap(iter(batches), payload.schema, ["list"]):
        [rows] = parcels.deserialize_batches(
            iter([serialized]), payload.schema, ["list"]
        )
        received += [
            (row["n"], serialized["block"][0].as_py(), row) for row in rows.to_pylist()
        ]
    sent = [
        (row["n"], block, row)
        for row, ids in zip(payload.to_pylist(), destinations)
        for block in sorted(ids)
    ]
    assert sorted(received) == sent


def test_factor_messages_are_compressed_losslessly():
    ids = np.arange(5_000)
    zeros = np.zeros(5_000, bool)
    columns = {
        "id": ids.astype(str),
        "other_id": ids.astype(str),
        "block": zeros.astype(np.int32),
        "busy": zeros,
    }
    columns |= {
        "other_block": zeros + 0,
        "other_busy": zeros,
        "times": zeros + 1,
        "rating": zeros + 1.0,
    }
    block = kernel.Block(
        pa.Table.from_batches(kernel.pack(iter(pa.table(columns).to_batches())))
    )
    factors = np.random.default_rng(3).normal(1.3, 0.3, (len(ids), 2))
    messages = block.send(factors, kernel.UpdateRule(), 1)
    assert messages["numbers"].nbytes < 0.95 * factors.nbytes
    assert kernel._concat_payloads(messages, False).tobytes() == factors.tobytes()


def test_preaggregated_ratings_train_same_model_without_rereading_input(table):
    ratings = table(
        [*RATINGS, *((user, item, 2.5) for user, item, _ in RATINGS[:99])],
        "ratings_test",
    )
    settings = AlsSettings(iterations=1)
    aggregated = materialize(aggregate_by_pair(ratings), "cells")
    actual, expected = (
        model.users.selectExpr("user_id", "n_ratings", "factors[0]", "factors[1]")
        for model in (
            training.train(ratings.limit(0), settings, aggregated),
            training.train(ratings, settings),
        )
    )
    assert_rows_equal(actual, expected.collect())


def test_block_layout_shuffles_ratings_without_string_ids(table, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    layout_df = lay_out_blocks(
        materialize(table(RATINGS, "ratings_test"), "ratings"), BlockLimits()
    ).rows
    assert sum(len(row.raters) for row in layout_df.collect()) >= len(RATINGS)
    large_shuffle_schemas = [
        schema
        for schema, n_rows in get_shuffle_metrics(layout_df)
        if n_rows >= len(RATINGS)
    ]
    assert large_shuffle_schemas and not any(
        "string" in schema for schema in large_shuffle_schemas
    )


@pytest.mark.parametrize(
    "twins",
    [sorted(PROFILES)[:2], [RATINGS[0][1], "unknown"]],
    ids=["users", "unknown item"],
)
def test_id_hash_collisions_do_not_affect_predictions(table, monkeypatch, twins):
    monkeypatch.setattr(
        keys,
        "_hashed",
        lambda value: F.when(value.isin(twins), 0).otherwise(F.xxhash64(value)),
    )
    targets = [(user, item) for user in PROFILES for item in (RATINGS[0][1], "unknown")]
    neighborhoods = Neighborhoods(
        table(RATINGS, "ratings_test"), limits=BlockLimits(crowded_raters=10)
    )
    predicted = prediction.predict(
        neighborhoods, table(targets, "user_id string, item_id string")
    )
    assert_rows_equal(
        predicted, [(*pair, brute_force.predict(PROFILES, *pair)) for pair in targets]
    )


def test_prediction_job_partitions_targets_by_user(
    spark, write_file, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    captured = []
    lines = [
        "user,item,rating",
        *(",".join(map(str, row)) for row in RATINGS[:200] * 2),
    ]
    monkeypatch.setattr(
        jobs,
        "predict",
        lambda *args: captured.append(args[1]) or prediction.predict(*args),
    )
    jobs.predict_with_neighbors(
        spark,
        write_file("train", "\n".join(lines[:9])),
        write_file("test", "\n".join(lines)),
    )
    stored = [
        tuple(row)
        for path in sorted(captured[0].inputFiles())
        for row in spark.read.parquet(path).collect()
    ]
    assert stored == sorted(row[:2] for row in RATINGS[:200])


def test_prediction_weighted_sums_are_shuffled_once(table, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    ratings = table(RATINGS[9:], "ratings_test")
    targets = table(RATINGS[:9], "ratings_test").drop("rating")
    shuffles = get_shuffle_metrics(prediction.predict(Neighborhoods(ratings), targets))
    assert sum("numerator" in schema for schema, _ in shuffles) == 1


def test_id_lookup_shuffles_only_cross_block_pairs(table, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rows = make_clustered_ratings(40) + [
        ("guest", f"i{n}-{cluster}", n + 1.0)
        for cluster in (0, 9, 30)
        for n in range(3)
    ]
    neighborhoods = Neighborhoods(
        table(rows, "ratings_test"), limits=BlockLimits(meetings=6000)
    )
    profiles = {}
    for user, item, rating in rows:
        profiles.setdefault(user, {})[item] = rating
    actual = neighborhoods.similarities()
    expected = list(brute_force.similarities(profiles))
    assert len(actual.collect()) == len(expected)
    assert (
        0
        < max(
            n_rows
            for schema, n_rows in get_shuffle_metrics(actual)
            if "weight" in schema
        )
        < len(expected) / 2
    )
    assert_rows_equal(actual, expected)
    clustered_users = table(zip(set(profiles) - {"guest"}), "user_id string")
    assert_rows_equal(neighborhoods.similarities_involving(clustered_users), expected)


def test_training_block_receives_each_id_once(table, monkeypatch):
    captured, apply = [], graph_blocks.apply_to_blocks
    monkeypatch.setattr(
        graph_blocks,
        "apply_to_blocks",
        lambda *args: captured.append(args[0]) or apply(*args),
    )
    with RatingGraph(table(RATINGS, "ratings_test"), 2, block_ratings=1_000) as graph:
        for key_index, (key, df) in enumerate(
            zip(("user_id", "item_id"), captured, strict=True)
        ):
            ids = sorted({row[key_index] for row in RATINGS})
            assert (
                sorted(
                    value
                    for row in df.collect()
                    for value in row
                    if isinstance(value, str)
                )
                == ids
            )
            assert_rows_equal(graph.ids(key), list(zip(ids)))


def test_id_hash_collisions_do_not_affect_factors(table, monkeypatch):
    ratings = table(RATINGS, "ratings_test")
    settings = AlsSettings(iterations=1)
    monkeypatch.setattr(keys, "_hashed", lambda value: F.xxhash64(value) % 7)
    with RatingGraph(ratings, 2, block_ratings=1_000) as graph:
        actual, expected = (
            model.users.selectExpr("user_id", "n_ratings", "factors[0]", "factors[1]")
            for model in (
                solver.iterate(graph, settings, 1),
                training.train(ratings, settings),
            )
        )
    assert_rows_equal(actual, expected.collect())


def test_rater_list_unpacking_has_bounded_memory_overhead(spark, table):
    ratings = spark.range(100_000).selectExpr(
        "string(id % 200) user_id", "string(id div 200) item_id", "1D rating"
    )
    rows = lay_out_blocks(
        ratings, BlockLimits(), table([("0",)], "user_id string")
    ).rows.toArrow()
    tracemalloc.start()
    try:
        block = Block(rows, 2, True)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert block.rated["length"].sum() == 100_000 and peak < 2 * (
        block.rater.nbytes + block.rating.nbytes
    )


def test_corated_filters_unreferenced_profiles_before_shuffle(table, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    user, *neighbors = sorted(PROFILES)[:4]
    pairs = table(
        [(user, neighbor) for neighbor in neighbors],
        "user_id string, neighbor_id string",
    )
    corated = Neighborhoods(table(RATINGS, "ratings_test")).corated(pairs)
    assert sorted(corated.collect()) == sorted(
        (user, neighbor, item, rating, PROFILES[neighbor][item])
        for neighbor in neighbors
        for item, rating in PROFILES[user].items()
        if PROFILES[neighbor].get(item)
    )
    assert (
        0
        < max(n_rows for _, n_rows in get_shuffle_metrics(corated))
        <= 30 * len(neighbors)
    )
