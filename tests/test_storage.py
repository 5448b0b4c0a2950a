"""Tests for scratch storage, versioned tables and output publishing."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oresift import runtime
from oresift.sources.editions import current_version_path, new_edition
from oresift.sources.store import Merge, Replace, Store, Table
from tests.comparison import assert_rows_equal

KEYED_TABLE = Table("keyed", "key string, value int", ("key",))
APPEND_ONLY_TABLE = Table("log", KEYED_TABLE.schema)


def get_layer_dirs(df):
    return {Path(uri).parent for uri in df.inputFiles()}


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", "")
    with runtime.scratch_scope(spark):
        df, n_rows = runtime.materialize_with_count(spark.range(3), "numbers")
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert n_rows == 3 and all(
            file.exists() and checkpoint_dir in str(file) for file in files
        )
    assert not any(file.exists() for file in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_path(session, "anything")


def test_unwritten_table_reads_as_empty(store):
    assert not store.has(KEYED_TABLE) and store.read(KEYED_TABLE).columns == [
        "key",
        "value",
    ]
    assert_rows_equal(store.read(KEYED_TABLE), [])


def test_merge_upserts_or_appends_and_retains_previous_versions(spark, store, table):
    for rows in (
        [("a", 1), (None, 1), ("b", 1)],
        [("a", 2), (None, 2)],
        [("a", 3), ("c", 3)],
    ):
        store.commit(
            Merge(KEYED_TABLE, table(rows, KEYED_TABLE.schema)),
            Merge(APPEND_ONLY_TABLE, table(rows, APPEND_ONLY_TABLE.schema)),
            last=rows[0][1],
        )
    reopened = Store(spark, store.path)
    assert_rows_equal(
        reopened.read(KEYED_TABLE), [("a", 3), (None, 2), ("b", 1), ("c", 3)]
    )
    assert reopened.read(APPEND_ONLY_TABLE).count() == 7 and reopened.notes == {
        "last": 3
    }
    assert_rows_equal(
        Store(spark, store.path, version=1).read(KEYED_TABLE),
        [("a", 1), (None, 1), ("b", 1)],
    )


def test_repeated_upserts_are_compacted(store, table):
    for value in range(10):
        store.commit(
            Merge(
                KEYED_TABLE,
                table(
                    [("same", value), (f"own{value}", value)], KEYED_TABLE.schema
                ).coalesce(1),
            )
        )
    assert_rows_equal(
        store.read(KEYED_TABLE),
        [("same", 9), *((f"own{value}", value) for value in range(10))],
    )
    assert len(get_layer_dirs(store.read(KEYED_TABLE))) == 2


def test_small_merges_do_not_rewrite_large_base_layer(spark, store, table):
    store.commit(
        Replace(
            KEYED_TABLE,
            spark.range(20_000).selectExpr("string(id) AS key", "hash(id) AS value"),
        )
    )
    base_dirs = get_layer_dirs(store.read(KEYED_TABLE))
    for value in range(9):
        store.commit(
            Merge(
                KEYED_TABLE,
                table(
                    [("0", value), (str(value + 1), value)], KEYED_TABLE.schema
                ).coalesce(1),
            )
        )
    df = store.read(KEYED_TABLE)
    assert base_dirs < get_layer_dirs(df) and len(get_layer_dirs(df)) == 3
    assert_rows_equal(
        df.filter("length(key) = 1"),
        [("0", 8), *((str(value + 1), value) for value in range(9))],
    )
    assert df.count() == 20_000


def test_failed_commit_leaves_store_unchanged_and_can_be_retried(spark, store, table):
    old_df = table([("a", 1)], KEYED_TABLE.schema)
    new_df = table([("a", 2)], KEYED_TABLE.schema)
    store.commit(Replace(KEYED_TABLE, old_df))
    with pytest.raises(PySparkException):
        store.commit(
            Replace(KEYED_TABLE, new_df),
            Merge(APPEND_ONLY_TABLE, new_df.withColumn("value", F.raise_error("lost"))),
        )
    reopened = Store(spark, store.path)
    assert_rows_equal(reopened.read(KEYED_TABLE), [("a", 1)])
    reopened.commit(Replace(KEYED_TABLE, new_df), Merge(APPEND_ONLY_TABLE, new_df))
    assert_rows_equal(reopened.read(KEYED_TABLE), [("a", 2)])


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_store = Store(spark, store.path)
    store.commit(winner="first")
    with pytest.raises(FileExistsError):
        stale_store.commit(winner="second")
    assert Store(spark, store.path).notes == {"winner": "first"}


def test_output_version_is_published_only_after_successful_write(spark, tmp_path):
    def read_published(pattern="current"):
        return spark.read.parquet(f"{tmp_path}/{pattern}")

    with pytest.raises(FileNotFoundError):
        current_version_path(spark, str(tmp_path))
    with new_edition(spark, str(tmp_path)) as staging_dir:
        spark.range(1, 2).write.parquet(staging_dir)
    with pytest.raises(InterruptedError), new_edition(
        spark, str(tmp_path)
    ) as staging_dir:
        spark.range(2, 3).write.parquet(staging_dir)
        raise InterruptedError
    assert_rows_equal(read_published(), [(1,)])
    with new_edition(spark, str(tmp_path)) as staging_dir:
        spark.range(3, 4).write.parquet(staging_dir)
    assert current_version_path(spark, str(tmp_path)) == f"{tmp_path}/current"
    assert_rows_equal(read_published(), [(3,)])
    assert_rows_equal(read_published("_earlier/*"), [(1,)])


def test_repeated_appends_are_compacted(store, table):
    for value in range(10):
        store.commit(
            Merge(
                APPEND_ONLY_TABLE,
                table([("same", value)], APPEND_ONLY_TABLE.schema).coalesce(1),
            )
        )
    assert_rows_equal(
        store.read(APPEND_ONLY_TABLE), [("same", value) for value in range(10)]
    )
    assert len(get_layer_dirs(store.read(APPEND_ONLY_TABLE))) == 2


def test_compaction_preserves_tombstones(spark, store, table):
    table_with_deletes = Table(
        "removable", KEYED_TABLE.schema, KEYED_TABLE.key, removed_if_null="value"
    )
    store.commit(
        Replace(
            table_with_deletes,
            spark.range(20_000).selectExpr("string(id) AS key", "hash(id) AS value"),
        )
    )
    for key in range(9):
        store.commit(
            Merge(
                table_with_deletes,
                table([(str(key), None), ("9", key)], KEYED_TABLE.schema).coalesce(1),
            )
        )
    assert_rows_equal(
        store.read(table_with_deletes).filter("length(key) = 1"), [("9", 8)]
    )


def test_selective_key_lookup_avoids_full_table_scan(spark, store, table, configure):
    indexed_table = Table(
        "indexed", KEYED_TABLE.schema, KEYED_TABLE.key, indexed_by="key"
    )
    df = spark.range(1_000_000).selectExpr("md5(string(id)) AS key", "int(id) AS value")
    lookup_rows = df.filter("value < 12").collect()
    store.commit(Replace(indexed_table, df))
    store.commit(
        Merge(
            indexed_table,
            table([(lookup_rows[0].key, -1), ("other", -1)], KEYED_TABLE.schema),
        )
    )

    configure({"spark.sql.adaptive.enabled": "false"})
    result_df = store.read(
        indexed_table, among=table([*lookup_rows, ("absent", 0)], KEYED_TABLE.schema)
    )
    assert_rows_equal(result_df, [(lookup_rows[0].key, -1), *lookup_rows[1:]])
    leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    assert (
        0
        < sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        < 300_000
    )
    assert store.read(indexed_table, among=df.filter("value < 1000")).count() == 1000
    assert store.read(indexed_table, among=df.filter("value < 5000")).count() == 5000
