"""A directory of versioned Parquet tables with atomic multi-table commits.

A commit writes new Parquet folders and then publishes a small versioned manifest that lists the folders of
every table. Nothing is overwritten or deleted, so a failed write leaves the previous version readable,
and earlier versions stay available. Concurrent writers are not supported.
"""

from __future__ import annotations

import functools
import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oresift.functions.numbers import hash_bucket
from oresift.operators.relational import skew_join, top_k, union_all
from oresift.runtime import run_concurrently
from oresift.sources import filesystem

# A table is a base layer plus delta layers. At _MAX_LAYERS, the next merge compacts the newest layers, back to the
# oldest layer whose subsequent deltas total at least _MAX_DELTA_FRACTION of its size.
_MAX_LAYERS = 8
_MAX_DELTA_FRACTION = 0.25

# Indexed tables are sorted by hash bucket so that Parquet statistics can skip the pages of other buckets. Pruning
# costs an extra job, so it is not used for small tables, nor when the keys span too many buckets to list in a filter.
_BUCKET_COLUMN = "_bucket"
_N_BUCKETS = 2**16
_MAX_BUCKETS_TO_READ = 2**10
_MIN_INDEXED_BYTES = 8 << 20


@dataclass(frozen=True)
class Table:
    """A stored table's name and schema. If ``key`` is set, merges upsert on that key.

    A row with a null in the ``removed_if_null`` column is a tombstone, which deletes the matching row instead.
    Lookups on the ``indexed_by`` column can avoid a full table scan.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    indexed_by: str | None = None
    removed_if_null: str | None = None

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the table schema."""
        return df.select(
            *(
                F.col(field.name).cast(field.dataType)
                for field in StructType.fromDDL(self.schema)
            )
        )

    def present(self, df: DataFrame) -> DataFrame:
        """Filter out tombstone rows."""
        return (
            df.filter(F.col(self.removed_if_null).isNotNull())
            if self.removed_if_null
            else df
        )


@dataclass(frozen=True)
class Merge:
    """Append or upsert rows without rewriting the table. For a keyed table, the rows must have unique keys."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Replace:
    """Replace the entire contents of a table with the given rows."""

    table: Table
    rows: DataFrame


Change = Merge | Replace


class Store:
    """A snapshot of the tables under ``path`` at ``version``, which defaults to the latest.

    ``notes`` holds small JSON metadata values, such as settings and progress, that are committed with the tables.
    """

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.version = self._newest_version() if version is None else version
        self.notes: dict[str, Any] = {}
        self._folders: dict[str, list[str]] = {}
        if self.version:
            manifest = json.loads(
                filesystem.read_text(spark, self._manifest_path(self.version))
            )
            self.notes = manifest["notes"]
            self._folders = manifest["tables"]

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this version."""
        return table.name in self._folders

    def read(self, table: Table, among: DataFrame | None = None) -> DataFrame:
        """Read the table at this version, or return an empty DataFrame if it was never written.

        If ``among`` is given, return only the rows that match it on the table's ``indexed_by`` column.
        """
        return self._layered(table, [], among)

    def read_with_novelty(self, table: Table, since: int) -> DataFrame:
        """Read an existing keyed table, adding an ``is_new`` flag for keys that were absent in version ``since``.

        The two versions share most of their folders, so each folder is read and shuffled once for both.
        """
        current = self._folders[table.name]
        previous = Store(self.spark, self.path, since)._folders.get(table.name, [])

        def get_layer_index(folder: str, folders: list[str]) -> Column:
            return F.lit(folders.index(folder) if folder in folders else None).cast(
                "int"
            )

        df = union_all(
            self._scan(table, folder).withColumns(
                {
                    "_now": get_layer_index(folder, current),
                    "_then": get_layer_index(folder, previous),
                }
            )
            for folder in dict.fromkeys(current + previous)
        )
        columns = StructType.fromDDL(table.schema).names
        is_present = (
            F.isnotnull(table.removed_if_null) if table.removed_if_null else F.lit(True)
        )
        # Keys are unique within a folder, so partial aggregation before the shuffle would not help.
        latest = df.repartition(*table.key).groupBy(*table.key)
        latest = latest.agg(
            *(
                F.max_by(name, "_now").alias(name)
                for name in columns
                if name not in table.key
            ),
            F.max_by(is_present, "_now").alias("_is_present"),
            F.coalesce(~F.max_by(is_present, "_then"), F.lit(True)).alias("is_new"),
        )
        return latest.filter("_is_present").select(*columns, "is_new")

    def preview(self, merge: Merge, among: DataFrame | None = None) -> DataFrame:
        """Return what :meth:`read` would return after the merge, without committing it."""
        return self._layered(merge.table, [merge.table.conform(merge.rows)], among)

    def commit(self, *changes: Change, **notes: Any) -> None:
        """Write the changes (at most one per table) and atomically publish them with ``notes`` as the next version."""
        updated_folders = run_concurrently(
            self.spark, *(functools.partial(self._write, change) for change in changes)
        )
        folders = self._folders | {
            change.table.name: names for change, names in zip(changes, updated_folders)
        }
        notes = self.notes | notes
        manifest = json.dumps({"tables": folders, "notes": notes}, indent=1)
        filesystem.write_text_atomic(
            self.spark, self._manifest_path(self.version + 1), manifest
        )
        self.version, self.notes, self._folders = self.version + 1, notes, folders

    def _layered(
        self, table: Table, pending_layers: list[DataFrame], among: DataFrame | None
    ) -> DataFrame:
        folders, buckets_to_read = self._folders.get(table.name, []), None
        if among is not None and sum(map(self._size, folders)) >= _MIN_INDEXED_BYTES:
            buckets = (
                among.select(_bucket(table))
                .distinct()
                .limit(_MAX_BUCKETS_TO_READ + 1)
                .collect()
            )
            buckets_to_read = (
                [bucket for (bucket,) in buckets]
                if len(buckets) <= _MAX_BUCKETS_TO_READ
                else None
            )
        stored_layers = [
            self._scan(table, folder, buckets_to_read) for folder in folders
        ]
        empty_base = (
            [] if folders else [self.spark.read.schema(table.schema).parquet().limit(0)]
        )
        df = table.present(
            _merge_layers([*empty_base, *stored_layers, *pending_layers], table.key)
        )
        if among is None:
            return df
        return skew_join(
            df, among.select(table.indexed_by).distinct(), table.indexed_by, "left_semi"
        )

    def _write(self, change: Change) -> list[str]:
        """Write one change and return the table's updated folder list."""
        table = change.table
        df = table.conform(change.rows)
        retained_folders = (
            self._folders.get(table.name, []) if isinstance(change, Merge) else []
        )
        is_delta = 0 < len(retained_folders) < _MAX_LAYERS
        if len(retained_folders) >= _MAX_LAYERS:
            df, retained_folders = self._fold(table, retained_folders, df)
        if not retained_folders:
            df = table.present(df)
        if table.indexed_by:
            df = df.withColumn(_BUCKET_COLUMN, _bucket(table))
            df = (
                df if is_delta else df.repartitionByRange(_BUCKET_COLUMN)
            ).sortWithinPartitions(_BUCKET_COLUMN)
        folder = f"{table.name}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self.path}/{folder}")
        return [*retained_folders, folder]

    def _fold(
        self, table: Table, folders: list[str], df: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Merge the new rows with the layers due for compaction. Return the result and the retained folders."""
        sizes = [self._size(folder) for folder in folders]
        compaction_candidates = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= _MAX_DELTA_FRACTION * size
        )
        n_retained = next(compaction_candidates, len(folders) - 1)
        return (
            _merge_layers(
                [*(self._scan(table, name) for name in folders[n_retained:]), df],
                table.key,
            ),
            folders[:n_retained],
        )

    def _size(self, folder: str) -> int:
        return filesystem.size_in_bytes(self.spark, f"{self.path}/{folder}")

    def _scan(
        self, table: Table, folder: str, buckets: list[int] | None = None
    ) -> DataFrame:
        """Read a folder, optionally pruned to ``buckets``. Folders that predate the index are read in full."""
        if buckets is None:
            return self.spark.read.schema(table.schema).parquet(f"{self.path}/{folder}")
        df = self.spark.read.schema(f"{table.schema}, {_BUCKET_COLUMN} int").parquet(
            f"{self.path}/{folder}"
        )
        return df.filter(
            f"{_BUCKET_COLUMN} IS NULL OR {_build_bucket_filter(sorted(buckets))}"
        ).drop(_BUCKET_COLUMN)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _newest_version(self) -> int:
        name = filesystem.last_file_name(self.spark, f"{self.path}/versions/*.json")
        return int(name.removesuffix(".json")) if name else 0


def _bucket(table: Table) -> Column:
    return hash_bucket(_N_BUCKETS, table.indexed_by).cast("int")


def _build_bucket_filter(buckets: list[int]) -> str:
    """Build a balanced OR predicate. With an IN list, Parquet would only skip pages outside its min/max range."""
    if len(buckets) < 2:
        return f"{_BUCKET_COLUMN} = {buckets[0]}" if buckets else "false"
    return f"({_build_bucket_filter(buckets[: len(buckets) // 2])} OR {_build_bucket_filter(buckets[len(buckets) // 2 :])})"


def _merge_layers(layers: list[DataFrame], key: tuple[str, ...]) -> DataFrame:
    """Merge layers, keeping the latest row for each key. The base layer is not shuffled when the deltas are small."""
    base_df, *deltas = layers
    if not key or not deltas:
        return union_all(layers)
    delta_df = union_all(
        df.withColumn("_layer", F.lit(layer_index))
        for layer_index, df in enumerate(deltas)
    )
    latest_df = (
        top_k(delta_df, key, [F.desc("_layer")], 1) if len(deltas) > 1 else delta_df
    )
    unchanged_df = skew_join(
        base_df, delta_df.select(*key), key, "left_anti", null_safe=True
    )
    return unchanged_df.unionByName(latest_df.select(*base_df.columns))
