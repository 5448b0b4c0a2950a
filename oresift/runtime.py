"""Scratch storage, fault-tolerant lineage truncation, and cluster parallelism helpers.

Intermediate results are written as Parquet under the shared directory set by ``spark.checkpoint.dir``. Unlike
a cache, a materialized table survives executor loss and gives the optimizer accurate size statistics, so it is
only broadcast when it is actually small.
"""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oresift.sources.filesystem import TemporaryFolder

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CONCURRENT_STEPS = 3

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(_CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    return f"file://{tempfile.gettempdir()}"


@functools.lru_cache(maxsize=16)
def _application_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    return TemporaryFolder(spark, root)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is deleted when the application or enclosing scope ends."""
    folder = _scoped_folder.get() or _application_folder(spark, _shared_root(spark))
    return f"{folder.path}/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary directory on shared storage for the caller to discard before the application ends."""
    return TemporaryFolder(spark, _shared_root(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written in this context on exit. Write or collect results before exiting."""
    folder = scratch_folder(spark)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make the session delete shuffle files when each query ends, without waiting for GC."""
    previous = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if previous != "true":
            spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Set the checkpoint directory if it is unset, so iterative MLlib algorithms can truncate their lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            _application_folder(spark, _shared_root(spark)).path
        )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and return a DataFrame that reads them back."""
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating lineage and avoiding recomputation."""
    return write_table(rows, scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics computed in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(
        rows, label, n=F.count(F.lit(1))
    )
    return materialized_df, metrics["n"]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow so that reading it does not need a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so their Spark jobs can use idle cores, and return the results in order."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that is compute-heavy for its size and must not be coalesced."""
    return max(task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
