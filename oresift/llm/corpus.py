"""Corpus table schemas, the document key, and helpers for materializing intermediate results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.runtime import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
    task_slots,
    write_table,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Composite key that identifies documents even with duplicate or null ids. Rows with the same key are treated alike.
DOCUMENT_KEY = ["doc_id", "text_hash"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` (null becomes an empty string), ``text_hash`` and any extra columns."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    return documents.select(
        doc_id.alias("doc_id"),
        text.alias("text"),
        F.xxhash64(text).alias("text_hash"),
        *extra_cols,
    )


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct so their names cannot collide with an operator's own columns."""
    return F.struct("*").alias("row")


def carried(columns: Sequence[str]) -> Column:
    """Pack pass-through columns into a ``carried`` struct, or return a placeholder if there are none."""
    return (F.struct(*columns) if columns else F.lit(False)).alias("carried")


def column_ddl(rows: DataFrame, name: str) -> str:
    """Return a column's name and type as a DDL string."""
    return rows.select(name).schema.toNullable().toDDL()


def estimate_num_partitions(
    spark: SparkSession, total_size: int | None, partition_size: int
) -> int:
    """Return the partition count that keeps partitions within ``partition_size``, with at least one per task slot."""
    return max(task_slots(spark), math.ceil((total_size or 0) / partition_size))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Shuffle files are not needed once a table is written, but would otherwise remain until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def save(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result to shared scratch storage and clean up its shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, label)


def save_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`save`, but also return aggregate metrics computed in the same pass."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_with_metrics(rows, label, **metrics)


def save_final_result(
    spark: SparkSession, label: str, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``build_result``, save the DataFrame it returns, and delete its intermediate tables."""
    path = scratch_path(spark, label)
    with scratch_scope(spark), _shuffle_cleanup_enabled(spark):
        return write_table(build_result(), path)
