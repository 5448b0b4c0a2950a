"""Read and write text files as DataFrames of lines. Splits are read in parallel so large files are not a bottleneck."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oresift.operators.relational import skew_join, top_k
from oresift.runtime import materialize, create_small_df

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def scan_lines(
    spark: SparkSession, path: str, *, first_splits_only: bool = False
) -> DataFrame:
    """Read ``file_name`` and ``line_text``, with ``split_start`` and ``tick`` as sort keys within each file.

    ``tick`` is a monotonically increasing ID and is only comparable within a single scan.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )
    if first_splits_only:
        lines = lines.filter(F.col("split_start") == 0)
    return lines.withColumn("tick", F.monotonically_increasing_id())


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` (first line) of each ``file_name`` and assign a ``file_no`` in file name order."""
    first_splits_df = scan_lines(spark, path, first_splits_only=True)
    headers_df = top_k(first_splits_df, ["file_name"], ["tick"], 1).select(
        "file_name", F.col("line_text").alias("header")
    )
    sorted_df = headers_df.coalesce(1).sortWithinPartitions("file_name")
    return materialize(
        sorted_df.withColumn("file_no", F.monotonically_increasing_id()), "headers"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into ``file_name``, 1-based ``line_no`` and ``line_text`` columns.

    ``tick`` is consecutive within a split, so line numbers are derived from the row counts of the preceding splits.
    """
    lines = materialize(scan_lines(spark, path), "lines")
    split_keys = ["file_name", "split_start"]
    preceding_count = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split_start")
    ) - F.col("n")
    offsets_df = (
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("n"), F.min("tick").alias("first_tick"))
        .select(*split_keys, (preceding_count + 1 - F.col("first_tick")).alias("shift"))
    )
    line_no = (F.col("tick") + F.col("shift")).alias("line_no")
    return lines.join(offsets_df, split_keys).select("file_name", line_no, "line_text")


def assign_global_row_numbers(
    lines: DataFrame, header_lines: int, shared_lines: int = 0
) -> DataFrame:
    """Drop each file's header and assign the remaining lines a global ``row_no`` in file name order.

    The first ``shared_lines`` lines of a file reuse the last row numbers of the previous file. Only one count per
    file is collected, which takes less driver memory than the file listing.
    """
    body_df = lines.filter(F.col("line_no") > header_lines)
    line_counts = sorted(body_df.groupBy("file_name").count().collect())
    offsets = itertools.accumulate(
        (count - shared_lines for _, count in line_counts), initial=-header_lines
    )
    file_offsets = [(name, offset) for (name, _), offset in zip(line_counts, offsets)]
    joined_df = skew_join(
        body_df,
        create_small_df(
            lines.sparkSession, file_offsets, "file_name string, shift bigint"
        ),
        "file_name",
    )
    return joined_df.withColumn("row_no", F.col("line_no") + F.col("shift")).drop(
        "shift"
    )


def write_lines(
    df: DataFrame, path: str, header: str, sort_cols: Sequence[str] = ()
) -> None:
    """Write ``line_text`` verbatim to a new directory, starting each part file with ``header``.

    With ``sort_cols``, the output is globally sorted when the files are read in name order. A null placeholder row,
    which sorts first, ensures the header is written even if the input is empty.
    """
    placeholder_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.lit(None).cast("string").alias("line_text")
    )
    lines = placeholder_df.unionByName(
        df.select(*sort_cols, "line_text"), allowMissingColumns=True
    )
    if sort_cols:
        lines = lines.orderBy(*sort_cols)
    is_first_in_partition = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    lines.select(
        F.concat_ws("\n", F.when(is_first_in_partition, header), "line_text")
    ).write.text(path)
