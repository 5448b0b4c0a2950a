"""Splittable reader for CSV files with multiline quoted fields.

Spark reads a multiline CSV file in a single task because a split cannot tell whether it starts inside quotes. This
reader uses two passes. The first tracks the quote state through each split for both possible initial states, and
chaining those results from the start of the file resolves the actual state. The second parses the records contained
in each split without a shuffle. Only records that span splits are shuffled, using fragments saved by the first pass.
Small files skip all of this and are read in a single pass.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from oresift.runtime import materialize, create_small_df
from oresift.sources import csv_kernel as kernel

# Pickle the kernel by value so executors only need NumPy and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(kernel)

# RFC 4180: quotes are escaped by doubling; backslashes and leading or trailing spaces are literal.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

SMALL_FILE_BYTES = 16 << 20


class _SplitLink(NamedTuple):
    """A split's resolved initial quote state and the record IDs of its head and tail fragments, if any.

    A record's ID is the start offset of the split it begins in, plus one unless it is the file's first record.
    """

    file: int
    start: int
    starts_inside: bool
    head_of: int | None
    tail_of: int | None
    is_complete: bool


_LINK_SCHEMA = "file bigint, start bigint, starts_inside boolean, head_of bigint, tail_of bigint, is_complete boolean"


def _with_split_metadata(scan_df: DataFrame) -> DataFrame:
    file_id = F.xxhash64("_metadata.file_path")
    start = F.col("_metadata.file_block_start")
    return scan_df.select(
        file_id.alias("file"),
        start.alias("start"),
        F.col("value").cast("binary").alias("text"),
    )


def _with_fixed_splits(scan_df: DataFrame) -> DataFrame | None:
    """Pin the scan's splits, which would vary with cluster size if replanned. Return None if there are no files."""
    spark = scan_df.sparkSession
    jvm_rdd = scan_df._jdf.rdd()
    if not jvm_rdd.getNumPartitions():
        return None
    return DataFrame(
        spark._jsparkSession.createDataFrame(jvm_rdd, scan_df._jdf.schema()), spark
    )


def _find_edges(
    lines: DataFrame, known: Mapping[kernel.Split, bool], limit: float
) -> DataFrame:
    states_bc = lines.sparkSession.sparkContext.broadcast(known)
    edges_df = lines.mapInArrow(
        lambda batches: kernel.find_edges(batches, states_bc.value, limit),
        kernel.EDGE_SCHEMA,
    )
    return materialize(edges_df, "csv-edges")


def _link_splits(edges_df: DataFrame) -> Iterator[_SplitLink]:
    """Resolve quote states and record IDs by iterating over each file's splits in order.

    Only a few flags per split are collected, which takes less driver memory than Spark's own list of splits.
    """
    is_complete = (F.isnotnull("head") & F.isnotnull("tail")).alias("is_complete")
    candidates = sorted(
        edges_df.select("*", is_complete).drop("head", "tail").collect()
    )
    for file_id, file_candidates in itertools.groupby(candidates, lambda row: row.file):
        open_record_id = None
        for start, split_candidates in itertools.groupby(
            file_candidates, lambda row: row.start
        ):
            [resolved] = (
                row
                for row in split_candidates
                if row.starts_inside == (open_record_id is not None)
            )
            head_record_id = open_record_id if resolved.ends_a_record else None
            if resolved.ends_a_record or open_record_id is None:
                open_record_id = (
                    start + (start > 0 or resolved.ends_a_record)
                    if resolved.ends_inside
                    else None
                )
            yield _SplitLink(
                file_id,
                start,
                resolved.starts_inside,
                head_record_id,
                open_record_id,
                resolved.is_complete,
            )


def _reassemble_spanning_records(
    edges_df: DataFrame, links: Sequence[_SplitLink]
) -> DataFrame:
    """Rebuild the ``text`` of each record that spans multiple splits from its head and tail fragments."""
    linked_df = edges_df.join(
        create_small_df(edges_df.sparkSession, links, _LINK_SCHEMA),
        ["file", "start", "starts_inside"],
    )
    fragments = (
        F.struct(F.col(f"{edge}_of").alias("record"), F.col(edge).alias("part"))
        for edge in ("head", "tail")
    )
    fragments_df = linked_df.select(
        "file", "start", F.inline(F.array(*fragments))
    ).filter(F.isnotnull("record"))
    sorted_parts = F.sort_array(F.collect_list(F.struct("start", "part")))["part"]
    records_df = fragments_df.groupBy("file", "record").agg(
        F.array_join(sorted_parts.cast("array<string>"), "").alias("text")
    )
    return records_df.select(
        F.col("record").alias("start"), F.col("text").cast("binary")
    )


def read_quoted_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    *,
    small_file_bytes: int = SMALL_FILE_BYTES,
    usual_record_bytes: int = 1 << 18,
) -> DataFrame:
    """Read UTF-8 CSV files with a common header as strings, optionally selecting ``columns`` (case-insensitive).

    Records end at an unquoted LF, CR or CRLF; line breaks inside quotes are preserved. A quote starts a quoted field
    only if it is the field's first character. Blank lines are skipped, empty and missing fields are null, extra
    fields are ignored, and a mismatched header raises an error.

    The size thresholds only affect performance. Files that exceed neither ``small_file_bytes`` nor the session's
    maximum split size are read whole. If a record spanning splits is longer than ``usual_record_bytes``, an extra
    scan fetches its fragments.
    """
    header = (
        spark.read.options(**CSV_DIALECT).csv(path, header=True, multiLine=True).columns
    )
    selected_cols = [
        name
        for name in header
        if columns is None or name.lower() in map(str.lower, columns)
    ]
    parser = kernel.RecordParser(header, selected_cols)
    schema = StructType([StructField(name, StringType()) for name in selected_cols])

    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    is_small = F.col("_metadata.file_size") <= min(small_file_bytes, max_split_bytes)
    small_files_df = _with_split_metadata(
        spark.read.text(path, wholetext=True).filter(is_small)
    ).drop("file")
    lines = _with_fixed_splits(
        _with_split_metadata(spark.read.text(path, lineSep="\n").filter(~is_small))
    )
    if lines is None:
        return small_files_df.mapInArrow(parser.texts, schema)

    edges_df = _find_edges(lines, {}, usual_record_bytes)
    links = list(_link_splits(edges_df))
    starts_inside = {(link.file, link.start): link.starts_inside for link in links}
    if not all(link.is_complete for link in links):
        edges_df = _find_edges(lines, starts_inside, math.inf)
    states_bc = spark.sparkContext.broadcast(starts_inside)
    within_split_df = lines.mapInArrow(
        lambda batches: parser.splits(batches, states_bc.value), schema
    )
    return within_split_df.union(
        small_files_df.union(_reassemble_spanning_records(edges_df, links)).mapInArrow(
            parser.texts, schema
        )
    )
