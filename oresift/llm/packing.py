"""Pack document pieces into a small number of training sequences, without splitting any piece that fits.

Pieces are hash-partitioned into shards of bounded size, so each shard is a representative sample of the lengths,
regardless of skew. Each shard is packed independently by :mod:`oresift.llm.linear_grouping`, at the cost of about one
partially filled sequence per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.llm.batches import (
    Batches,
    Columns,
    map_batches,
    sizes_to_offsets,
    iter_sorted_groups,
)
from oresift.llm.corpus import column_ddl, save_with_metrics, row_struct
from oresift.llm.linear_grouping import assign_bins


def pack_pieces(
    pieces: DataFrame,
    *,
    capacity: int = 2048,
    n_groups: int = 48,
    small_share: float = 1 / 4,
    shard_pieces: int = 16_384,
) -> DataFrame:
    """Pack rows by ``length`` and add ``sequence_id`` and ``offset``, replacing any columns with those names.

    Each sequence has a total length of at most ``capacity`` and is filled contiguously from offset 0. Lengths above
    ``small_share * capacity`` are rounded up within ``n_groups`` groups. Duplicate rows are packed separately, and
    ties between rows of equal length are broken arbitrarily. A null length counts as 0, and a length outside 0 to
    ``capacity`` raises ValueError. Empty input yields an empty result.
    """
    length = F.coalesce(F.col("length").cast("long"), F.lit(0))
    df = pieces.drop("sequence_id", "offset").select(
        length.alias("length"), row_struct()
    )
    # Materialize the generated IDs so that a retried task partitions and packs exactly as the original attempt did.
    df, metrics = save_with_metrics(
        df.withColumn("number", F.monotonically_increasing_id()),
        "pieces",
        partial=F.count_if(F.col("length") < capacity),
        unfit=F.count_if(~F.col("length").between(0, capacity)),
    )
    if metrics["unfit"]:
        raise ValueError(f"{metrics['unfit']} lengths are not within 0 to {capacity}.")

    def pack_shards(batches: Batches) -> Iterator[Columns]:
        for group in iter_sorted_groups(batches, "shard"):
            shard = pa.Table.from_batches(group)
            lengths = shard["length"].to_numpy()
            bin_ids = assign_bins(lengths, capacity, n_groups, small_share)
            order = np.argsort(bin_ids, kind="stable")
            bin_starts = np.searchsorted(bin_ids[order], bin_ids)
            offsets = sizes_to_offsets(lengths[order])
            sequence_ids = shard["number"].to_numpy()[order[bin_starts]]
            yield shard["row"].combine_chunks(), sequence_ids, offsets[
                np.argsort(order)
            ] - offsets[bin_starts]

    n_shards = max(1, math.ceil(metrics["partial"] / shard_pieces))
    partial_df = df.filter(F.col("length") < capacity).withColumn(
        "shard", F.pmod(F.xxhash64("number"), F.lit(n_shards))
    )
    partial_df = partial_df.repartition(n_shards, "shard").sortWithinPartitions(
        "shard", "number"
    )
    packed_df = map_batches(
        partial_df,
        pack_shards,
        f"{column_ddl(df, 'row')}, sequence_id long, offset long",
    )
    full_df = df.filter(F.col("length") == capacity).select("row", "number", F.lit(0))
    return packed_df.union(full_df).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed token pieces into one row per ``sequence_id``, with its ``ids``, ``doc_ids`` and ``lengths``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )
