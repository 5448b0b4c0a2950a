"""The two-pass SON algorithm (Savasere, Omiecinski and Navathe, 1995).

A globally frequent itemset is frequent in at least one chunk, at a threshold scaled to the chunk size. The first
pass mines each chunk independently, and the second counts the resulting candidates across all chunks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.operators.mining.index import (
    SEGMENT_COLUMNS,
    BasketIndex,
    MiningLimits,
    Vocabulary,
    bitmaps_by_chunk,
    with_segment,
)
from oresift.operators.mining.support import MinSupport
from oresift.operators.relational import skew_join
from oresift.runtime import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)


class ChunkOverflowError(Exception):
    """Raised when a chunk has more locally frequent itemsets than its budget allows."""


def verified_candidates(
    index: BasketIndex, max_size: float = math.inf, budget: float = math.inf
) -> DataFrame:
    """Return every locally frequent itemset with its exact support and ``n_found``, the number of chunks that found it.

    An itemset found in every chunk already has its exact support, so the second pass recounts only the others.
    """
    needs_recount = F.col("n_found") < F.col("n_chunks")
    candidates, metrics = materialize_with_metrics(
        index.mine_chunks(max_size, budget)
        .groupBy(*SEGMENT_COLUMNS, "items")
        .agg(
            F.count("*").cast("int").alias("n_found"), F.sum("support").alias("support")
        ),
        "candidates",
        n_open=F.count_if(needs_recount),
        n_overflows=F.count_if(F.col("items").isNull()),
    )
    if metrics["n_overflows"]:
        raise ChunkOverflowError
    if not metrics["n_open"]:
        return candidates
    unverified = candidates.filter(needs_recount).drop("support")
    recounted = index.count(unverified, metrics["n_open"]).select(
        "segment", "items", "support"
    )
    return candidates.filter(~needs_recount).unionByName(
        skew_join(recounted, unverified, ["segment", "items"], null_safe=True)
    )


def _checksum_chunk(n_chunks: int) -> Column:
    return (
        (F.crc32(F.col("basket_id").cast("string").cast("binary")) % n_chunks)
        .cast("int")
        .alias("chunk")
    )


@dataclass(frozen=True)
class ChecksumChunks:
    """A partitioning of unsegmented baskets that other tools can reproduce: CRC-32 of the id modulo the chunk count.

    ``sizes`` has one row per non-empty ``chunk``, with its basket count (``chunk_baskets``), the threshold scaled to
    its share of all baskets (``local_threshold``), and the minimum support count that meets it (``chunk_min``).
    """

    pairs: DataFrame
    min_support: MinSupport
    n_baskets: int
    n_chunks: int
    sizes: DataFrame

    @classmethod
    def of_pairs(
        cls,
        basket_items: DataFrame,
        min_support: MinSupport,
        baskets_per_chunk: int = 20_000,
    ) -> ChecksumChunks:
        """Partition the baskets into two chunks, plus one for every ``baskets_per_chunk`` baskets."""
        basket_ids, n_baskets = materialize_with_count(
            basket_items.select("basket_id").distinct(), "basket-ids"
        )
        n_chunks = 2 + n_baskets // baskets_per_chunk
        total_baskets = F.lit(n_baskets).cast("bigint")
        chunk_size = F.col("chunk_baskets")
        sizes = (
            basket_ids.groupBy(_checksum_chunk(n_chunks))
            .agg(F.count("*").alias("chunk_baskets"))
            .withColumn(
                "local_threshold",
                min_support.threshold(total_baskets) * chunk_size / total_baskets,
            )
            .withColumn("chunk_min", min_support.least_count(total_baskets, chunk_size))
        )
        return cls(
            with_segment(basket_items),
            min_support,
            n_baskets,
            n_chunks,
            materialize(sizes, "chunk-sizes"),
        )

    def index(self, limits: MiningLimits = MiningLimits()) -> BasketIndex:
        """Index the items that may be frequent in at least one chunk, even if they are globally infrequent."""
        chunk = _checksum_chunk(self.n_chunks)
        total_baskets = F.lit(self.n_baskets).cast("bigint")
        item_counts = self.pairs.groupBy("segment", chunk, "item").agg(
            F.count("*").alias("n_rows")
        )
        items = (
            item_counts.join(self.sizes, "chunk")
            .filter("n_rows >= chunk_min")
            .select("segment", "item")
            .distinct()
        )
        stats = {
            "n_baskets": total_baskets,
            "min_count": self.min_support.least_count(total_baskets),
            "n_chunks": F.lit(self.n_chunks),
        }
        vocabulary = Vocabulary(
            *materialize_with_count(items.withColumns(stats), "vocabulary"),
            self.n_chunks,
        )
        bitmaps = bitmaps_by_chunk(self.pairs, vocabulary, chunk).join(
            self.sizes.select("chunk", "chunk_min"), "chunk"
        )
        return BasketIndex(materialize(bitmaps, "bitmaps"), vocabulary, limits)
