"""A chunked bitmap index of baskets, used by every SON pass and every Apriori level.

Items that cannot be frequent are dropped and the rest are aggregated into bitmasks before the shuffle. A basket
therefore stays small regardless of its row count, and an item costs one bit per basket regardless of its frequency.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oresift.functions.numbers import ceil_div, hash_bucket
from oresift.operators.mining import kernel
from oresift.operators.mining.support import MinSupport
from oresift.operators.partitioning import (
    distribute_to_tasks,
    repartition_for_expansion,
)
from oresift.operators.relational import running_total, skew_join
from oresift.runtime import (
    materialize,
    materialize_with_metrics,
    shuffle_partition_count,
    task_slots,
)

# Serialize the kernel with the tasks, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(kernel)

# The segment key and its metadata, denormalized onto each row to avoid a join in every pass.
SEGMENT_COLUMNS = ["segment", "n_baskets", "min_count", "n_chunks"]

_WORDS_PER_STRIPE = 12
_ITEMS_PER_SORT = 1_000_000
# Target size of a candidate batch (bundle): its candidates times the number of chunks it is replicated to.
_COPIES_PER_BUNDLE = 20_000_000
_CANDIDATE_BATCH_SCHEMA = "names array<string>, codes binary, sizes binary"
_SUPPORT_SCHEMA = "items array<string>, support bigint"

_GroupFunc = Callable[[pa.Table], Iterator[pa.Table]]


@dataclass(frozen=True)
class MiningLimits:
    """Tuning parameters that control algorithm selection and task size. They never affect results.

    A chunk holds at most about ``largest_chunk`` baskets. Smaller chunks are created to use idle cores, provided
    each keeps ``smallest_chunk`` baskets and a scaled threshold of ``least_chunk_support``, below which too many
    itemsets are locally frequent by chance. A task handles up to ``itemsets_per_task`` itemsets. With more than
    ``dense_items`` candidate items, pairs are found from co-occurrences rather than by exhaustive enumeration.
    """

    largest_chunk: int = 250_000
    smallest_chunk: int = 2_000
    least_chunk_support: int = 20
    itemsets_per_task: int = 1_000_000
    dense_items: int = 3_000


@dataclass(frozen=True)
class Vocabulary:
    """The candidate ``items`` that may be frequent, each with its :data:`SEGMENT_COLUMNS`.

    ``chunks_can_be_mined`` is true if every segment's threshold is high enough to split across its chunks.
    ``n_segments`` is approximate.
    """

    items: DataFrame
    size: int
    most_chunks: int
    chunks_can_be_mined: bool = True
    n_segments: int = 1


def with_segment(pairs: DataFrame) -> DataFrame:
    """Select ``segment``, ``basket_id`` and ``item``, defaulting to a single segment if the column is missing."""
    segment = F.col("segment") if "segment" in pairs.columns else F.lit("")
    return pairs.select(segment.alias("segment"), "basket_id", "item")


def count_items_and_baskets(pairs: DataFrame) -> DataFrame:
    """Count rows per segment and item as ``n``, in one scan. A null item holds the segment's basket count."""
    grouping_sets = [["segment", "item"], ["segment", "basket_id"]]
    counts = (
        with_segment(pairs)
        .groupingSets(grouping_sets, "segment", "item", "basket_id")
        .agg(F.count("*").alias("n"))
    )
    n = F.sum(F.when(F.col("item").isNull(), 1).otherwise(F.col("n")))
    return materialize(counts.groupBy("segment", "item").agg(n.alias("n")), "census")


def build_vocabulary(
    counts: DataFrame, min_support: MinSupport, limits: MiningLimits
) -> Vocabulary:
    """Select the items with enough rows to be frequent, and choose the number of chunks per segment."""
    is_basket_count = F.col("item").isNull()
    n_baskets = F.col("n_baskets")
    min_count = F.col("min_count")
    max_minable_chunks = F.floor(min_count / limits.least_chunk_support)
    parallelism = F.least(
        F.lit(task_slots(counts.sparkSession)),
        F.floor(n_baskets / limits.smallest_chunk),
        max_minable_chunks,
    )
    segments = (
        counts.filter(is_basket_count)
        .select("segment", F.col("n").alias("n_baskets"))
        .withColumn("min_count", min_support.least_count(n_baskets))
        .withColumn(
            "n_chunks",
            F.greatest(ceil_div(n_baskets, limits.largest_chunk), parallelism).cast(
                "int"
            ),
        )
    )
    items = skew_join(
        counts.filter(~is_basket_count), segments, "segment", null_safe=True
    ).filter(F.col("n") >= min_count)
    items, metrics = materialize_with_metrics(
        items.select(*SEGMENT_COLUMNS, "item"),
        "vocabulary",
        size=F.count("item"),
        most_chunks=F.max("n_chunks"),
        n_too_thin=F.count_if(
            F.col("n_chunks") > F.greatest(max_minable_chunks, F.lit(1))
        ),
        n_segments=F.approx_count_distinct("segment"),
    )
    max_chunks = metrics["most_chunks"] or 0
    return Vocabulary(
        items,
        metrics["size"],
        max_chunks,
        not metrics["n_too_thin"],
        metrics["n_segments"],
    )


def _apply_per_group(
    df: DataFrame, keys: Sequence[str], func: _GroupFunc, schema: str
) -> DataFrame:
    """Apply ``func`` to each group and prepend the grouping keys to its output."""

    def run_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = pa.Table.from_batches(batches)
        for result in func(group):
            key_columns = [pa.repeat(group[key][0], len(result)) for key in keys]
            yield from pa.table(
                [*key_columns, *result.columns], names=[*keys, *result.column_names]
            ).to_batches()

    result_schema = StructType(
        [*df.select(*keys).schema.toNullable(), *StructType.fromDDL(schema)]
    )
    return df.groupBy(*keys).applyInArrow(run_group, result_schema)


def _apply_per_chunk(
    df: DataFrame, keys: Sequence[str], func: _GroupFunc, schema: str
) -> DataFrame:
    """Run :func:`_apply_per_group` with the chunks assigned to tasks round-robin."""
    n_partitions = shuffle_partition_count(df.sparkSession)
    first_task = hash_bucket(
        n_partitions, *(key for key in ("segment", "page") if key in keys)
    )
    offset = (
        F.col("chunk") + F.col("part") * F.col("n_chunks")
        if "part" in keys
        else F.col("chunk")
    )
    return _apply_per_group(
        distribute_to_tasks(df, first_task + offset, n_partitions),
        ["task", *keys],
        func,
        schema,
    ).drop("task")


def _with_codes(vocabulary: Vocabulary) -> DataFrame:
    """Assign each item a zero-based ``code`` within its segment, ordered by name.

    A vocabulary too large to sort in one task is numbered across range partitions.
    """
    if vocabulary.size <= _ITEMS_PER_SORT:
        window = Window.partitionBy("segment").orderBy("item")
        numbered = vocabulary.items.withColumn("code", F.row_number().over(window))
    else:
        numbered = running_total(
            vocabulary.items, ["segment"], ["item"], F.lit(1), "code"
        )
    return numbered.withColumn("code", F.col("code").cast("bigint") - 1)


def bitmaps_by_chunk(
    pairs: DataFrame, vocabulary: Vocabulary, chunk: Column
) -> DataFrame:
    """Build a bitmap (``bits``) per vocabulary ``item`` and ``chunk`` that contains it, with the segment columns.

    ``chunk`` is an expression over ``basket_id`` and ``n_chunks``.
    """
    item_codes = _with_codes(vocabulary)
    n_words = min(vocabulary.size // kernel.WORD_BITS + 1, _WORDS_PER_STRIPE)
    word = F.expr(f"code div {kernel.WORD_BITS}")
    bit = F.expr(f"shiftleft(1L, int(code % {kernel.WORD_BITS}))")
    mask = F.array(
        *(
            F.bit_or(F.when(word % n_words == i, bit).otherwise(0))
            for i in range(n_words)
        )
    )
    baskets = (
        skew_join(with_segment(pairs), item_codes, ["segment", "item"], null_safe=True)
        .groupBy(
            "basket_id", "segment", "n_chunks", F.floor(word / n_words).alias("stripe")
        )
        .agg(mask.alias("mask"))
        .withColumn("chunk", chunk.cast("int"))
    )
    bitmaps = _apply_per_chunk(
        baskets, ["segment", "chunk"], kernel.pack, "code bigint, bits binary"
    )
    return skew_join(bitmaps, item_codes, ["segment", "code"], null_safe=True).drop(
        "code"
    )


@dataclass(frozen=True)
class BasketIndex:
    """The output of :func:`bitmaps_by_chunk` plus ``chunk_min``, the local minimum support of each chunk."""

    bitmaps: DataFrame
    vocabulary: Vocabulary
    limits: MiningLimits

    @classmethod
    def of_pairs(
        cls, pairs: DataFrame, vocabulary: Vocabulary, limits: MiningLimits
    ) -> BasketIndex:
        """Hash-partition the baskets into chunks and index them.

        The threshold is split evenly, so every frequent itemset is locally frequent in at least one chunk.
        """
        bitmaps = bitmaps_by_chunk(
            pairs, vocabulary, hash_bucket(F.col("n_chunks"), "basket_id")
        )
        bitmaps = bitmaps.withColumn(
            "chunk_min", ceil_div(F.col("min_count"), F.col("n_chunks"))
        )
        return cls(materialize(bitmaps, "bitmaps"), vocabulary, limits)

    def mine_chunks(
        self, max_size: float = math.inf, budget: float = math.inf
    ) -> DataFrame:
        """Return each chunk's frequent itemsets and local support. Null ``items`` means ``budget`` was exceeded.

        A low threshold allows only a few chunks. Each chunk's search is then split into parts by rarest item.
        """
        n_chunks = max(1, self.vocabulary.most_chunks, self.vocabulary.n_segments)
        n_parts = math.ceil(task_slots(self.bitmaps.sparkSession) / n_chunks)
        parts = self.bitmaps.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))
        )
        mine_chunk = functools.partial(kernel.mine, max_size=max_size, budget=budget)
        keys = [*SEGMENT_COLUMNS, "chunk", "chunk_min", "part"]
        return _apply_per_chunk(
            parts.withColumn("n_parts", F.lit(n_parts)),
            keys,
            mine_chunk,
            _SUPPORT_SCHEMA,
        ).drop("part")

    def count(self, candidates: DataFrame, n_candidates: int) -> DataFrame:
        """Count the ``support``, possibly 0, of distinct candidates given as ``items`` and the segment columns.

        Candidates are shuffled to their segment's chunks rather than broadcast, so their number is unbounded.
        If there are too many for one task, they are hash-partitioned into pages, each with a copy of the bitmaps.
        They are shuffled as dictionary-encoded batches, at 1-2 bytes per item, instead of a row per itemset and chunk.
        """
        n_pages = max(1, math.ceil(n_candidates / self.limits.itemsets_per_task))
        n_copies = n_candidates * self.vocabulary.most_chunks
        n_batches = n_pages * (n_copies // (n_pages * _COPIES_PER_BUNDLE) + 1)
        bucketed = candidates.select(
            *SEGMENT_COLUMNS,
            "items",
            hash_bucket(n_batches, "items").cast("int").alias("bundle"),
        )
        bucketed = repartition_for_expansion(bucketed, n_copies, "segment", "bundle")
        candidate_batches = (
            _apply_per_group(
                bucketed,
                [*SEGMENT_COLUMNS, "bundle"],
                kernel.bundle,
                _CANDIDATE_BATCH_SCHEMA,
            )
            .withColumn("page", F.col("bundle") % n_pages)
            .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
            .drop("bundle")
        )
        bitmaps = self.bitmaps.withColumn(
            "page", F.explode(F.sequence(F.lit(0), F.lit(n_pages - 1)))
        )
        combined = bitmaps.drop("chunk_min").unionByName(
            candidate_batches, allowMissingColumns=True
        )
        partial_counts = _apply_per_chunk(
            combined, [*SEGMENT_COLUMNS, "chunk", "page"], kernel.count, _SUPPORT_SCHEMA
        )
        return partial_counts.groupBy(*SEGMENT_COLUMNS, "items").agg(
            F.sum("support").alias("support")
        )
