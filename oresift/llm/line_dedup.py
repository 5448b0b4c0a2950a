"""Line-level deduplication across documents, using a sharded minimal perfect hash index of line counts.

Only 128-bit line hashes are counted, with partial aggregation, so a line present in every document does not become a
hot key. The counts are packed into shards at about 12.5 bytes per line. Documents are not shuffled if the index is
small enough to broadcast, and are shuffled once otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.llm.batches import (
    Batches,
    Columns,
    BroadcastHandle,
    as_bytes,
    map_batches,
    map_slices,
    sizes_to_offsets,
    slice_batches,
    iter_sorted_groups,
)
from oresift.llm.corpus import (
    carried,
    column_ddl,
    estimate_num_partitions,
    save_with_metrics,
    texts,
)
from oresift.llm.perfect_hash import CountShard

_KEY_SCHEMA = "low long, high long"
_EMPTY_LINE_HASH = xxhash.xxh3_128_digest(b"")


def _line_hashes(text: bytes) -> list[bytes]:
    """Hash each normalized line. On bytes, ``strip`` and ``lower`` only affect ASCII whitespace and A-Z."""
    return [xxhash.xxh3_128_digest(line.strip()) for line in text.lower().split(b"\n")]


def _hashes_to_keys(hashes: Iterator[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(hashes), "<u8").reshape(-1, 2)


def _get_batch_keys(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([batch["low"].to_numpy(), batch["high"].to_numpy()]).view(
        np.uint64
    )


def _get_distinct_line_keys(documents: DataFrame) -> DataFrame:
    """Return one row per document and distinct non-empty line key, along with the document's ``block``."""

    def extract_keys(batch: pa.RecordBatch) -> Columns:
        hashes = [
            set(_line_hashes(text)) - {_EMPTY_LINE_HASH}
            for text in as_bytes(batch["text"])
        ]
        blocks = np.repeat(
            batch["block"].to_numpy(), [len(doc_hashes) for doc_hashes in hashes]
        )
        return blocks, *_hashes_to_keys(chain.from_iterable(hashes)).view(np.int64).T

    return map_slices(
        documents.select("block", "text"), extract_keys, f"block long, {_KEY_SCHEMA}"
    )


@dataclass
class LineIndex:
    """Index of the document frequency of each line. ``shards`` has one row of packed arrays per shard.

    Lines found in fewer than ``min_documents`` documents are not stored, and looking them up returns 0.
    """

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_documents: int


def build_line_index(
    documents: DataFrame, *, min_documents: int = 2, shard_keys: int = 1 << 18
) -> LineIndex:
    """Build a document frequency index of the lines in ``text``, with about ``shard_keys`` keys per shard.

    By default, lines found in only one document are not stored. The index can be reused for any threshold of at least
    ``min_documents``.
    """
    line_keys = _get_distinct_line_keys(texts(documents, F.lit(0).alias("block")))
    counts = (
        line_keys.groupBy("low", "high").count().filter(F.col("count") >= min_documents)
    )
    counts, metrics = save_with_metrics(counts, "line-counts", n=F.count("*"))
    n_shards = metrics["n"] // shard_keys + 1

    def build_shards(batches: Batches) -> Iterator[Columns]:
        for group in iter_sorted_groups(batches, "shard"):
            table = pa.Table.from_batches(group)
            shard = CountShard.build(_get_batch_keys(table), table["count"].to_numpy())
            yield [table["shard"][0].as_py()], [shard.to_buffers()]

    by_shard = counts.withColumn("shard", F.pmod("low", F.lit(n_shards))).repartition(
        n_shards, "shard"
    )
    shards = map_batches(
        by_shard.sortWithinPartitions("shard"),
        build_shards,
        "shard long, arrays array<binary>",
    )
    shard_bytes = F.aggregate(
        "arrays", F.lit(0).cast("long"), lambda acc, array: acc + F.length(array)
    )
    shards, metrics = save_with_metrics(
        shards, "line-index", n_bytes=F.sum(shard_bytes)
    )
    return LineIndex(shards, n_shards, metrics["n_bytes"] or 0, min_documents)


def _remove_common_lines(
    batch: pa.RecordBatch, is_common: Callable[[np.ndarray], np.ndarray]
) -> Columns:
    raw_texts = as_bytes(batch["text"])
    hashes = [_line_hashes(text) for text in raw_texts]
    offsets = sizes_to_offsets([len(doc_hashes) for doc_hashes in hashes])
    keep_mask = (~is_common(_hashes_to_keys(chain.from_iterable(hashes)))).tolist()
    doc_masks = [keep_mask[start:end] for start, end in pairwise(offsets)]
    cleaned_texts = [
        b"\n".join(compress(text.split(b"\n"), mask))
        for text, mask in zip(raw_texts, doc_masks)
    ]
    return (
        batch["doc_id"],
        cleaned_texts,
        np.diff(offsets),
        [mask.count(False) for mask in doc_masks],
        batch["carried"],
    )


def _probe_by_broadcast(
    documents: DataFrame, index: LineIndex, min_documents: int, schema: str
) -> DataFrame:
    """Remove common lines by broadcasting the whole index, which avoids shuffling the documents."""
    shards_by_id = {
        row.shard: CountShard.from_buffers(row.arrays) for row in index.shards.collect()
    }
    broadcast_shards = BroadcastHandle(documents.sparkSession, shards_by_id)
    n_shards = index.n_shards

    def is_common(keys: np.ndarray) -> np.ndarray:
        shard_ids = keys[:, 0].view(np.int64) % n_shards
        common_mask = np.zeros(len(keys), bool)
        for shard_id, shard in broadcast_shards.value.items():
            in_shard = shard_ids == shard_id
            common_mask[in_shard] = shard.lookup(keys[in_shard]) >= min_documents
        return common_mask

    return map_slices(
        documents, lambda batch: _remove_common_lines(batch, is_common), schema
    )


def _probe_by_shuffle(
    documents: DataFrame,
    index: LineIndex,
    min_documents: int,
    schema: str,
    block_lines: int,
) -> DataFrame:
    """Remove common lines by shuffling each document block's distinct keys to the shards and the hits back.

    Each shard is replicated, one replica per ``lane``, so that a task handles about ``block_lines`` probes.
    """
    spark = documents.sparkSession
    n_lines = documents.agg(F.sum(F.regexp_count("text", F.lit("\n")) + 1)).first()[0]
    n_blocks = estimate_num_partitions(spark, n_lines, block_lines)
    n_replicas = math.ceil(n_blocks / index.n_shards)
    documents = documents.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_blocks))
    )

    def probe_shards(batches: Batches) -> Iterator[Columns]:
        for group in iter_sorted_groups(batches, "lane"):
            shard = None
            for batch in group:
                if batch["arrays"][0].is_valid:
                    shard = CountShard.from_buffers(batch["arrays"][0].as_py())
                    batch = batch.slice(1)
                if shard is not None:
                    hits = batch.filter(
                        shard.lookup(_get_batch_keys(batch)) >= min_documents
                    )
                    yield hits["block"], hits["low"], hits["high"]

    def filter_lines(batches: Batches) -> Iterator[Columns]:
        for group in iter_sorted_groups(batches, "block"):
            common_keys: set[bytes] = set()

            def is_common(keys: np.ndarray) -> np.ndarray:
                return np.array(
                    [key in common_keys for key in keys.view("V16").ravel().tolist()]
                )

            for batch in group:
                n_hits = batch["text"].null_count
                common_keys.update(
                    _get_batch_keys(batch.slice(0, n_hits)).view("V16").ravel().tolist()
                )
                yield from (
                    _remove_common_lines(chunk, is_common)
                    for chunk in slice_batches([batch.slice(n_hits)])
                )

    first_lane = F.col("shard") * n_replicas
    replicas = index.shards.select(
        "arrays",
        F.explode(F.sequence(first_lane, first_lane + n_replicas - 1)).alias("lane"),
    )
    lane = (
        F.pmod("low", F.lit(index.n_shards)) * n_replicas + F.col("block") % n_replicas
    )
    probes = replicas.unionByName(
        _get_distinct_line_keys(documents).distinct().withColumn("lane", lane), True
    )
    probes = probes.repartition(n_blocks, "lane").sortWithinPartitions(
        "lane", F.isnull("arrays")
    )
    docs_and_hits = documents.unionByName(
        map_batches(probes, probe_shards, f"block long, {_KEY_SCHEMA}"), True
    )
    docs_and_hits = docs_and_hits.repartition(n_blocks, "block").sortWithinPartitions(
        "block", F.isnotnull("text")
    )
    return map_batches(docs_and_hits, filter_lines, schema)


def drop_common_lines(
    documents: DataFrame,
    *,
    min_documents: int = 10,
    carry: Sequence[str] = (),
    index: LineIndex | None = None,
    broadcast_bytes: int = 64 << 20,
    block_lines: int = 1 << 18,
) -> DataFrame:
    """Remove from each document all lines whose key appears in at least ``min_documents`` documents.

    Lines are split on ``\\n``. A line's key is the line with surrounding ASCII whitespace stripped and A-Z lowercased;
    lines with an empty key are always kept. Returns, for each row, ``doc_id``, the remaining ``text``, ``n_lines``
    (before dropping), ``n_dropped``, and the struct ``carried`` with the columns named in ``carry``, if any.

    A null or empty text counts as one empty line and is returned as an empty string. A line counts once per row, even
    if repeated within it, and duplicate rows count separately. Texts are never truncated. Empty input yields an
    empty result.

    Line counts are computed from ``documents`` unless an ``index`` is given. An index of up to ``broadcast_bytes`` is
    broadcast. A larger one stays distributed and is probed through a shuffle, with the same result.
    """
    index = index or build_line_index(documents, min_documents=min(2, min_documents))
    if not 1 <= index.min_documents <= min_documents:
        raise ValueError(
            f"The index cannot tell which lines are in {min_documents} documents."
        )
    text_df = texts(documents, carried(carry))
    schema = f"doc_id long, text string, n_lines long, n_dropped long, {column_ddl(text_df, 'carried')}"
    if index.n_bytes <= broadcast_bytes:
        result = _probe_by_broadcast(
            text_df.drop("text_hash"), index, min_documents, schema
        )
    else:
        result = _probe_by_shuffle(text_df, index, min_documents, schema, block_lines)
    return result if carry else result.drop("carried")
