"""Exact corpus-wide deduplication of long substrings using sharded suffix arrays.

Texts are split into keyed segments (:mod:`oresift.llm.segments`) so that identical substrings always share a key. Only
segments with a recurring key are extracted, and identical ones are merged before the shuffle. Hot keys with too many
distinct segments, such as at the edges of a passage shared by a third of all documents, are split with longer anchors
until every part is small. Segments are then packed into shards, keeping each key together, and suffix-sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.llm.batches import (
    Batches,
    Columns,
    as_bytes,
    map_batches,
    map_slices,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    slice_batches,
)
from oresift.llm.corpus import (
    DOCUMENT_KEY,
    estimate_num_partitions,
    save,
    save_with_metrics,
    save_final_result,
    texts,
)
from oresift.llm.segments import split_into_segments, find_repeated_spans
from oresift.operators.relational import skew_join, union_all

# Each split reduces the possible anchor positions within a window to this fraction of the previous number.
_NARROWING = 1 / 5
_SEGMENTS = "doc_id long, text_hash long, start int, key long, bytes binary"
_SPANS = "array<struct<start: long, end: long>>"


def _find_candidate_segments(
    documents: DataFrame, window: int, anchor: int
) -> DataFrame:
    """Return the document key, ``start``, ``key`` and ``bytes`` of segments whose anchor occurs more than once."""

    def compute_segment_metadata(batch: pa.RecordBatch) -> Columns:
        text_idx, *columns = split_into_segments(
            as_bytes(batch["text"]), window, anchor
        )
        return *batch.select(DOCUMENT_KEY).take(text_idx).columns, *columns

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        sources = as_bytes(batch["text"])
        text_idx = offsets_to_parent_indices(
            sizes_to_offsets(batch["wanted"].value_lengths().to_numpy())
        )
        start, n_bytes, key = batch["wanted"].flatten().flatten()
        contents = list(_iter_segment_bytes(sources, text_idx, start, n_bytes))
        return *batch.select(DOCUMENT_KEY).take(text_idx).columns, start, key, contents

    documents = documents.filter(F.octet_length("text") >= window)
    schema = (
        "doc_id long, text_hash long, start int, n_bytes int, key long, n_anchors int"
    )
    segments = save(map_slices(documents, compute_segment_metadata, schema), "segments")
    recurring_keys = (
        segments.groupBy("key")
        .agg(F.sum("n_anchors").alias("n"))
        .filter(F.col("n") > 1)
        .select("key")
    )
    candidates = skew_join(segments, recurring_keys, "key").groupBy(*DOCUMENT_KEY)
    candidates = save(
        candidates.agg(
            F.collect_set(F.struct("start", "n_bytes", "key")).alias("wanted")
        ),
        "wanted-segments",
    )
    return map_slices(
        skew_join(documents, candidates, DOCUMENT_KEY, null_safe=True),
        extract_segments,
        _SEGMENTS,
    )


def _iter_segment_bytes(
    sources: list[bytes], *places: np.ndarray | pa.Array
) -> Iterator[bytes]:
    rows = zip(*(column.tolist() for column in places))
    return (
        sources[source_idx][start : start + n_bytes]
        for source_idx, start, n_bytes in rows
    )


def _segment_digest(name: str) -> Column:
    return F.unhex(F.sha2("bytes", 256)).alias(name)


def _split(segments: DataFrame, window: int, anchor: int) -> DataFrame:
    """Regroup the same windows into shorter segments keyed by longer anchors. ``start`` is the offset in ``origin``.

    Periodic text produces the same few parts many times. Each is emitted once, and one of them lists in ``known``
    the spans of the origin segment that they cover.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        sources = as_bytes(batch["bytes"])
        parts = split_into_segments(sources, window, anchor)
        seen: dict[tuple[int, bytes], int] = {}
        contents = zip(
            parts.text.tolist(),
            _iter_segment_bytes(sources, parts.text, parts.start, parts.n_bytes),
        )
        first_idx = np.array(
            [seen.setdefault(part, idx) for idx, part in enumerate(contents)]
        )
        unique_idx = np.array(list(seen.values()))
        is_repeated = np.bincount(first_idx)[first_idx] > 1

        starts = batch["start"].to_numpy()[parts.text] + parts.start
        known_spans = {idx: [] for idx in unique_idx}
        for run_start, run_end in pairwise(
            run_offsets(np.where(is_repeated, parts.text, -1))
        ):
            if is_repeated[run_start]:
                known_spans[first_idx[run_start]].append(
                    [
                        starts[run_start],
                        starts[run_end - 1] + parts.n_bytes[run_end - 1],
                    ]
                )
        origin, parent_has_copies = (
            batch.select(["origin", "has_copies"]).take(parts.text[unique_idx]).columns
        )
        has_copies = (
            parent_has_copies.to_numpy(zero_copy_only=False) | is_repeated[unique_idx]
        )
        return (
            origin,
            has_copies,
            starts[unique_idx],
            parts.key[unique_idx],
            [part for _, part in seen],
            list(known_spans.values()),
        )

    schema = "origin binary, has_copies boolean, start int, key long, bytes binary, known array<array<int>>"
    return map_slices(segments, split_batch, schema, by="bytes")


def _split_hot_keys(
    segments: DataFrame, window: int, anchor: int, max_key_bytes: int
) -> list[DataFrame]:
    """Split hot keys until each key's distinct segments total roughly ``max_key_bytes`` or less.

    Returns one DataFrame per split depth. The loop terminates at the latest when the anchor spans the whole window,
    since each key then has only one distinct window.
    """
    levels = []
    while anchor < window:
        estimated_bytes = F.approx_count_distinct("bytes", 0.15) * F.avg(
            F.length("bytes")
        )
        hot_keys = (
            segments.groupBy("key")
            .agg(estimated_bytes.alias("weight"))
            .filter(F.col("weight") > max_key_bytes)
            .select("key")
        )
        hot_keys, metrics = save_with_metrics(hot_keys, "hot-keys", n=F.count("*"))
        if not metrics["n"]:
            break
        anchor = window - int((window - anchor) * _NARROWING)
        levels.append(skew_join(segments, hot_keys, "key", "left_anti"))
        segments = save(
            _split(skew_join(segments, hot_keys, "key", "left_semi"), window, anchor),
            "split-segments",
        )
    return [*levels, segments]


def _find_segment_repeats(
    variants: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Find repeated byte spans ``[first, last)`` in distinct segments. Each input partition must be sorted by key."""

    def search_shard(
        groups: list[list[tuple[bytes, bytes, bool]]],
    ) -> Iterator[Columns]:
        full_spans = [
            (digest, 0, len(content))
            for group in groups
            for digest, content, has_copies in group
            if has_copies
        ]
        if full_spans:
            yield list(zip(*full_spans))
        # Skip keys whose segments all have duplicates, since every byte is already known to repeat.
        unresolved = [
            row
            for group in groups
            if not all(has_copies for *_, has_copies in group)
            for row in group
        ]
        if unresolved:
            digests, contents, _ = zip(*unresolved)
            segment_idx, *span = find_repeated_spans(contents, window)
            yield pa.array(digests).take(segment_idx), *span

    def search_partition(batches: Batches) -> Iterator[Columns]:
        groups, buffered_bytes, previous_key = [], 0, None
        for batch in slice_batches(batches, "bytes"):
            for key, *row in zip(
                *(
                    batch[name].to_pylist()
                    for name in ("key", "digest", "bytes", "has_copies")
                )
            ):
                if key != previous_key:
                    if buffered_bytes >= shard_bytes:
                        yield from search_shard(groups)
                        groups, buffered_bytes = [], 0
                    groups.append([])
                groups[-1].append(row)
                buffered_bytes = buffered_bytes + len(row[1])
                previous_key = key
        yield from search_shard(groups)

    return map_batches(variants, search_partition, "digest binary, first int, last int")


def _find_variant_spans(
    variants: DataFrame, window: int, anchor: int, shard_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` of each distinct segment as offset pairs, keyed by its digest ``origin``."""
    variants = variants.select(
        _segment_digest("origin"), "has_copies", F.lit(0).alias("start"), "key", "bytes"
    )
    variants, metrics = save_with_metrics(
        variants, "variants", n_bytes=F.sum(F.length("bytes"))
    )
    unsplit, *split_levels = _split_hot_keys(variants, window, anchor, 2 * shard_bytes)
    parts = union_all(
        split_levels
        or [unsplit.limit(0).withColumn("known", F.array().cast("array<array<int>>"))]
    )

    distinct_parts = parts.groupBy("key", "bytes").agg(
        ((F.count("*") > 1) | F.max("has_copies")).alias("has_copies")
    )
    candidates = distinct_parts.unionByName(unsplit.select(distinct_parts.columns))
    candidates = candidates.repartition(
        estimate_num_partitions(
            unsplit.sparkSession, metrics["n_bytes"], 16 * shard_bytes
        ),
        "key",
    )
    repeats = _find_segment_repeats(
        candidates.sortWithinPartitions("key").select("*", _segment_digest("digest")),
        window,
        shard_bytes,
    )
    repeats = save(repeats, "repeats")

    part_offsets = parts.filter(~F.col("has_copies")).select(
        "origin", "start", _segment_digest("digest")
    )
    shifted_span = F.array(
        F.col("start") + F.col("first"), F.col("start") + F.col("last")
    )
    spans = (
        skew_join(part_offsets, repeats, "digest")
        .select("origin", shifted_span.alias("span"))
        .union(parts.select("origin", F.explode("known")))
        .union(repeats.select("digest", F.array("first", "last")))
        .union(
            variants.filter("has_copies").select(
                "origin", F.array("start", F.length("bytes"))
            )
        )
    )
    return spans.groupBy("origin").agg(F.collect_set("span").alias("spans"))


def _find_document_spans(
    documents: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return the flattened offsets of the sorted, possibly overlapping ``spans`` for each document with repeats."""
    anchor = max(window // 5, min(window, 16))
    segments = save_final_result(
        documents.sparkSession,
        "recurring-segments",
        lambda: _find_candidate_segments(documents, window, anchor),
    )
    variants = segments.groupBy("key", "bytes").agg(
        (F.count("*") > 1).alias("has_copies")
    )
    segment_offsets = segments.select(*DOCUMENT_KEY, "start", _segment_digest("origin"))
    matched = skew_join(
        segment_offsets,
        _find_variant_spans(variants, window, anchor, shard_bytes),
        "origin",
    )
    shifted_spans = F.transform(
        "spans",
        lambda span: F.array(span[0] + F.col("start"), span[1] + F.col("start")),
    )
    return matched.groupBy(*DOCUMENT_KEY).agg(
        F.flatten(F.sort_array(F.flatten(F.collect_set(shifted_spans)))).alias("spans")
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    original_texts = as_bytes(batch["text"])
    merged_spans = []
    cleaned_texts = []
    for text, spans in zip(
        original_texts, batch["spans"].to_numpy(zero_copy_only=False)
    ):
        starts, ends = [], []
        if spans is not None:
            max_ends = np.maximum.accumulate(spans[1::2])
            has_gap = spans[2::2] > max_ends[:-1]
            starts, ends = (
                spans[::2][np.append(True, has_gap)].tolist(),
                max_ends[np.append(has_gap, True)].tolist(),
            )
        merged_spans.append(list(zip(starts, ends)))
        cleaned_texts.append(
            b"".join(
                text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
            )
        )
    return (
        batch["doc_id"],
        [len(text) for text in original_texts],
        merged_spans,
        cleaned_texts,
    )


def remove_repeated_substrings(
    documents: DataFrame, *, min_bytes: int = 400, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of length ``min_bytes`` that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within a single document. Matches never cross
    document boundaries and are all evaluated against the original input. For each row, returns ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` as byte ranges ``[start, end)``, and the remaining UTF-8 bytes in
    ``kept``, where a removal may have split a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows count as repeats of
    each other. Texts are never truncated, and empty input gives empty output. ``shard_bytes`` only controls the size
    of the suffix arrays.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string has at least one byte.")
    text_df = texts(documents)
    spans = save_final_result(
        text_df.sparkSession,
        "repeated-spans",
        lambda: _find_document_spans(text_df, min_bytes, shard_bytes),
    )
    with_spans = skew_join(text_df, spans, DOCUMENT_KEY, "left", null_safe=True)
    return map_slices(
        with_spans,
        _remove_spans,
        f"doc_id long, n_bytes long, spans {_SPANS}, kept binary",
    )
