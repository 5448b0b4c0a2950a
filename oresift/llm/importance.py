"""Importance resampling toward a target distribution, using hashed n-grams computed once per distinct line.

Line breaks separate words, so a document's n-grams are those within its lines plus the few that span a break. Each
distinct line is hashed once. Its bucket counts are multiplied by its corpus frequency, and its weight is added to
every document that contains it. Only the words next to a line break are processed per document.

Weights are log-likelihood ratios of two bag-of-n-grams models. Adding Gumbel noise and taking the top scores samples
without replacement (Xie et al. 2023). Weights and noise are integer thousandths, so sums do not depend on row order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.llm.batches import (
    Batches,
    Columns,
    as_bytes,
    map_batches,
    map_slices,
    sizes_to_offsets,
    segment_sums,
    slice_batches,
)
from oresift.llm.corpus import (
    DOCUMENT_KEY,
    save,
    save_with_metrics,
    save_final_result,
    texts,
    row_struct,
)
from oresift.operators.relational import running_total, skew_join

# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_MAX_BUCKETS = 1 << 22
_MAX_COMMON_LINES = 1 << 16
_SUM_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class ResamplingSettings:
    """Feature hashing and sampling settings. Features are n-grams of 1 to ``max_words`` words in ``n_buckets`` buckets.

    The top-scoring ``share`` of the documents with at least ``min_words`` words is sampled.
    """

    max_words: int = 2
    n_buckets: int = 10_000
    min_words: int = 20
    share: Fraction = Fraction(1, 10)
    seed: int = 2024

    def __post_init__(self):
        if (
            self.max_words < 1
            or not 1 <= self.n_buckets <= _MAX_BUCKETS
            or not 0 <= self.share <= 1
        ):
            raise ValueError(
                f"max_words must be positive, n_buckets at most {_MAX_BUCKETS} and share within 0 and 1"
            )

    def pack(self, features: Iterable[bytes]) -> bytes:
        """Hash features to bucket ids and serialize them using the smallest integer dtype that fits."""
        checksums = np.fromiter(map(zlib.crc32, features), np.uint32)
        return (
            (checksums % self.n_buckets)
            .astype(np.min_scalar_type(self.n_buckets))
            .tobytes()
        )

    def unpack(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Deserialize a packed column into a flat array of bucket ids and the row offsets."""
        rows = as_bytes(column)
        dtype = np.min_scalar_type(self.n_buckets)
        return (
            np.frombuffer(b"".join(rows), dtype),
            sizes_to_offsets([len(row) for row in rows]) // dtype.itemsize,
        )


def _within_line_ngrams(words: list[bytes], max_words: int) -> Iterator[bytes]:
    multiword_ngrams = (
        zip(*(words[shift:] for shift in range(size)))
        for size in range(2, max_words + 1)
    )
    return chain(words, map(b" ".join, chain.from_iterable(multiword_ngrams)))


def _cross_line_ngrams(lines: list[bytes], max_words: int) -> Iterator[bytes]:
    """Yield the n-grams that span one or more line breaks, each at the line where it ends."""
    context_size, prev_words = max_words - 1, []
    for line in lines if context_size else ():
        normalized = line.translate(_NORMALIZATION_TABLE)
        leading_words = normalized.split(None, context_size)[:context_size]
        for n_after in range(1, len(leading_words) + 1):
            for n_before in range(1, min(len(prev_words), max_words - n_after) + 1):
                yield b" ".join(prev_words[-n_before:] + leading_words[:n_after])
        prev_words = (prev_words + normalized.rsplit(None, context_size))[
            -context_size:
        ]


@dataclass(frozen=True)
class _LineFeatureTables:
    """Hashed n-gram features of a corpus, split into per-line and per-document tables.

    ``lines`` has the ``key``, frequency (``times``), ``n_words`` and packed ``buckets`` of each distinct line.
    ``outlines`` has each document's ``row_no``, line ``keys`` and the packed ``buckets`` of its cross-line n-grams.
    """

    lines: DataFrame
    outlines: DataFrame
    n_occurrences: int


def _build_line_features(
    documents: DataFrame, settings: ResamplingSettings
) -> _LineFeatureTables:
    def featurize_documents(batch: pa.RecordBatch) -> Columns:
        lines_per_doc = [
            list(filter(None, text.split(b"\n"))) for text in as_bytes(batch["text"])
        ]
        line_keys = [
            list(map(xxhash.xxh3_128_digest, lines)) for lines in lines_per_doc
        ]
        cross_line_buckets = [
            settings.pack(_cross_line_ngrams(lines, settings.max_words))
            for lines in lines_per_doc
        ]
        return batch["doc_id"], batch["text_hash"], line_keys, cross_line_buckets

    def featurize_lines(batch: pa.RecordBatch) -> Columns:
        lines = as_bytes(batch["text"])
        words_per_line = [
            line.translate(_NORMALIZATION_TABLE).split() for line in lines
        ]
        buckets = [
            settings.pack(_within_line_ngrams(words, settings.max_words))
            for words in words_per_line
        ]
        return (
            list(map(xxhash.xxh3_128_digest, lines)),
            batch["count"],
            list(map(len, words_per_line)),
            buckets,
        )

    documents = documents.withColumn("text", F.make_valid_utf8("text"))
    doc_features = map_slices(
        documents,
        featurize_documents,
        "doc_id long, text_hash long, keys array<binary>, buckets binary",
    )
    doc_features, metrics = save_with_metrics(
        doc_features.withColumn("row_no", F.monotonically_increasing_id()),
        "outlines",
        n=F.sum(F.size("keys")),
    )
    line_counts = (
        documents.select(F.explode(F.split("text", "\n")).alias("text"))
        .groupBy("text")
        .count()
    )
    line_features = map_slices(
        line_counts,
        featurize_lines,
        "key binary, times long, n_words long, buckets binary",
    )
    return _LineFeatureTables(
        save(line_features, "line-features"), doc_features, metrics["n"] or 0
    )


def _count_features_by_bucket(
    features: _LineFeatureTables, settings: ResamplingSettings
) -> np.ndarray:
    """Count the corpus's features per bucket. Each task pre-aggregates, emitting at most one row per bucket."""

    def count_partition(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(settings.n_buckets, np.int64)
        for batch in slice_batches(batches, "buckets"):
            buckets, offsets = settings.unpack(batch["buckets"])
            np.add.at(
                counts, buckets, np.repeat(batch["times"].to_numpy(), np.diff(offsets))
            )
        yield np.flatnonzero(counts), counts[counts > 0]

    packed_buckets = features.lines.select("buckets", "times").union(
        features.outlines.select("buckets", F.lit(1))
    )
    partial_counts = map_batches(
        packed_buckets.filter(F.length("buckets") > 0),
        count_partition,
        "bucket int, n long",
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(settings.n_buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def compute_bucket_log_ratios(
    source_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-source log probability ratio, with add-one smoothing, in thousandths."""
    n_source, n_target = (
        float(counts.sum() + len(counts)) for counts in (source_counts, target_counts)
    )
    return np.floor(
        1000 * np.log((target_counts + 1) * n_source / ((source_counts + 1) * n_target))
    ).astype(np.int64)


def _compute_document_weights(
    features: _LineFeatureTables, log_ratios: np.ndarray, settings: ResamplingSettings
) -> DataFrame:
    """Sum each document's word counts, feature counts and weights over its lines and cross-line n-grams."""
    log_ratios_bc = features.lines.sparkSession.sparkContext.broadcast(log_ratios)

    def add_weights(df: DataFrame) -> DataFrame:
        passthrough_schema = df.drop("buckets").schema

        def compute_batch_weights(batch: pa.RecordBatch) -> Columns:
            buckets, offsets = settings.unpack(batch["buckets"])
            return (
                *batch.select(passthrough_schema.names),
                np.diff(offsets),
                segment_sums(log_ratios_bc.value[buckets], offsets),
            )

        return map_slices(
            df,
            compute_batch_weights,
            f"{passthrough_schema.toDDL()}, n_features long, weight long",
            by="buckets",
        )

    # At most _MAX_COMMON_LINES lines can exceed this frequency. Broadcast them so the shuffle join has no hot keys.
    line_weights = save(add_weights(features.lines), "line-weights")
    common_lines = F.broadcast(
        line_weights.filter(
            F.col("times") > max(1, features.n_occurrences // _MAX_COMMON_LINES)
        )
    )
    doc_lines = features.outlines.select("row_no", F.explode("keys").alias("key"))
    doc_line_weights = doc_lines.join(common_lines, "key").union(
        skew_join(doc_lines.join(common_lines, "key", "left_anti"), line_weights, "key")
    )
    cross_line_weights = add_weights(features.outlines.drop("keys")).withColumn(
        "n_words", F.lit(0)
    )
    contributions = cross_line_weights.unionByName(
        doc_line_weights.select("row_no", *_SUM_COLUMNS), allowMissingColumns=True
    )
    return contributions.groupBy("row_no").agg(
        *(F.max(name).alias(name) for name in DOCUMENT_KEY),
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
    )


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise in thousandths, derived from the first 32 bits of the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), "doc_id"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        2**32
    )
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def _score_and_sample(
    documents: DataFrame, target: DataFrame, settings: ResamplingSettings
) -> DataFrame:
    def build_result() -> DataFrame:
        source_features = _build_line_features(texts(documents), settings)
        target_features = _build_line_features(
            texts(target.select(F.lit(None).alias("doc_id"), "text")), settings
        )
        log_ratios = compute_bucket_log_ratios(
            _count_features_by_bucket(source_features, settings),
            _count_features_by_bucket(target_features, settings),
        )
        weights = _compute_document_weights(source_features, log_ratios, settings)
        is_eligible = F.col("n_words") >= settings.min_words
        scores, metrics = save_with_metrics(
            weights.withColumn("score", F.col("weight") + _gumbel_noise(settings.seed)),
            "scores",
            n=F.count_if(is_eligible),
        )
        sort_order = [
            F.desc("score"),
            F.asc_nulls_last("doc_id"),
            "text_hash",
            "row_no",
        ]
        ranked = running_total(
            scores.filter(is_eligible), [], sort_order, F.lit(1), "rank"
        )
        is_sampled = F.col("rank") <= math.floor(settings.share * (metrics["n"] or 0))
        return ranked.withColumn("rank", F.when(is_sampled, F.col("rank"))).unionByName(
            scores.filter(~is_eligible), True
        )

    return save_final_result(documents.sparkSession, "importance", build_result)


def compute_importance_scores(
    documents: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Score each document's ``text`` by its similarity to the target's ``text``, and draw a sample.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. Returns ``doc_id``,
    ``n_words``, ``n_features``, ``weight``, ``score`` (weight plus noise) and ``rank`` for each row. ``rank`` starts at
    1 for sampled rows and is null for the rest. Ties are broken by ``doc_id``.

    Null or empty text has no words and weight 0. A row with a null id gets the noise of an empty id and sorts last in
    ties. Duplicate rows are each counted, with equal scores and consecutive ranks. Text is never truncated. Empty input
    returns no rows, and an empty target is treated as the uniform distribution. All other columns are ignored.
    """
    return _score_and_sample(documents, target, settings).select(
        "doc_id", *_SUM_COLUMNS, "score", "rank"
    )


def resample(
    documents: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the rows sampled by :func:`compute_importance_scores`, with all columns.

    Rows with the same id and text are kept or dropped together.
    """
    sampled_keys = (
        _score_and_sample(documents, target, settings)
        .filter(F.col("rank").isNotNull())
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    return skew_join(
        texts(documents, row_struct()),
        sampled_keys,
        DOCUMENT_KEY,
        "left_semi",
        null_safe=True,
    ).select("row.*")
