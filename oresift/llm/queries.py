"""Corpus queries that run each operator on a full table with production settings, given ``(spark, data_dir)``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.llm.collocations import mine_collocations
from oresift.llm.corpus import read_corpus_table
from oresift.llm.decontamination import find_leaks
from oresift.llm.html_extraction import extract_main_text
from oresift.llm.importance import ResamplingSettings, compute_importance_scores
from oresift.llm.jaccard_join import JoinSettings, find_near_duplicate_clusters
from oresift.llm.language_id import fit_language_model, identify_languages
from oresift.llm.licenses import scan_licenses
from oresift.llm.line_dedup import drop_common_lines
from oresift.llm.packing import pack_pieces
from oresift.llm.quality import fit_quality_model, score_quality
from oresift.llm.quality_rules import QualityRules, evaluate_quality
from oresift.llm.substring_dedup import remove_repeated_substrings
from oresift.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path

TOKENIZER = "byte_bpe_50k.json"


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` assigns a row to this fold. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return per-document line counts and a hash of the remaining text."""
    deduplicated = drop_common_lines(
        read_corpus_table(spark, data_dir, "documents"), min_documents=10
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a common license notice, along with the matched license."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, along with the item, match position and edit distance."""
    return find_leaks(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% of rows marked ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    labelled = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return labelled.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes; return the removed size and spans, and the remaining text and hash."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "spans",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 over four-word shingles."""
    settings = JoinSettings(shingle_words=4, threshold=0.85)
    return find_near_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents"), settings
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a model trained without the labels of the 20% of rows marked ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = fit_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2048-token sequences; return their positions, with a checksum replacing token ids."""
    pieces = tokenize_into_pieces(
        documents, resolve_tokenizer_path(TOKENIZER, tokenizer_dir), capacity=2048
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in its training sequence."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's unigram importance weight against the benchmark, and rank the sampled 10%."""
    settings = ResamplingSettings(
        max_words=1, n_buckets=10_000, min_words=20, share=Fraction(10, 100), seed=2024
    )
    documents, target = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return compute_importance_scores(documents, target, settings).drop("n_words")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed thresholds and per-source outlier check."""
    rules = QualityRules(min_words=10, max_repeat_percent=20)
    return evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), rules
    ).drop("n_lines", "n_marked_chars")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among two- to four-word phrases occurring at least 30 times."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return mine_collocations(
        documents, max_words=4, min_count=30, covered_share=Fraction(80, 100), top=2000
    ).drop("k")
