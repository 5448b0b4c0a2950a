"""Five-stage pipeline from raw documents to a packing manifest of training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and all but the last return the ``documents`` schema. Each stage's output
is written to Parquet and read back by the next, so losing an executor recomputes at most the current stage.
Extra columns are dropped, nulls in columns other than ``text`` pass through, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.llm.corpus import read_corpus_table
from oresift.llm.decontamination import drop_contaminated
from oresift.llm.jaccard_join import JoinSettings, drop_near_duplicates
from oresift.llm.language_id import fit_language_model, identify_languages
from oresift.llm.line_dedup import build_line_index, drop_common_lines
from oresift.llm.queries import packing_manifest
from oresift.runtime import scratch_folder, scratch_scope, write_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SHARE = 0.5
NEAR_COPIES = JoinSettings(shingle_words=5, threshold=0.8)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their words in one language, and fill a null ``lang`` with that language.

    The model is trained on the labelled documents, and ties are broken by language name. Null texts and texts without
    letters are dropped. If no document is labelled, no model can be trained and every text containing a letter is
    kept. Texts are never truncated, and duplicate rows are kept or dropped together.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.select(*COLUMNS).filter(F.col("text").rlike(r"\p{L}"))
    labelled = identify_languages(docs, model, carry=COLUMNS).filter(
        F.col("score") >= MIN_LANGUAGE_SHARE
    )
    return (
        labelled.select("carried.*", "lang_pred")
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(*COLUMNS)
    )


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more distinct documents, and recompute ``n_chars``.

    Exact and near duplicates count as one document and are left for the next stage to deduplicate; otherwise a
    heavily duplicated text would lose all of its lines. Null texts and documents with no words left are dropped.
    Texts are never truncated.
    """
    index = build_line_index(
        drop_near_duplicates(docs.select("doc_id", "text"), NEAR_COPIES)
    )
    cleaned = drop_common_lines(
        docs, min_documents=10, carry=("lang", "source"), index=index
    )
    cleaned = cleaned.select(
        "doc_id", "text", "carried.*", F.length("text").cast("long").alias("n_chars")
    )
    return cleaned.filter(F.col("text").rlike(r"\S"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 on five-word shingles and keep one row per cluster.

    The row with the smallest id is kept, and exact duplicates fall in the same cluster. Null texts and texts without
    words never match and are all kept. Texts are never truncated.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), NEAR_COPIES)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an exact or fuzzy match of a ``benchmark`` item or of an excerpt from one.

    Items of one or two words are ignored because they occur in clean texts by chance. Null and empty texts are kept,
    texts are never truncated, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs.select(*COLUMNS),
        read_corpus_table(spark, sf_dir, "benchmark"),
        min_words=3,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences of 2048 tokens.

    A null or empty text yields only the EOS token, long texts are split into chunks, and duplicate rows are all packed.
    """
    return packing_manifest(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return one row per packed chunk."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dirs = []
    for name, stage in STAGES:
        scratch_dirs.append(scratch_folder(spark))
        with scratch_scope(spark):
            docs = write_table(
                stage(spark, docs, sf_dir), f"{scratch_dirs[-1].path}/{name}"
            )
        if len(scratch_dirs) > 1:
            scratch_dirs.pop(0).discard()
    return docs
