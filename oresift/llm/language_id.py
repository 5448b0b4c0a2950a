"""Word-level language identification, with support for mixed-language documents.

The model is fitted on a bounded sample and broadcast. Labelling makes a single pass over the words and
requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oresift.functions.numbers import hash_bucket
from oresift.llm.batches import (
    Columns,
    BroadcastHandle,
    as_text,
    build_list_array,
    map_slices,
    offsets_to_parent_indices,
    segment_sums,
    run_offsets,
)
from oresift.llm.corpus import carried, column_ddl, texts
from oresift.llm.crf import LanguageModel
from oresift.llm.words import Words, fold_letter
from oresift.operators.relational import top_k
from oresift.runtime import create_small_df

UNDETERMINED = "und"

_SPARE_TEXTS = 20


def fit_language_model(
    labelled: DataFrame,
    *,
    texts_per_language: int = 500,
    bytes_per_language: int = 1 << 20,
    steps_per_language: int = 60,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a language identification model on untruncated ``text`` values and their ``lang`` labels.

    Each language is sampled by hash from its distinct texts that contain a letter, so empty or duplicate rows have no
    effect. Sampling stops after ``texts_per_language`` texts, or after the text that reaches ``bytes_per_language``.
    Rows with a null language are skipped, and more than ``max_languages`` languages raise ValueError. With no training
    examples, the model has no languages and labels every text as undetermined.
    """
    sample_key = (hash_bucket(2**53, "text") / 2**53).alias("draw")
    texts_df = labelled.select(
        "lang", F.make_valid_utf8("text").alias("text"), sample_key
    )
    valid_df = texts_df.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    lang_counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"The rows have more than {max_languages} languages.")
    # Downsample each language to about twice its sample size first, so the shuffle does not grow with the corpus.
    fractions = [
        (lang, (2 * texts_per_language + _SPARE_TEXTS) / n_texts)
        for lang, n_texts in lang_counts
    ]
    fractions = F.broadcast(
        create_small_df(labelled.sparkSession, fractions, "lang string, bar double")
    )
    downsampled = (
        valid_df.join(fractions, "lang").filter(F.col("draw") < F.col("bar")).distinct()
    )
    n_bytes = F.octet_length("text")
    bytes_before = (
        F.sum(n_bytes).over(Window.partitionBy("lang").orderBy("draw")) - n_bytes
    )
    sampled = top_k(downsampled, ["lang"], ["draw"], texts_per_language).withColumn(
        "before", bytes_before
    )
    examples = (
        sampled.filter(F.col("before") < bytes_per_language)
        .select("lang", "text")
        .collect()
    )
    return LanguageModel.fit(examples, steps_per_language * len(lang_counts))


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, carry: Sequence[str] = ()
) -> DataFrame:
    """Predict the language of every word in ``text``. A word is a run of letters and combining marks.

    Returns, for each row, ``doc_id``; ``lang_pred``, the language with the largest expected share of the words;
    that share as ``score``; ``spans``, the runs of words with the same most likely ``lang``, from code point ``start``
    to ``end`` (exclusive); and the struct ``carried`` with the pass-through columns named in ``carry``, if any.

    A text that is null or has no letters is labelled ``und`` with score 0. Ties are broken by language name. Each text
    is decoded as a single sequence regardless of length. Duplicate rows get the same result, and empty input produces
    empty output.
    """
    lang_names = pa.array([*model.languages, UNDETERMINED], pa.string())
    broadcast_model = BroadcastHandle(documents.sparkSession, model)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        model = broadcast_model.value
        input_texts = [
            text if model.languages and any(map(str.isalpha, text)) else ""
            for text in as_text(batch["text"])
        ]
        words = Words.folded(input_texts, fold_letter)
        n_words = np.diff(words.offsets)
        marginals = model.marginals(words) if n_words.any() else np.zeros((0, 1))
        shares = (
            segment_sums(marginals, words.offsets) / np.maximum(n_words, 1)[:, None]
        ).round(9)
        doc_labels = np.where(n_words > 0, shares.argmax(axis=1), len(model.languages))

        word_labels = marginals.argmax(axis=1)
        span_offsets = run_offsets(
            offsets_to_parent_indices(words.offsets) * len(lang_names) + word_labels
        )
        fields = [
            words.starts[span_offsets[:-1]],
            words.ends(span_offsets[1:] - 1),
            lang_names.take(word_labels[span_offsets[:-1]]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
        spans = build_list_array(spans, np.searchsorted(span_offsets, words.offsets))
        return (
            batch["doc_id"],
            lang_names.take(doc_labels),
            shares.max(axis=1),
            spans,
            batch["carried"],
        )

    texts_df = texts(documents, carried(carry)).drop("text_hash")
    schema = "doc_id long, lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"
    result = map_slices(
        texts_df, predict_batch, f"{schema}, {column_ddl(texts_df, 'carried')}"
    )
    return result if carry else result.drop("carried")
