"""Test importance resampling against a reference that counts n-grams over whole documents."""

import hashlib
import math
import re
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from oresift.llm import importance
from oresift.llm.corpus import texts
from oresift.llm.importance import (
    ResamplingSettings,
    compute_importance_scores,
    resample,
)
from tests.comparison import assert_rows_equal
from tests.llm.made_up import generate_text

BOILERPLATE = "Every page ENDS with_this line!"
TARGET_DOCUMENTS = [
    (1, generate_text("target", 300, "south") + "\nwith this\nline"),
    (2, None),
    (None, ""),
]
DOCUMENTS = [
    *(
        (
            n,
            f"{generate_text(n, 30, 'south' if n % 4 == 0 else 'north')}\n\nalone\n...\n{BOILERPLATE}",
        )
        for n in range(24)
    ),
    *[(50, f"{BOILERPLATE}\n{BOILERPLATE}\r\nÉcole x y 42")] * 3,
    (None, generate_text(1, 12, "south")),
    (50, "the same id, another text"),
    (51, None),
    (52, ""),
    (53, "\n \n"),
    (54, generate_text("long", 60_000)),
]


def grams(text, max_words):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    return [
        b" ".join(words[i : i + size])
        for size in range(1, max_words + 1)
        for i in range(len(words) - size + 1)
    ]


def expected_importance_scores(documents, target, settings):
    def hash_ngrams(text):
        return [
            zlib.crc32(ngram) % settings.n_buckets
            for ngram in grams(text, settings.max_words)
        ]

    source_counts, target_counts = (
        Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
        for rows in (documents, target)
    )
    source_total = source_counts.total() + settings.n_buckets
    target_total = target_counts.total() + settings.n_buckets
    scored = []
    for doc_id, text in documents:
        weight = sum(
            math.floor(
                1000
                * math.log(
                    (target_counts[b] + 1)
                    * source_total
                    / ((source_counts[b] + 1) * target_total)
                )
            )
            for b in hash_ngrams(text)
        )
        digest = hashlib.sha256(
            f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()
        ).hexdigest()
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32))
        )
        scored.append(
            [
                doc_id,
                len(grams(text, 1)),
                len(hash_ngrams(text)),
                weight,
                weight + gumbel_noise,
                None,
            ]
        )
    eligible = sorted(
        (row for row in scored if row[1] >= settings.min_words),
        key=lambda row: (-row[4], row[0]),
    )
    for rank, row in enumerate(
        eligible[: math.floor(settings.share * len(eligible))], 1
    ):
        row[5] = rank
    return scored


@given(st.text("aB .\n", max_size=30), st.integers(1, 4))
def test_per_line_plus_cross_line_ngrams_equal_document_ngrams(text, max_words):
    lines = text.encode().split(b"\n")
    line_ngrams = [ngram for line in lines for ngram in grams(line.decode(), max_words)]
    assert sorted(
        [*line_ngrams, *importance._cross_line_ngrams(lines, max_words)]
    ) == sorted(grams(text, max_words))


@pytest.mark.parametrize(("max_words", "n_buckets"), [(1, 10_000), (3, 70_000)])
def test_scores_and_ranks_match_reference(corpus, max_words, n_buckets):
    settings = ResamplingSettings(
        max_words, n_buckets, min_words=5, share=Fraction(2, 3), seed=7
    )
    result = compute_importance_scores(
        corpus(DOCUMENTS).repartition(3),
        corpus(TARGET_DOCUMENTS, "item_id bigint, text string"),
        settings,
    )
    assert_rows_equal(
        result, expected_importance_scores(DOCUMENTS, TARGET_DOCUMENTS, settings)
    )


def test_breaks_score_ties_by_id_with_empty_target(corpus):
    documents = [(n, "one text") for n in range(300)]
    settings = ResamplingSettings(min_words=1, share=Fraction(1))
    expected = expected_importance_scores(documents, [], settings)
    assert len({row[4] for row in expected}) < len(expected)
    assert_rows_equal(
        compute_importance_scores(corpus(documents), corpus([]), settings), expected
    )


def test_hashes_each_distinct_line_once(corpus):
    documents = texts(
        corpus([(n, f"{BOILERPLATE}\nline {n % 2}") for n in range(100)]).repartition(4)
    )
    lines = importance._build_line_features(documents, ResamplingSettings()).lines
    assert_rows_equal(lines.select("times", "n_words"), [(100, 6), (50, 2), (50, 2)])


def test_sample_matches_target_distribution_and_preserves_columns(corpus):
    documents = corpus(DOCUMENTS[:24])
    target = corpus([(1, generate_text("target", 5000, "south"))])
    sample = resample(
        documents, target, ResamplingSettings(max_words=1, share=Fraction(1, 4))
    )
    assert_rows_equal(sample, documents.filter("doc_id % 4 = 0").collect())


def test_empty_input_returns_no_rows(corpus):
    assert compute_importance_scores(corpus([]), corpus(TARGET_DOCUMENTS)).isEmpty()
