"""Test text statistics against a Python reference and robust covariance against brute force. All data is synthetic."""

import itertools
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest

from oresift import runtime
from oresift.llm import robust_covariance
from oresift.llm.quality_rules import QualityRules, drop_low_quality, evaluate_quality
from oresift.llm.robust_covariance import (
    RobustCovarianceEstimator,
    chi_square_cdf,
    chi_square_quantile,
)
from oresift.llm.text_statistics import compute_text_counts
from tests.comparison import assert_rows_equal
from tests.llm.made_up import generate_text, words

SCHEMA = "doc_id bigint, text string, lang string, source string"


def expected_quality_metrics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    chars = "".join(tokens)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_upper_or_nonletter = sum(
        not re.match("L[lom]|M", unicodedata.category(char)) for char in chars
    )
    n_symbols = sum(char in "#*$%&|<>" for char in chars)
    return (
        len(tokens),
        len(chars),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        n_upper_or_nonletter,
    )


def make_table_row_text(seed):
    return " | ".join(words(seed, 60 + seed % 50))


def make_near_duplicate(template, seed):
    """Return ``template`` with one word replaced by a random string."""
    tokens = template.split(" ")
    tokens[2 * seed % (len(tokens) - 1)] = "".join(
        random.Random(seed).choices("abcdefgh", k=6)
    )
    return " ".join(tokens)


def test_text_counts_match_reference(table):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b ",
        "A\t",
        "\n",
        "\r\n",
        "#é",
        "🙂 ",
        "\x0b",
        "字1 ",
        "\x85",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        "",
        " \n \n",
        "a a a a a",
        "a a a a a a",
        "x\n\nx\nx \n",
        generate_text(1, 40_000) + " " + generate_text(1, 7),
    ]
    counts_df = compute_text_counts(table(enumerate(texts), "doc_id int, text string"))
    assert_rows_equal(
        counts_df,
        [(n, *expected_quality_metrics(text)) for n, text in enumerate(texts)],
    )


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.999, 1) == pytest.approx(10.828, abs=1e-3)


def test_estimator_approximates_minimum_determinant_and_tolerates_20_percent_outliers(
    table, monkeypatch
):
    rng = np.random.default_rng(0)
    covariance = [[1, 0.9], [0.9, 1]]
    groups = [
        np.vstack(
            [
                rng.multivariate_normal([g, 5], covariance, n - n // 5),
                rng.normal([g + 4, 0], 0.3, (n // 5, 2)),
            ]
        )
        for g, n in enumerate([12, 12, 16, 3000])
    ]
    saved_dfs = {}
    original_save = robust_covariance.save
    monkeypatch.setattr(
        robust_covariance,
        "save",
        lambda df, label: saved_dfs.setdefault(label, original_save(df, label)),
    )
    rows = [
        (group, *point)
        for group, points in enumerate(groups)
        for point in points.tolist()
    ]
    estimates_df = RobustCovarianceEstimator((1e-6, 1e-6), tolerance=1e-3).fit(
        table(rows, "group int, x0 double, x1 double").repartition(3)
    )

    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    for raw_estimate in saved_dfs["raw-estimates"].where("group < 3").collect():
        subsets = itertools.combinations(
            groups[raw_estimate.group], len(groups[raw_estimate.group]) * 3 // 4
        )
        covariances = [
            consistency_factor * np.cov(np.transpose(subset), bias=True)
            for subset in subsets
        ]
        log_dets = np.sort(np.linalg.slogdet(covariances)[1])
        assert (
            log_dets[0] - 1e-6 <= raw_estimate.log_det <= log_dets[len(log_dets) // 50]
        )
    large_group = estimates_df.where("group = 3").first()
    assert (large_group.center_0, large_group.center_1) == pytest.approx(
        (3, 5), abs=0.08
    )
    precision = [
        [large_group.precision_0_0, large_group.precision_1_0],
        [large_group.precision_1_0, large_group.precision_1_1],
    ]
    assert np.linalg.inv(precision) == pytest.approx(np.array(covariance), abs=0.15)


@pytest.fixture(scope="module")
def documents():
    """Return rows with their expected ``kept`` flag. Tables are outliers in the "news" source, and prose in "data".

    Exact and near-duplicates of junk text far outnumber the valid news documents.
    """
    repeated_phrase = "these five words come twice"
    cases = [
        *((generate_text(n, 60 + 3 * n), "en", "news", True) for n in range(60)),
        *((make_table_row_text(n), "en", "data", True) for n in range(35)),
        *((generate_text(n, 70 + n), "en", None, True) for n in range(100, 170)),
        *[(make_table_row_text(99), "en", "news", False)] * 150,
        *(
            (make_near_duplicate(make_table_row_text(98), n), "en", "news", False)
            for n in range(400)
        ),
        *((generate_text(n, 90).upper(), "en", "news", False) for n in range(5)),
        (generate_text(7, 80), "en", "data", False),
        (generate_text(8, 80), "en", "tiny", True),
        (make_table_row_text(8), "en", "tiny", False),
        (make_table_row_text(9), None, "en", True),
        (generate_text(1, 10), "rare", "news", True),
        (generate_text(1, 9), "rare", "news", False),
        (
            f"{repeated_phrase} {generate_text(2, 40)} {repeated_phrase}",
            "rare",
            "news",
            True,
        ),
        (
            f"{repeated_phrase} {generate_text(2, 39)} {repeated_phrase}",
            "rare",
            "news",
            False,
        ),
        (generate_text(3, 50_000), None, None, True),
        (None, "en", "news", False),
        ("", None, None, False),
    ]
    return [(None if n % 3 else n // 10, *case) for n, case in enumerate(cases)]


def test_detects_outliers_per_source_without_python_udfs(
    corpus, documents, monkeypatch
):
    written_dfs = []
    original_write = runtime.write_table
    monkeypatch.setattr(
        runtime,
        "write_table",
        lambda df, path: written_dfs.append(df) or original_write(df, path),
    )
    quality_df = evaluate_quality(
        corpus([row[:4] for row in documents], SCHEMA).repartition(3)
    )
    expected = [
        (doc_id, expected_quality_metrics(text or "")[0], is_kept)
        for doc_id, text, *_, is_kept in documents
    ]
    assert_rows_equal(quality_df.select("doc_id", "n_words", "kept"), expected)
    assert_rows_equal(
        quality_df.where("distance IS NULL").groupBy("base_failed").count(),
        [(True, 4), (False, 4)],
    )
    plans = [df._jdf.queryExecution().analyzed().toString() for df in written_dfs]
    assert plans and not re.search("Python|Arrow|Pandas", "".join(plans))


def test_drop_low_quality_preserves_all_columns(corpus):
    documents_df = corpus(
        [
            (None, generate_text(1, 20), None, None),
            (None, "too short", None, None),
            (2, None, "en", "a"),
        ]
        * 2,
        SCHEMA,
    )
    assert_rows_equal(
        drop_low_quality(documents_df, QualityRules(min_texts=1)),
        documents_df.where("length(text) > 9").collect(),
    )


def test_empty_input_returns_no_rows(corpus):
    assert evaluate_quality(corpus([], SCHEMA)).isEmpty()
