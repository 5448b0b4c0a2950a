"""Test language identification on synthetic languages: inference against brute force, and held-out accuracy."""

import itertools
from dataclasses import replace

import numpy as np
import pytest

from oresift.llm.crf import forward_backward
from oresift.llm.language_id import fit_language_model, identify_languages
from oresift.llm.words import Words, fold_letter
from tests.comparison import assert_rows_equal
from tests.llm.made_up import SYLLABLES, generate_text

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    *(
        (n, f"{generate_text(n, 20, lang)} um {generate_text(n + 100, 20, lang)}", lang)
        for n in range(30)
        for lang in SYLLABLES
    ),
    (None, None, "north"),
    (1, "12 34", "digits"),
    (2, "unlabelled", None),
]


@pytest.fixture(scope="module")
def model(corpus):
    return fit_language_model(corpus(TRAINING_ROWS, LABELLED_SCHEMA))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    offsets = np.array([0, 2, 2, 7, 8])
    emissions = rng.normal(size=(8, 3)) * 3
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in [(0, 2), (2, 7), (7, 8)]:
        paths = np.array(list(itertools.product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        weights = np.exp(
            emissions[positions, paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(emissions, transitions, offsets)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_predicts_language_of_held_out_texts(corpus, model):
    rows = [
        (n, generate_text(f"unseen{n}", 1 + n, lang).upper(), lang)
        for n in range(30)
        for lang in SYLLABLES
    ]
    predictions = identify_languages(
        corpus(rows, LABELLED_SCHEMA), model, carry=["lang"]
    ).collect()
    assert model.languages == sorted(SYLLABLES) and len(predictions) == len(rows)
    assert all(
        row.lang_pred == row.carried.lang and 0.5 < row.score <= 1
        for row in predictions
    )


def test_detects_language_switches_and_disambiguates_shared_word_by_context(
    corpus, model
):
    span_specs = [(50, 4, "south"), (51, 300, "north"), (52, 3, "east")]
    expected_spans = [
        (
            f"{generate_text(seed, size, lang)} um {generate_text(seed + 10, size, lang)}",
            lang,
        )
        for seed, size, lang in span_specs
    ]
    text = " - ".join(span_text for span_text, _ in expected_spans)
    [row] = identify_languages(corpus([(1, text)]), model).collect()
    assert [
        (text[span.start : span.end], span.lang) for span in row.spans
    ] == expected_spans
    assert (row.lang_pred, row.score) == ("north", pytest.approx(601 / 617, abs=0.01))


def reference_chain_marginals(scores, transitions):
    """Compute the marginals of a single chain with sequential forward-backward in log space."""
    forward = scores.astype(float)
    backward = np.zeros(scores.shape)
    for i in range(1, len(scores)):
        forward[i] += np.logaddexp.reduce(forward[i - 1][:, None] + transitions, axis=0)
        backward[-i - 1] = np.logaddexp.reduce(
            transitions + scores[-i] + backward[-i], axis=1
        )
    logits = forward + backward
    return np.exp(logits - np.logaddexp.reduce(logits, axis=1, keepdims=True))


def test_evidence_propagates_across_blocks():
    scores = np.zeros((2000, 2))
    transitions = 12 * np.eye(2)
    scores[0, 1], scores[-1, 0] = 5, 1
    marginals, _ = forward_backward(scores, transitions, np.array([0, 2000]))
    assert (
        marginals == pytest.approx(reference_chain_marginals(scores, transitions))
        and marginals[1500, 1] > 0.9
    )


def test_scores_long_text_as_single_chain(corpus, model):
    text = " ".join(
        f"{generate_text(n, 60 + n, lang)} {'um ' * 30}"
        for n in range(32)
        for lang in SYLLABLES
    )
    words = Words.folded([text], fold_letter)
    expected = reference_chain_marginals(model.scores(words), model.transitions)
    assert len(expected) > 10_000 and model.marginals(words) == pytest.approx(
        expected, abs=1e-9
    )
    [row] = identify_languages(corpus([(1, text)]), model).collect()
    assert row.score == pytest.approx(expected.mean(axis=0).max(), abs=1e-8)
    assert len(row.spans) == 1 + np.count_nonzero(np.diff(expected.argmax(axis=1)))


def test_breaks_language_ties_alphabetically(corpus, model):
    uniform_model = replace(
        model, weights=0 * model.weights, transitions=0 * model.transitions
    )
    assert identify_languages(corpus([(1, "any text")]), uniform_model).first()[
        1:3
    ] == ("east", pytest.approx(1 / 3))


def test_many_empty_and_duplicate_rows_do_not_affect_model(spark, corpus, model):
    text_expr = f"if(id % 2 = 0, '', '{TRAINING_ROWS[0][1]}') AS text"
    extra_documents = spark.range(60_000).selectExpr(
        "id AS doc_id", text_expr, "'north' AS lang"
    )
    retrained = fit_language_model(
        corpus(TRAINING_ROWS, LABELLED_SCHEMA)
        .select(extra_documents.columns)
        .union(extra_documents)
    )
    assert (
        retrained.languages == model.languages
        and (retrained.weights == model.weights).all()
    )


def test_lexicon_includes_words_from_start_and_end_of_text(corpus):
    rows = [(1, f"{'alpha ' * 5}{generate_text(1, 5000)}{' omega' * 5}", "north")]
    lexicon = fit_language_model(
        corpus(rows, LABELLED_SCHEMA), bytes_per_language=100, steps_per_language=1
    ).lexicon
    assert np.isin(Words.folded(["alpha omega"], fold_letter).hashes(), lexicon).all()


def test_handles_edge_case_rows(corpus, model):
    long_text = f"{generate_text(1, 60_000, 'south')} {'ж' * 50_000} {generate_text(2, 140_000, 'east')}"
    rows = [(1, None), (2, ""), (3, "12 + 3 \u0301"), *[(None, long_text)] * 2]
    result = identify_languages(corpus(rows), model).selectExpr(
        "doc_id", "lang_pred", "round(score, 2)", "size(spans)"
    )
    assert_rows_equal(
        result,
        [*((n, "und", 0.0, 0) for n in (1, 2, 3)), *[(None, "east", 0.7, 2)] * 2],
    )
    assert_rows_equal(identify_languages(corpus([]), model), [])


def test_model_is_independent_of_ids_and_row_order(corpus, model):
    retrained = fit_language_model(
        corpus([(0, *row[1:]) for row in reversed(TRAINING_ROWS)], LABELLED_SCHEMA)
    )
    assert (retrained.weights == model.weights).all() and (
        retrained.transitions == model.transitions
    ).all()


def test_predicts_undetermined_without_training_data(corpus):
    empty_model = fit_language_model(corpus([], LABELLED_SCHEMA))
    assert_rows_equal(
        identify_languages(corpus([(1, "text")]), empty_model), [(1, "und", 0.0, [])]
    )
