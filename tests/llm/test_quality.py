"""Test quality scoring on synthetic prose and junk for held-out accuracy and agreement with a reference k-NN vote."""

import numpy as np
import pytest

from oresift.llm.quality import SHARPNESS, fit_quality_model, score_quality, count_terms
from tests.comparison import assert_rows_equal
from tests.llm.made_up import words

LABELS_SCHEMA = "doc_id bigint, quality int"

JUNK_GENERATORS = [
    lambda tokens: " | ".join(tokens),
    lambda tokens: "!! ".join(tokens).upper(),
    lambda tokens: " ".join(token for token in tokens[:4] for _ in tokens[::4]),
]


def make_labelled_example(seed):
    tokens = words(seed, 20 + seed % 90)
    return (
        (JUNK_GENERATORS[seed % 3](tokens), 0)
        if seed % 4 == 0
        else (f"{' '.join(tokens).capitalize()}.", 1)
    )


@pytest.fixture(scope="module")
def model(corpus):
    documents_df = corpus(
        [
            *((n, make_labelled_example(n)[0]) for n in range(400)),
            (1, "zzz repeated id"),
            (None, "x"),
            (400, None),
        ]
    )
    labels = [
        *((n, make_labelled_example(n)[1]) for n in range(401)),
        (1, 1),
        (2, None),
        (None, 1),
        (999, 0),
    ]
    return fit_quality_model(
        documents_df, corpus(labels, LABELS_SCHEMA), max_examples=300
    )


def test_held_out_texts_are_scored_by_nearest_neighbors(corpus, model):
    held_out = {doc_id: make_labelled_example(doc_id) for doc_id in range(1000, 1300)}
    scores = dict(
        score_quality(
            corpus((n, text) for n, (text, _) in held_out.items()),
            model,
            n_neighbors=30,
        ).collect()
    )
    assert len(model.labels) == 300 and all(
        round(scores[n]) == label for n, (_, label) in held_out.items()
    )
    for doc_id, (text, _) in held_out.items():
        vector = np.sqrt(count_terms([text])[0]) @ model.projection
        neighbors = sorted(
            zip(model.vectors @ vector / np.linalg.norm(vector), model.labels)
        )[-30:]
        similarities, labels = np.transpose(neighbors)
        assert scores[doc_id] == pytest.approx(
            np.average(labels, weights=similarities**SHARPNESS), abs=1e-6
        )


def test_scoring_handles_edge_case_rows(corpus, model):
    junk_after_prose = (
        f"{' '.join(words(1, 2000))} {JUNK_GENERATORS[1](words(2, 150_000))}"
    )
    rows = [
        (1, None),
        (2, ""),
        (None, junk_after_prose),
        *[(3, make_labelled_example(5)[0])] * 2,
    ]
    prior = float(model.labels.mean())
    assert_rows_equal(
        score_quality(corpus(rows), model),
        [(1, prior), (2, prior), (None, 0.0), (3, 1.0), (3, 1.0)],
    )
    assert_rows_equal(score_quality(corpus([]), model), [])


def test_tied_neighbors_all_vote_and_untrained_model_scores_one_half(corpus):
    documents_df = corpus((n, "the same") for n in range(4))
    tied_model = fit_quality_model(
        documents_df, corpus([(0, 0), (1, 1), (2, 1), (3, 1)], LABELS_SCHEMA)
    )
    assert_rows_equal(
        score_quality(documents_df, tied_model, n_neighbors=1),
        [(n, 0.75) for n in range(4)],
    )
    untrained_model = fit_quality_model(documents_df, corpus([], LABELS_SCHEMA))
    assert_rows_equal(
        score_quality(documents_df, untrained_model), [(n, 0.5) for n in range(4)]
    )
