"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from oresift.llm import jaccard_join
from oresift.llm.components import find_connected_components
from oresift.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from oresift.llm.shingle_sets import ShingleOrder, sketch_cells
from tests.comparison import assert_rows_equal
from tests.llm.made_up import apply_random_edits, generate_text, words


def make_rows():
    """Build rows with clusters of varying similarity, a chain with disjoint ends, threshold pairs and edge cases."""
    chain = words("chain", 200)
    line = words("line", 23)
    long_text = generate_text("long", 150_000)
    texts = [
        " ".join(apply_random_edits(words(size, size), n % 9, n))
        for size in (12, 60, 200)
        for n in range(40)
    ]
    texts += [" ".join(chain[start : start + 60]) for start in range(0, 100, 4)]
    texts += [
        " ".join(line),
        " ".join(line[:20]),
        generate_text(1, 24),
        generate_text(1, 20),
        long_text,
        f"{long_text} more",
    ]
    texts += [
        None,
        "",
        " \t",
        " \t",
        "one two",
        " ONE\x0btwo\n",
        "one\u00a0two",
        "É",
        "é",
        "a a a a",
        "a " * 50,
    ]
    random.Random(1).shuffle(texts)
    return [
        *enumerate(texts),
        *[(900, generate_text(2, 30))] * 2,
        (900, generate_text(3, 30)),
        (None, generate_text(3, 31)),
        (None, "no id"),
    ]


ROWS = make_rows()


def brute_force_jaccard_join(rows, shingle_size=4, threshold_percent=85):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    clusters = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            merged = clusters[i] | clusters[j]
            clusters = [
                merged if index in merged else members
                for index, members in enumerate(clusters)
            ]
    cluster_doc_ids = [
        [rows[index][0] for index in members if rows[index][0] is not None]
        for members in clusters
    ]
    return [
        (row[0], len(shingles), min(doc_ids, default=None))
        for row, shingles, doc_ids in zip(rows, shingle_sets, cluster_doc_ids)
    ]


@pytest.mark.parametrize(
    "layout",
    [{}, {"crowd": 1000}, {"crowd": 1, "tile_shingles": 3000, "sketch_bits": 12}],
    ids=["as in production", "all by pairs", "all by small tiles"],
)
def test_clusters_match_brute_force(corpus, layout):
    rows = [row for row in ROWS if len(row[1] or "") < 10_000] if layout else ROWS
    assert_rows_equal(
        find_near_duplicate_clusters(corpus(rows), JoinSettings(4, 0.85, **layout)),
        brute_force_jaccard_join(rows),
    )


def test_prefix_extends_over_rare_tokens_and_stops_at_frequent_tokens():
    shingles = np.random.default_rng(1).integers(1 << 64, size=100, dtype=np.uint64)
    counts = np.zeros(1 << 16, np.uint32)
    tokens, min_matches = ShingleOrder(counts).prefix(shingles, Fraction(4, 5))
    assert min_matches > 3 and len(tokens) == 20 + min_matches
    counts[sketch_cells(shingles[23:], len(counts))] = 50_000
    assert ShingleOrder(counts).prefix(shingles, Fraction(4, 5))[1] == 3


@pytest.fixture
def sent(monkeypatch):
    """Record the number of texts sent to tiles in each verification pass."""
    counts, original_verify = [], jaccard_join._verify
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda *args: counts.append(args[0].count()) or original_verify(*args),
    )
    return counts


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(corpus, sent):
    base = generate_text(1, 100)
    documents = corpus((n, f"{base} {n}") for n in range(3000))
    result = find_near_duplicate_clusters(documents, JoinSettings(tile_shingles=20_000))
    assert_rows_equal(result.groupBy("component_id").count(), [(0, 3000)])
    assert sum(sent) <= 4 * 3000


def test_large_group_just_below_threshold_skips_verification(corpus, sent):
    passage = generate_text("passage", 100)
    documents = corpus(
        (n, f"{passage} own{n} {generate_text(n, 13)}") for n in range(3000)
    )
    result = find_near_duplicate_clusters(documents, JoinSettings(tile_shingles=20_000))
    assert result.filter("component_id = doc_id").count() == 3000
    assert sum(sent) == 0


def test_star_shaped_cluster_avoids_all_pairs_verification(corpus, sent):
    passage = generate_text("passage", 100)
    documents = corpus(
        [
            (3000, passage),
            *(
                (n, f"{passage} own{n} {generate_text(n, 13 + n % 8)}")
                for n in range(3000)
            ),
        ]
    )
    result = find_near_duplicate_clusters(documents, JoinSettings(tile_shingles=20_000))
    assert_rows_equal(result.groupBy("component_id").count(), [(0, 3001)])
    assert sum(sent) <= 4 * 3000


@pytest.mark.parametrize(("percent", "crowd"), [(85, 3), (60, 1)])
def test_clusters_with_partially_shared_passages_match_brute_force(
    corpus, percent, crowd
):
    rng, rows = random.Random(percent), []
    for doc_id in range(400):
        size = rng.choice([12, 40, 90])
        edit_budget = size * (100 - percent) // percent
        common_words = words(f"passage{size}", size)[
            rng.randint(0, edit_budget) : size - rng.randint(0, edit_budget // 2)
        ]
        rare_words = words(f"rare{rng.randrange(150)}", rng.randint(0, 2 * edit_budget))
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        *common_words,
                        *rare_words,
                        *words(doc_id, rng.randint(0, edit_budget)),
                        f"end{doc_id}",
                    ]
                ),
            )
        )
    settings = JoinSettings(4, percent / 100, crowd=crowd, tile_shingles=2500)
    assert_rows_equal(
        find_near_duplicate_clusters(corpus(rows), settings),
        brute_force_jaccard_join(rows, 4, percent),
    )


def make_overlapping_documents(n_documents, n_passages, lengths=(50,)):
    rng = random.Random(n_passages)
    passages = [
        generate_text(f"stock{n}", rng.choice(lengths)) for n in range(n_passages)
    ]
    return [(n, " ".join(rng.sample(passages, 6))) for n in range(n_documents)]


def test_overlapping_documents_are_pruned_before_tile_verification(corpus, sent):
    rows = make_overlapping_documents(4000, 40)
    rows_by_word_set = {}
    for row in rows:
        rows_by_word_set.setdefault(frozenset(row[1].split()), []).append(row)
    expected = [
        assignment
        for group in rows_by_word_set.values()
        for assignment in brute_force_jaccard_join(group)
    ]
    assert any(doc_id != component for doc_id, _, component in expected)
    assert_rows_equal(
        find_near_duplicate_clusters(corpus(rows), JoinSettings(4, 0.85)), expected
    )
    assert sum(sent) < len(rows)


def test_clusters_match_brute_force_after_regrouping(corpus, monkeypatch):
    regroup_calls = []
    original_regroup = jaccard_join.regroup
    monkeypatch.setattr(
        jaccard_join,
        "regroup",
        lambda *args: regroup_calls.append(args) or original_regroup(*args),
    )
    rows = [
        (n, " ".join(apply_random_edits(text.split(), n % 3 // 2, n)))
        for n, text in make_overlapping_documents(300, 14, (6, 30, 60))
    ]
    expected = brute_force_jaccard_join(rows, 4, 80)
    assert_rows_equal(
        find_near_duplicate_clusters(
            corpus(rows), JoinSettings(4, 0.8, crowd=2, tile_shingles=20_000)
        ),
        expected,
    )
    assert regroup_calls and 100 < len({component for *_, component in expected}) < 295


def test_keeps_one_row_per_cluster(corpus):
    text = generate_text(1, 50)
    expected = [
        (1, f"{text} x"),
        (1, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (5, None),
        (6, ""),
    ]
    documents = corpus([(2, text), (None, text), expected[0], expected[2], *expected])
    assert_rows_equal(drop_near_duplicates(documents), corpus(expected).collect())


def test_empty_input_returns_no_rows(corpus):
    assert_rows_equal(find_near_duplicate_clusters(corpus([])), [])


def test_long_path_forms_single_connected_component(table):
    nodes = random.Random(2).sample(range(100), 100)
    edges = table(
        [sorted(pair, reverse=True) for pair in itertools.pairwise(nodes)],
        "node long, root long",
    )
    assert_rows_equal(
        find_connected_components(edges), [(node, 0) for node in range(1, 100)]
    )
