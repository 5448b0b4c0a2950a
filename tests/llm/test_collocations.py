"""Test the phrase graph and collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from oresift.llm import de_bruijn
from oresift.llm.collocations import mine_collocations, score_collocations
from oresift.llm.de_bruijn import PhraseGraph, build_phrase_graph
from oresift.llm.word_edges import PACKED_SCHEMA, Edges, pack_edges, sum_flows
from tests.comparison import assert_rows_equal

SCHEMA = "lang string, text string"
BOILERPLATE = "all rights to these lines are Reserved"


def generate_punctuated_text(seed, n_words):
    rng = random.Random(seed)
    words = rng.choices(
        [
            "a",
            "A",
            "b",
            "É",
            "é",
            "x y",
            "🙂",
            "\uffff",
            "new york",
            "in spite of",
            BOILERPLATE,
        ],
        k=n_words,
    )
    return "".join(
        word
        + rng.choice([*" " * 12, "\t", "  ", ". ", ",", "\n", "\r\n", "\x0b", "?!"])
        for word in words
    )


DOCUMENTS = [
    *(
        (lang, generate_punctuated_text(n, 60))
        for n in range(6)
        for lang in ("en", None, "und", "two words")
    ),
    *[("en", "only ever in copies")] * 5,
    ("en", "ha " * 40),
    ("long", generate_punctuated_text("long", 20_000)),
    ("mute", " .. "),
    ("mute", ""),
    (None, None),
]


def iter_ngrams(words, sizes):
    return (
        words[start : start + size]
        for size in sizes
        for start in range(len(words) - size + 1)
    )


def count_phrases(documents, max_words):
    counts = Counter()
    for lang, text in documents:
        for segment in re.split(
            "[.,;:!?\x0a-\x0d]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts.update(
                (lang or "und", *ngram)
                for ngram in iter_ngrams(words, range(1, max_words + 1))
            )
            counts[(lang or "und",)] += len(words)
    return counts


def expected_collocations(documents, max_words, min_count, top):
    counts = count_phrases(documents, max_words)
    by_lang = {}
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= min_count
    }
    max_superphrase_counts = Counter()
    for (lang, *words), count in candidates.items():
        for ngram in iter_ngrams(words, range(2, len(words))):
            max_superphrase_counts[(lang, *ngram)] = max(
                max_superphrase_counts[(lang, *ngram)], count
            )
    for (lang, *words), count in candidates.items():
        splits = [
            (k, counts[(lang, *words[:k])], counts[(lang, *words[k:])])
            for k in range(1, len(words))
        ]
        score, k, left, right = min(
            (2_000_000 * count // (left + right), k, left, right)
            for k, left, right in splits
        )
        if 100 * max_superphrase_counts[(lang, *words)] < 80 * count:
            by_lang.setdefault(lang, []).append(
                (" ".join(words), count, left, right, counts[(lang,)], score, k)
            )
    ranked = {
        lang: sorted(rows, key=lambda row: (-row[5], -row[1], row[0].encode()))
        for lang, rows in by_lang.items()
    }
    return [
        (lang, rank, *row)
        for lang, rows in ranked.items()
        for rank, row in enumerate(rows[:top], 1)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text("aAb\0É   .\t\n", max_size=60), min_size=1, max_size=3),
        min_size=1,
        max_size=3,
    ),
    st.integers(2, 8),
    st.integers(1, 3),
    st.integers(1, 9),
)
def test_flows_sum_to_phrase_counts_for_any_shard_boundaries(
    spark, batches, max_words, min_count, stride
):
    schema = to_arrow_schema(StructType.fromDDL(PACKED_SCHEMA))
    texts = [text for batch in batches for text in batch]
    boundaries = np.unique(
        Edges.of("en", [text.encode() for text in texts], max_words).keys
    )[::stride]
    packed = (
        pack_edges("en", [text.encode() for text in batch], max_words, boundaries)
        for batch in batches
    )
    packed, flows = (
        pa.concat_tables(pa.table(list(columns), schema=schema) for columns in packed),
        Counter(),
    )
    for block in set(packed["block"].to_pylist()):
        for columns in sum_flows(
            "en",
            packed.filter(packed["block"].to_numpy() == block),
            max_words,
            min_count,
        ):
            for phrase, count in zip(
                pa.array(columns[2]).cast(pa.string()).to_pylist(), columns[3]
            ):
                flows[phrase] += count
    counts = count_phrases([("en", text) for text in texts], max_words)
    expected = {
        " ".join(words): count
        for (_, *words), count in counts.items()
        if count >= min_count
    }
    assert {
        phrase: count for phrase, count in flows.items() if count >= min_count
    } == expected


@pytest.mark.parametrize(
    ("max_words", "min_count", "top", "shard_edges"),
    [(4, 4, None, 9000), (2, 1, 12, 800_000)],
)
def test_collocations_match_brute_force(corpus, max_words, min_count, top, shard_edges):
    documents = corpus(DOCUMENTS, SCHEMA).repartition(3)
    result = mine_collocations(
        documents,
        max_words=max_words,
        min_count=min_count,
        top=top,
        shard_edges=shard_edges,
    )
    assert_rows_equal(
        result, expected_collocations(DOCUMENTS, max_words, min_count, top)
    )


def test_unary_paths_are_maximal_and_end_at_flow_changes(corpus):
    long_phrase = " ".join(f"w{n}" for n in range(500))
    texts = [f"start{n} {long_phrase} end{n}. {BOILERPLATE}" for n in range(6)] + [
        "to these lines",
        "la la la la la la",
    ]
    documents = corpus([("en", text) for text in texts], SCHEMA).repartition(3)
    graph = build_phrase_graph(documents, min_count=3, shard_edges=600)
    expected_paths = [
        (long_phrase, 6),
        ("all rights to these lines", 6),
        ("to these lines are reserved", 6),
        ("la la la la", 3),
    ]
    assert_rows_equal(graph.paths.drop("lang"), expected_paths)
    endpoints = ["w0 w1 w2", "w497 w498 w499", "all rights to", "lines are reserved"]
    expected_nodes = [
        ("to these lines", 7),
        ("la la la", 4),
        *((endpoint, 6) for endpoint in endpoints),
    ]
    assert_rows_equal(
        graph.nodes.where("size = 3").select("phrase", "count"), expected_nodes
    )


def test_skewed_bigram_prefix_is_distributed_across_shards(table):
    texts = [" ".join(f"of the w{n}x{i}" for i in range(100)) for n in range(200)]
    boundaries = de_bruijn._sample_shard_boundaries(
        table([("en", text) for text in texts], SCHEMA), 4, 3000
    )
    keys = Edges.of("en", [text.encode() for text in texts], 4).keys
    assert np.bincount(np.searchsorted(boundaries, keys, "right")).max() < 7000


def test_scores_are_exact_beyond_64_bits(table):
    count = 4 * 10**18 + 1
    left = 9 * 10**18
    right = 7 * 10**18
    nodes = [("en", 1, "x", left), ("en", 1, "y", right), ("en", 2, "x y", count)]
    nodes = table(nodes, "lang string, size int, phrase string, count bigint")
    scored = score_collocations(
        PhraseGraph(nodes.drop("size").limit(0), nodes, nodes, 3, 1), Fraction(80, 100)
    )
    assert_rows_equal(
        scored.select("phrase", "score"), [("x y", 2_000_000 * count // (left + right))]
    )


def test_empty_corpus_returns_no_rows(corpus):
    assert mine_collocations(corpus([], SCHEMA)).isEmpty()
