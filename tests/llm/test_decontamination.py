"""Test benchmark contamination detection on synthetic data against a dynamic programming edit distance reference."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from oresift.llm.cgk import CGKHasher, find_best_match_end
from oresift.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from tests.comparison import assert_rows_equal
from tests.llm.made_up import apply_random_edits, generate_text, words

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_substring_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row), row.index(min(row))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_substring_edit_distance(
        pattern, text
    )


def test_single_deletion_yields_small_embedding_hamming_distance():
    rng = np.random.default_rng(1)
    tokens = rng.integers(1, 1 << 64, 61, np.uint64)
    embeddings = CGKHasher.draw(60, 200, rng).embed(
        np.array([tokens[:60], np.delete(tokens, 3)])
    )
    assert np.median((embeddings[:, :, 0] != embeddings[:, :, 1]).sum(axis=0)) < 25


def test_high_recall_and_exact_distances_at_edit_limit(corpus):
    items = [words(f"item{n}", 6 + 6 * n) for n in range(10)]
    rows = []
    expected = {}
    for doc_id in range(600):
        item = items[doc_id % 10]
        max_edits = LeakSettings().max_edits(len(item))
        leaked_item = apply_random_edits(item, max_edits + 4 * (doc_id >= 500), doc_id)
        tokens = (
            words(doc_id, doc_id % 7) + leaked_item + words(doc_id + 1000, doc_id % 11)
        )
        rows.append((doc_id, " ".join(tokens)))
        if (
            distance := reference_substring_edit_distance(item, tokens)[0]
        ) <= max_edits:
            expected[doc_id, doc_id % 10] = (len(item), distance)
    leaks = find_leaks(
        corpus(rows), corpus(enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    ).collect()
    actual = {row[:2]: row[2:4] for row in leaks}
    assert (
        actual.items() <= expected.items()
        and len(actual) >= 0.99 * len(expected)
        and len(expected) < 600
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 1500], ids=["one block", "several blocks"]
)
def test_handles_edge_case_documents_and_items(corpus, block_bytes):
    item = generate_text("item", 20)
    line = generate_text("line", 14)
    long_item = words("long", 300)
    filler = generate_text(1, 200_000)
    items = [
        (1, item),
        (1, item),
        (2, f"Question:\n{line}\n{generate_text(2, 12)}"),
        (None, " ".join(long_item)),
    ]
    items += [(3, None), (4, ""), (5, "too short")]
    uppercase_item = item.upper().replace(" ", ",\n")
    excerpt = " ".join(long_item[120:180])
    rows = [
        (1, f"é {uppercase_item}!"),
        *[(2, f"{item} {item}")] * 2,
        (None, line),
        (3, f"{filler} {item}"),
        (4, excerpt),
    ]
    rows += [(9, "Too short!")]
    clean_rows = [
        (5, None),
        (6, ""),
        (1, "tattoo shorts"),
        (7, item[: len(item) // 2]),
        (8, item[len(item) // 2 :]),
    ]
    documents = corpus(rows + clean_rows)
    benchmark = corpus(items, BENCHMARK_SCHEMA)
    assert_rows_equal(
        find_leaks(documents, benchmark, block_bytes=block_bytes).drop("unit"),
        [
            (1, 1, 20, 0, 2, 2 + len(uppercase_item)),
            *[(2, 1, 20, 0, 0, len(item))] * 2,
            (None, 2, 14, 0, 0, len(line)),
            (3, 1, 20, 0, len(filler) + 1, len(filler) + 1 + len(item)),
            (4, None, 60, 0, 0, len(excerpt)),
            (9, 5, 2, 0, 0, 9),
        ],
    )
    assert_rows_equal(
        drop_contaminated(documents, benchmark, block_bytes=block_bytes),
        corpus(clean_rows).collect(),
    )


def generate_cjk_chars(seed, count):
    return [
        chr(0x4E00 + offset)
        for offset in random.Random(seed).choices(range(800), k=count)
    ]


def add_typos(text, n_edits, seed, alphabet):
    rng, characters = random.Random(seed), list(text)
    for position in sorted(
        rng.sample([i for i in range(1, len(text) - 1) if text[i] != " "], n_edits),
        reverse=True,
    ):
        characters[position] = rng.choice(
            ["", rng.choice(alphabet), characters[position] + rng.choice(alphabet)]
        )
    return "".join(characters)


def test_recall_at_edit_limit_for_short_cjk_and_long_items(corpus):
    leak_settings, items, rows = LeakSettings(excerpts=False), [], []
    for n in range(60):
        short_item = generate_text(f"short{n}", 3 + n % 3)
        cjk_item = "".join(generate_cjk_chars(n, 12 + n))
        long_item = words(f"long{n}", 300)
        items += [(n, short_item), (100 + n, cjk_item), (200 + n, " ".join(long_item))]
        misspelled_item = add_typos(
            short_item, leak_settings.max_edits(len(short_item) + 2, 8), n, "abcdefgh"
        )
        rows += [
            (n, f"{generate_text(n, 9)} {misspelled_item}, {generate_text(n + 1, 9)}")
        ]
        rows += [
            (
                100 + n,
                "".join(
                    [
                        *generate_cjk_chars(-n - 1, 30),
                        add_typos(
                            cjk_item, leak_settings.max_edits(12 + n), n, "あいう"
                        ),
                        "。",
                    ]
                ),
            )
        ]
        rows += [
            (200 + n, " ".join(words(n, 11 * n) + apply_random_edits(long_item, 60, n)))
        ]
    leaks = [
        row
        for row in find_leaks(
            corpus(rows), corpus(items, BENCHMARK_SCHEMA), leak_settings
        ).collect()
        if row[0] == row[1]
    ]
    for item_type, unit in enumerate(["character", "word", "word"]):
        assert (
            sum(row.item_id // 100 == item_type and row.unit == unit for row in leaks)
            >= 0.95 * 60
        )
    row = max(leaks)
    assert (row.n_words, row.n_edits) == (
        300,
        reference_substring_edit_distance(
            dict(items)[row[1]].split(), dict(rows)[row[0]].split()
        )[0],
    )


def test_detects_full_verbatim_match_of_every_item(corpus):
    items = [
        "a",
        "7 up",
        "what is the answer",
        "字",
        "这是一个编造的问题吗",
        "???",
        "🙂 🙂",
        "x" * 200,
        generate_text("long", 300),
    ]
    rows = [(n, f"Before: {item} (after)") for n, item in enumerate(items)] + [
        (20, items[-1][:900]),
        (21, ""),
    ]
    leaks = find_leaks(
        corpus(rows),
        corpus(enumerate(items), BENCHMARK_SCHEMA),
        LeakSettings(excerpts=False),
    )
    assert_rows_equal(
        leaks.drop("n_words", "unit"),
        [(n, n, 0, 8, 8 + len(item)) for n, item in enumerate(items)],
    )


def test_empty_inputs_return_no_rows(corpus):
    assert_rows_equal(
        find_leaks(corpus([]), corpus([(1, generate_text(1, 9))], BENCHMARK_SCHEMA)), []
    )
    assert_rows_equal(
        find_leaks(corpus([(1, generate_text(1, 9))]), corpus([], BENCHMARK_SCHEMA)), []
    )
