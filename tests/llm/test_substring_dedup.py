"""Test substring deduplication against brute-force window counts and suffix arrays against a naive sort."""

import itertools
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from oresift.llm import substring_dedup
from oresift.llm.segments import split_into_segments
from oresift.llm.substring_dedup import remove_repeated_substrings
from oresift.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.comparison import assert_rows_equal
from tests.llm.made_up import apply_random_edits, generate_text, words

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 1, 2, 255]), min_size=1, max_size=150
).map(bytes)


def reference_substring_dedup(rows, window_size):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(text[offset : offset + window_size])
        for _, text in encoded_rows
        for offset in range(len(text) - window_size + 1)
    )
    for doc_id, text in encoded_rows:
        duplicate_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - window_size + 1):
            if window_counts[hash(text[offset : offset + window_size])] > 1:
                duplicate_mask[offset : offset + window_size] = True
        spans = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        yield doc_id, len(text), [
            Row(start=start, end=end) for start, end in spans
        ], bytes(itertools.compress(text, ~duplicate_mask))


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.sampled_from([1, 3, 20, 200]))
def test_suffixes_are_sorted_to_requested_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffixes) == list(range(len(text))) and padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in itertools.pairwise(prefixes)
    ]
    assert compute_lcp_array(data, suffixes, depth).tolist() == expected_lcp


def test_oversized_tie_group_is_sorted_in_multiple_passes():
    text = b"".join(b"a" * length + b"b" for length in range(150, 450, 3))
    prefixes = [
        text[start : start + 400]
        for start in build_suffix_array(np.frombuffer(text, np.uint8), 400)
    ]
    assert prefixes == sorted(prefixes)


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES | st.just(b""), max_size=5), st.integers(1, 6))
def test_each_window_maps_to_one_segment_with_content_defined_key(texts, anchor_size):
    key_by_window, window_positions = {}, []
    for text_index, start, n_bytes, key, _ in zip(
        *split_into_segments(texts, 6, anchor_size)
    ):
        for offset in range(start, start + n_bytes - 5):
            window_positions.append((text_index, offset))
            assert (
                key_by_window.setdefault(texts[text_index][offset : offset + 6], key)
                == key
            )
    assert window_positions == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 5)
    ]


def test_edge_case_rows_match_reference(corpus):
    at_threshold = generate_text(1, 99)[:400]
    below_threshold = generate_text(2, 99)[:399]
    repeated_text = generate_text(3, 80)
    long_text = generate_text(4, 150_000)
    rows = [
        (1, f"<{at_threshold}>{below_threshold}."),
        (1, f"[{at_threshold}]{below_threshold}!"),
        (2, f"{repeated_text}|{generate_text(5, 9)}#{repeated_text}"),
        (3, "x" * 400),
        (4, "y" * 401),
        (5, f"{generate_text(6, 70)} {'tick tock ' * 700}{generate_text(7, 70)}"),
        *(
            (doc_id, f"{generate_text(8, 60, 'east')}{last_char}")
            for doc_id, last_char in ((6, "ж"), (7, "з"))
        ),
        (8, generate_text(9, 99)[:300]),
        (9, generate_text(9, 99)[300:600]),
        (10, generate_text(9, 99)),
        *[(11, generate_text(10, 70))] * 3,
        (12, long_text),
        (None, long_text[65_300:66_000] + long_text[-500:]),
        (13, None),
        (14, ""),
    ]
    assert_rows_equal(
        remove_repeated_substrings(corpus(rows)), reference_substring_dedup(rows, 400)
    )


def test_hot_keys_are_split_without_changing_the_result(corpus, monkeypatch):
    shared_passage = generate_text(1, 12)
    base_words = words(2, 40)
    rows = [
        (n, f"{generate_text(n, 8)} {shared_passage} {generate_text(n + 1000, 8)}")
        for n in range(3, 200)
    ]
    rows += [
        (200 + n, " ".join(apply_random_edits(base_words, 3, n))) for n in range(60)
    ]
    rows += [
        (
            300 + n,
            f"{generate_text(n + 2000, 2)} {'over and ' * (3 + n)}{generate_text(n + 3000, 2)}",
        )
        for n in range(40)
    ]
    anchor_sizes = []
    original_split = substring_dedup._split
    monkeypatch.setattr(
        substring_dedup,
        "_split",
        lambda *args: anchor_sizes.append(args[-1]) or original_split(*args),
    )
    assert_rows_equal(
        remove_repeated_substrings(corpus(rows), min_bytes=40, shard_bytes=400),
        reference_substring_dedup(rows, 40),
    )
    assert anchor_sizes[-1] == 40


@pytest.mark.parametrize("rows", [[], [(1, "short")]], ids=["no rows", "no window"])
def test_removes_nothing_from_empty_or_short_input(corpus, rows):
    assert_rows_equal(
        remove_repeated_substrings(corpus(rows)), reference_substring_dedup(rows, 400)
    )
