"""Test tokenization and sequence packing for lossless round trips and packing efficiency."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from oresift.llm.linear_grouping import (
    assign_bins,
    solve_configuration_lp,
    round_up_lengths,
)
from oresift.llm.packing import assemble_sequences, pack_pieces
from oresift.llm.queries import TOKENIZER
from oresift.llm.tokenization import tokenize_into_pieces, resolve_tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm.made_up import generate_text

FRAGMENTS = [
    *"aZé1.,'!<\n\t\r\x00\x1c\x85\u00a0\u2003\u3000ж中🙂",
    "'s",
    "'ll",
    " ",
    " ",
    " ",
    "the",
    "<|endoftext|>",
]


def expected_pieces(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


@pytest.mark.parametrize("name", [TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(corpus, name):
    rng = np.random.default_rng(1)
    rows = [
        (n, "".join(FRAGMENTS[i] for i in rng.integers(len(FRAGMENTS), size=n % 40)))
        for n in range(3000)
    ]
    rows += [
        (None, None),
        (1, ""),
        *[(2, " a" * 2047)] * 2,
        (3, " a" * 2048),
        (4, generate_text(1, 50_000)),
    ]
    assert_rows_equal(
        tokenize_into_pieces(corpus(rows), resolve_tokenizer_path(name)),
        expected_pieces(rows, name, 2048),
    )


def test_lengths_are_rounded_up_in_groups_of_equal_size():
    sizes, demands = round_up_lengths(np.array([5, 9, 1, 7, 3, 8, 2, 6]), 3)
    assert (sizes.tolist(), demands.tolist()) == ([2, 6, 9], [2, 3, 3])


def test_configuration_lp_is_optimal_where_best_fit_is_not():
    sizes = np.array([23, 26, 27, 51])
    demands = np.array([120, 60, 60, 60])
    configurations, bin_counts = solve_configuration_lp(sizes, demands, 100)
    assert bin_counts @ configurations == pytest.approx(
        demands
    ) and bin_counts.sum() == pytest.approx(90)
    lengths = np.repeat(sizes, demands)
    assert (
        assign_bins(lengths, 100, 5, 0.2).max() + 1 == 90
        and assign_bins(lengths, 100, 5, 1).max() + 1 == 110
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=200), st.integers(1, 12))
def test_no_bin_exceeds_capacity(lengths, n_groups):
    loads = np.bincount(assign_bins(np.array(lengths), 60, n_groups, 0.25), lengths)
    assert loads.max() <= 60 and len(loads) <= 2 * sum(lengths) / 60 + n_groups


def test_packing_is_near_optimal_contiguous_and_lossless(corpus):
    sizes = np.random.default_rng(2).lognormal(2, 1, 900).astype(int)
    rows = [(n, generate_text(n, size)) for n, size in enumerate(sizes)] + [
        (None, "a row that is a third of all")
    ] * 450
    pieces_df = tokenize_into_pieces(
        corpus(rows), resolve_tokenizer_path(TOKENIZER), capacity=128
    )
    packed_df = pack_pieces(pieces_df, capacity=128, shard_pieces=500)
    pieces = packed_df.orderBy("offset").collect()
    sequences = defaultdict(bytes)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), expected_pieces(rows, TOKENIZER, 128)
    )
    for piece in pieces:
        assert (
            len(sequences[piece.sequence_id])
            == 4 * piece.offset
            <= 4 * (128 - piece.length)
        )
        sequences[piece.sequence_id] += piece.ids
    assert len(sequences) <= math.ceil(sum(piece.length for piece in pieces) / 128) + 4
    assert_rows_equal(
        assemble_sequences(packed_df).select("sequence_id", "ids"), sequences.items()
    )


def test_packing_handles_edge_case_lengths_column_collisions_and_empty_input(corpus):
    pieces_df = corpus([(None, 7), (2048, 7)], "length int, offset int")
    assert_rows_equal(
        pack_pieces(pieces_df).select("length", "offset", "shard"),
        [(None, 0, "clash"), (2048, 0, "clash")],
    )
    assert_rows_equal(
        pack_pieces(
            tokenize_into_pieces(corpus([]), resolve_tokenizer_path(TOKENIZER))
        ),
        [],
    )
    with pytest.raises(ValueError, match="not within"):
        pack_pieces(pieces_df, capacity=100)
