"""Test line deduplication against a dictionary-based reference, and the underlying minimal perfect hash."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Row

from oresift.llm.line_dedup import build_line_index, drop_common_lines
from oresift.llm.perfect_hash import CountShard
from tests.comparison import assert_rows_equal
from tests.llm.made_up import generate_text

ROWS = [
    *(
        (n, f"Cookie Notice\n{generate_text(n, 5)}\n\nshared by {n % 13}\n \t")
        for n in range(30)
    ),
    (30, " \x0bcookie NOTICE\r\n\u00a0cookie notice"),
    (31, "ÉTÉ\nonly here\nonly here\nonly here"),
    *((n, "été") for n in (32, 33)),
    (34, None),
    (35, ""),
    (None, "cookie notice\nno id\n"),
    *[(36, "a repeated row")] * 3,
    (37, "\n".join([*map(str, range(60_000)), "x" * 1_200_000, "cookie notice"])),
]


def reference_line_dedup(rows, min_documents):
    def normalize_line(line):
        return line.encode().strip(b" \t\n\x0b\x0c\r").lower()

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_frequencies = Counter(
        key for _, lines in doc_lines for key in set(map(normalize_line, lines)) if key
    )
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if doc_frequencies[normalize_line(line)] < min_documents
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("n_keys", [1, 2, 50_000])
def test_hash_is_minimal_perfect_and_compact(n_keys):
    keys, absent_keys = np.random.default_rng(n_keys).integers(
        1 << 64, size=(2, n_keys, 2), dtype=np.uint64
    )
    keys[-1, 0] = keys[0, 0]
    counts = np.arange(1, n_keys + 1)
    shard = CountShard.from_buffers(CountShard.build(keys, counts).to_buffers())
    assert (
        len(shard.counts) == len(shard.fingerprints) == n_keys
        and 64 * len(shard.bits) <= 4 * n_keys + 128
    )
    assert (shard.lookup(keys) == counts).all() and not shard.lookup(absent_keys).any()


@pytest.mark.parametrize(
    "broadcast_bytes",
    [1 << 20, -1],
    ids=["index sent to the tasks", "probes sent to the shards"],
)
def test_removes_common_lines_from_all_documents(corpus, broadcast_bytes):
    documents = corpus(ROWS)
    index = build_line_index(documents, shard_keys=6)
    assert index.n_shards == 3
    result = drop_common_lines(
        documents,
        min_documents=3,
        carry=["block"],
        index=index,
        broadcast_bytes=broadcast_bytes,
        block_lines=8_000,
    )
    assert_rows_equal(
        result, [(*row, Row(block="clash")) for row in reference_line_dedup(ROWS, 3)]
    )


def test_handles_duplicate_free_and_empty_inputs(corpus):
    assert_rows_equal(drop_common_lines(corpus([(1, "a\nb")])), [(1, "a\nb", 2, 0)])
    assert_rows_equal(drop_common_lines(corpus([])), [])
