"""Test Order MinHash against a reference implementation and check its sensitivity to edits and reordering."""

from collections import Counter

import pytest
import xxhash

from oresift.llm.order_minhash import (
    CHARACTER_PATTERN,
    SignatureSettings,
    signature_to_hex,
    signature_similarity,
    with_signature,
)
from oresift.runtime import materialize
from tests.llm.made_up import apply_random_edits, generate_text, words


def spark_hash(*parts):
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return state >> 32


def hash_kmers(tokens, kmer_size):
    ends = range(max(len(tokens) + kmer_size - 1, 1))
    return [
        spark_hash(*map(str.encode, tokens[max(end + 1 - kmer_size, 0) : end + 1]))
        for end in ends
    ]


def reference_ordered_tuples(text, settings):
    tokens = (text or "").split()
    occurrences = Counter()
    hash_ring = []
    kmers = hash_kmers(tokens, settings.kmer_size)
    sampled_ends = sorted(
        sorted(range(len(kmers)), key=lambda end: kmers[end] ^ 2**31)[
            : settings.spelled_kmers
        ]
    )
    sampled_text = " ".join(tokens[end] for end in sampled_ends if end < len(tokens))
    for end, kmer in enumerate(kmers + hash_kmers(sampled_text, settings.kmer_size)):
        hash_ring.append(
            (
                spark_hash(
                    (kmer << 32).to_bytes(8, "little"),
                    occurrences[kmer].to_bytes(4, "little"),
                ),
                end,
            )
        )
        occurrences[kmer] += 1
    for i in range(settings.n_entries):
        rotated = sorted(
            hash_ring,
            key=lambda point: (
                (point[0] - i * (2**32 // settings.n_entries)) % 2**32,
                point,
            ),
        )
        smallest = (rotated[: settings.tuple_size] * settings.tuple_size)[
            : settings.tuple_size
        ]
        yield tuple(
            hash_value for hash_value, _ in sorted(smallest, key=lambda point: point[1])
        )


def compute_signatures(corpus, texts, settings=SignatureSettings()):
    return [
        row.signature
        for row in with_signature(corpus(enumerate(texts)), settings=settings).collect()
    ]


def share_equal(one, other):
    return sum(a == b for a, b in zip(one, other, strict=True)) / len(one)


@pytest.mark.parametrize(
    "settings",
    [SignatureSettings(), SignatureSettings(n_entries=10, tuple_size=3, kmer_size=1)],
)
def test_signature_entries_map_one_to_one_to_reference_tuples(corpus, settings):
    base_words = words(1, 200)
    texts = [
        None,
        "",
        " \n",
        "one",
        "a b " * 300,
        "a b " * 200,
        *(" ".join(apply_random_edits(base_words, n, n)) for n in range(8)),
    ]
    pairs = {
        pair
        for text, signature in zip(texts, compute_signatures(corpus, texts, settings))
        for pair in zip(
            signature, reference_ordered_tuples(text, settings), strict=True
        )
    }
    assert (
        len(pairs)
        == len({entry for entry, _ in pairs})
        == len({kmers for _, kmers in pairs})
    )


def test_similarity_decreases_with_edits_and_reordering(corpus):
    base_words = words(2, 3000)
    texts = [
        " ".join(apply_random_edits(base_words, n_edits, 1)) for n_edits in (0, 30, 300)
    ]
    texts += [" ".join(base_words[1500:] + base_words[:1500]), generate_text(3, 3000)]
    original, *others = compute_signatures(
        corpus, texts, SignatureSettings(n_entries=512)
    )
    few_edits, many_edits, swapped, unrelated = (
        share_equal(original, other) for other in others
    )
    assert (
        1 > few_edits > 0.85 > many_edits > 0.4
        and swapped == pytest.approx(0.5, abs=0.1)
        and unrelated < 0.01
    )


def test_suffix_of_long_text_affects_signature(corpus):
    prefix = generate_text(4, 100_000)
    left, right = compute_signatures(
        corpus, [f"{prefix} {generate_text(seed, 30_000)}" for seed in (5, 6)]
    )
    assert 0.15 < share_equal(left, right) < 0.65


def test_signature_has_no_positional_bias(corpus):
    header = "the very same first words"
    settings = SignatureSettings(n_entries=256)
    unspaced_texts = [
        header.replace(" ", "_") + "".join(words(seed, 1400)) for seed in (1, 2)
    ]
    assert share_equal(*compute_signatures(corpus, unspaced_texts, settings)) < 0.02
    similarities = []
    for template in ("{} {}", "{1} {0}"):
        signatures = compute_signatures(
            corpus,
            [template.format(header, generate_text(seed, 150)) for seed in range(40)],
            settings,
        )
        similarities.append(sum(map(share_equal, signatures, signatures[1:])) / 39)
    assert max(similarities) < 0.02 and similarities[0] == pytest.approx(
        similarities[1], abs=0.01
    )


def test_unspaced_scripts_and_character_pattern_tokenize_by_character(corpus):
    text = "".join(chr(0x4E00 + n) for n in range(300))
    assert 0.8 < share_equal(*compute_signatures(corpus, [text, text[5:]])) < 1
    word = "".join(words(7, 60))
    char_settings = SignatureSettings(kmer_size=8, symbol=CHARACTER_PATTERN)
    assert (
        0.7
        < share_equal(*compute_signatures(corpus, [word, word[9:]], char_settings))
        < 1
    )


def test_with_signature_preserves_columns_without_shuffles_or_python_udfs(
    corpus, configure
):
    configure({"spark.sql.debug.maxToStringFields": "100"})
    documents_df = materialize(corpus([(None, "same"), (None, "same")]), "documents")
    signatures_df = with_signature(documents_df)
    assert sorted(signatures_df.columns) == sorted(documents_df.columns)
    [(hex_signature, similarity)] = (
        signatures_df.select(
            signature_to_hex("signature"),
            signature_similarity("signature", "signature"),
        )
        .distinct()
        .collect()
    )
    assert len(bytes.fromhex(hex_signature)) == 256 and similarity == 1
    plan = signatures_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 2 and not any(
        node in plan for node in ("Exchange", "Python", "Arrow")
    )
    assert with_signature(corpus([])).count() == 0
