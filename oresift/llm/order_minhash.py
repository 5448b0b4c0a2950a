"""Order MinHash signatures (Marcais et al., 2019), whose similarity decreases with the edit distance between texts.

Each k-mer is tagged with its occurrence number, so repeats are distinguished. Each signature entry selects the few
smallest k-mers under one permutation, restores their text order and hashes the resulting tuple. Reordering passages
therefore changes the signature, which plain MinHash cannot detect.

The permutations are rotations of a single hash ring: a text is sorted twice regardless of signature length, and each
entry costs one binary search. Only native column expressions are used, so there is no shuffle and no Python UDF.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.llm.sorted_arrays import count_below
from oresift.llm.words import UNSPACED_SCRIPTS
from oresift.operators.relational import with_columns_no_inline

_UNSPACED_CHAR_RANGES = "".join(
    rf"\x{{{first:X}}}-\x{{{last:X}}}" for first, last in UNSPACED_SCRIPTS
)
# Split very long runs without whitespace into several words, so that one edit does not affect the entire run.
WORD_PATTERN = rf"[^\s{_UNSPACED_CHAR_RANGES}]{{1,24}}|[{_UNSPACED_CHAR_RANGES}]"
CHARACTER_PATTERN = r"(?s)."

# Bit masks for a k-mer packed into a long: its hash is in the upper 32 bits and its position in the lower 32 bits.
_HASH, _POSITION = -(1 << 32), (1 << 32) - 1


@dataclass(frozen=True)
class SignatureSettings:
    """Settings for ``n_entries`` tuples of ``tuple_size`` k-mers, each ``kmer_size`` matches of the ``symbol`` regex.

    To give short texts enough k-mers to tolerate an edit, the last symbols of the ``spelled_kmers`` smallest k-mers
    are also split into character k-mers. These symbols are selected by hash, regardless of position.
    """

    n_entries: int = 64
    tuple_size: int = 2
    kmer_size: int = 2
    symbol: str = WORD_PATTERN
    spelled_kmers: int = 5


def _pack_hash_and_position(hash_value: Column, position: Column) -> Column:
    """Pack a hash and a position into a non-nullable long, so that Spark can sort the values as primitives."""
    return F.coalesce(
        hash_value.bitwiseAND(_HASH).bitwiseOR(position), F.lit(0).cast("long")
    )


def _sorted_kmers(symbols: Column, kmer_size: int) -> Column:
    """Return k-mers sorted by hash, then position. Both ends are padded, so even a short text yields k-mers."""
    positions = F.sequence(
        F.lit(0), F.greatest(F.size(symbols) + kmer_size - 2, F.lit(0))
    )

    def hash_kmer(end: Column) -> Column:
        return _pack_hash_and_position(
            F.xxhash64(*(F.get(symbols, end - i) for i in reversed(range(kmer_size)))),
            end,
        )

    return F.sort_array(F.transform(positions, hash_kmer))


def _min_kmer_characters(symbols: Column, kmers: Column, count: int) -> Column:
    """Return the characters of the last symbol of each of the ``count`` smallest k-mers, in text order."""
    positions = F.sort_array(
        F.transform(
            F.slice(kmers, 1, count),
            lambda kmer: kmer.bitwiseAND(_POSITION).cast("int"),
        )
    )
    joined = F.array_join(
        F.transform(positions, lambda position: F.get(symbols, position)), " "
    )
    return F.regexp_extract_all(joined, F.lit(CHARACTER_PATTERN), 0)


def _append_kmers(kmers: Column, extra_kmers: Column) -> Column:
    """Merge and sort both arrays, shifting the positions of ``extra_kmers`` past the end of the text."""
    shifted = F.transform(
        extra_kmers,
        lambda kmer: _pack_hash_and_position(
            kmer, kmer.bitwiseAND(_POSITION) + F.size(kmers)
        ),
    )
    return F.sort_array(F.concat(kmers, shifted))


def _build_hash_ring(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence number (the count of equal k-mers before it) and sort the result."""

    def hash_with_occurrence(kmer: Column, index: Column) -> Column:
        kmer_hash = kmer.bitwiseAND(_HASH)
        occurrence = F.when(
            F.get(kmers, index - 1) >= kmer_hash, index - count_below(kmers, kmer_hash)
        ).otherwise(0)
        return _pack_hash_and_position(
            F.xxhash64(kmer_hash, occurrence), kmer.bitwiseAND(_POSITION)
        )

    return F.sort_array(F.transform(kmers, hash_with_occurrence))


def _compute_signature(ring: Column, settings: SignatureSettings) -> Column:
    def find_start(entry_index: Column) -> Column:
        return count_below(
            ring,
            F.shiftleft(
                entry_index.cast("long") * ((1 << 32) // settings.n_entries), 32
            ),
        )

    def hash_tuple(start: Column) -> Column:
        min_kmers = F.array(
            *(
                ring[(start + offset) % F.size(ring)]
                for offset in range(settings.tuple_size)
            )
        )
        in_text_order = F.sort_array(
            F.transform(
                min_kmers, lambda k: F.shiftleft(k, 32) + F.shiftrightunsigned(k, 32)
            )
        )
        return F.hash(
            F.transform(in_text_order, lambda kmer: kmer.bitwiseAND(_POSITION))
        )

    return F.transform(
        F.transform(F.sequence(F.lit(0), F.lit(settings.n_entries - 1)), find_start),
        hash_tuple,
    )


def with_signature(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "signature",
    settings: SignatureSettings = SignatureSettings(),
) -> DataFrame:
    """Add the signature of ``text_col`` as the integer array ``output_col``, replacing any column with that name.

    Identical texts, including duplicate rows, get identical signatures. A null text is treated as an empty string.
    Hash ties between k-mers are broken by position. Texts are never truncated. Empty input yields an empty result.
    """
    temp_cols = [f"work_{uuid.uuid4().hex}" for _ in range(5)]
    symbols, kmers, characters, all_kmers, ring = map(F.col, temp_cols)
    expressions = (
        F.regexp_extract_all(
            F.coalesce(F.col(text_col), F.lit("")), F.lit(settings.symbol), 0
        ),
        _sorted_kmers(symbols, settings.kmer_size),
        _min_kmer_characters(symbols, kmers, settings.spelled_kmers),
        _append_kmers(kmers, _sorted_kmers(characters, settings.kmer_size)),
        _build_hash_ring(all_kmers),
    )
    # Each array is referenced twice, so the optimizer does not inline its expression into a lambda.
    for temp_col, expression in zip(temp_cols, expressions):
        df = df.withColumn(temp_col, expression)
    return with_columns_no_inline(
        df.drop(output_col), {output_col: _compute_signature(ring, settings)}
    ).drop(*temp_cols)


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching entries in two signatures, from 0 to 1."""
    return F.size(
        F.filter(
            F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
        )
    ) / F.size(left)


def signature_to_hex(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per entry."""
    digits = F.transform(
        signature,
        lambda entry: F.lpad(F.hex(entry.cast("long").bitwiseAND(_POSITION)), 8, "0"),
    )
    return F.lower(F.array_join(digits, ""))
