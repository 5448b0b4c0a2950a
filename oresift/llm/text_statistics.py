"""Word, symbol and repetition counts for text, computed as column expressions in a single pass with no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.operators.relational import with_columns_no_inline

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_marked_chars",
)

SKETCH_COLUMNS = ("least_window", "greatest_window")

REPEAT_WINDOW = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Uppercase letters, digits and punctuation: everything but whitespace, lowercase or caseless letters and their accents.
_MARKED_CHARS_PATTERN = r"[^a-z\x20\x09-\x0D\p{Ll}\p{Lo}\p{Lm}\p{M}]+"


def _window_hashes(word_hashes: Column) -> Column:
    n_windows = F.greatest(F.size(word_hashes) - REPEAT_WINDOW + 1, F.lit(0))
    return F.transform(
        F.slice(word_hashes, 1, n_windows),
        lambda _, start: F.xxhash64(F.slice(word_hashes, start + 1, REPEAT_WINDOW)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable via a one-element array, so Spark does not re-evaluate it per reference."""
    return F.transform(F.array(value), body)[0]


def _filter_duplicates(sorted_array: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements of a sorted array that have the same key as an adjacent element."""
    repeat_indices = F.filter(
        F.sequence(F.lit(1), F.size(sorted_array) - 1),
        lambda i: key(sorted_array[i]) == key(sorted_array[i - 1]),
    )
    duplicate_indices = F.array_union(
        repeat_indices, F.transform(repeat_indices, lambda i: i - 1)
    )
    return F.transform(duplicate_indices, lambda i: sorted_array[i])


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by a repeated window. Only windows with duplicate hashes are compared as strings."""

    def pack_hash_and_start(window_hash: Column, start: Column) -> Column:
        """Pack both into one long. The result is non-nullable, which lets Spark sort the values as primitives."""
        return F.coalesce(
            F.shiftleft(window_hash, 32).bitwiseOR(start), F.lit(0).cast("long")
        )

    def decode_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ").alias("text"),
            start.alias("start"),
        )

    candidates = _let(
        F.sort_array(F.transform(hashes, pack_hash_and_start)),
        lambda arr: _filter_duplicates(arr, lambda x: F.shiftright(x, 32)),
    )
    repeats = _let(
        F.sort_array(F.transform(candidates, decode_window)),
        lambda arr: _filter_duplicates(arr, lambda x: x["text"]),
    )
    positions = F.transform(
        repeats["start"], lambda start: F.sequence(start, start + REPEAT_WINDOW - 1)
    )
    has_repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_repeats, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def compute_text_counts(df: DataFrame, *, sketch: bool = False) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with :data:`COUNT_COLUMNS`.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Of those, ``n_marked_chars``
    are not lowercase or caseless letters, and ``n_symbols`` are one of ``#*$%&|<>``. ``n_lines`` counts the lines that
    contain a word, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by a five-word window that occurs at least twice, including its first occurrence.

    ``sketch`` adds :data:`SKETCH_COLUMNS`, a MinHash sketch of the minimum and maximum window hash (null if there are
    no windows). Two texts match on each column with a probability equal to the Jaccard similarity of their windows.
    """
    text, words, lines, marked_chars = map(F.col, ("text", "words", "lines", "marked"))
    tokenized_df = with_columns_no_inline(
        df,
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
            "marked": F.array_join(
                F.regexp_extract_all(text, F.lit(_MARKED_CHARS_PATTERN), 0), ""
            ),
        },
    )
    hashes = _let(F.transform(words, lambda word: F.xxhash64(word)), _window_hashes)
    hashed_df = with_columns_no_inline(tokenized_df.drop("text"), {"hashes": hashes})
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(marked_chars, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words, F.col("hashes")),
        "n_lines": F.size(lines),
        "n_marked_chars": F.length(marked_chars),
    }
    if sketch:
        counts |= dict(
            zip(SKETCH_COLUMNS, (F.array_min("hashes"), F.array_max("hashes")))
        )
    return hashed_df.select(
        *df.drop("text").columns,
        *(expr.cast("long").alias(name) for name, expr in counts.items()),
    )
