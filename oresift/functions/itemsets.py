"""Column expressions for itemsets, represented as arrays of distinct strings sorted by code point."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUBSET_PRECHECK_ITEMS = 5


def canonical_itemset(items: Column) -> Column:
    """Return the sorted, distinct, non-null elements of an array."""
    return F.sort_array(F.array_distinct(F.array_compact(items)))


def format_itemset(items: Column | str) -> Column:
    """Format an itemset as a comma-separated string."""
    return F.array_join(items, ",")


def itemset_columns(items: Column | str = "items") -> list[Column]:
    """Return the output columns for an itemset: its string form as ``itemset`` and its size as ``n_items``."""
    return [format_itemset(items).alias("itemset"), F.size(items).alias("n_items")]


def format_report_itemset(items: Column | str) -> Column:
    """Format an itemset as it appears inside a report's parentheses: comma-separated, without apostrophes or spaces."""
    return F.translate(format_itemset(items), "' ", "")


def is_subset(items: str, basket: str) -> Column:
    """Check whether a basket contains all of the items.

    The first few items are checked individually, which short-circuits most cases without hashing the basket.
    """
    prechecks = [
        (F.size(items) <= i) | F.array_contains(basket, F.get(items, i))
        for i in range(_SUBSET_PRECHECK_ITEMS)
    ]
    contains_rest = (F.size(items) <= _SUBSET_PRECHECK_ITEMS) | (
        F.size(F.array_except(items, basket)) == 0
    )
    return functools.reduce(operator.and_, [*prechecks, contains_rest])


def distinct_choices(answer: Column, ignored: Sequence[str]) -> Column:
    """Split a multiple-choice answer such as ``a; b;a`` into distinct, trimmed values."""
    return F.array_except(F.split(F.trim(answer), " *; *"), F.lit(["", *ignored]))


def distinct_words(text: Column) -> Column:
    """Tokenize text into distinct lowercase words, where a word is a run of letters and decimal digits."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]++"), 0)
    )
