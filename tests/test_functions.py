"""Tests for column expressions on synthetic edge cases."""

import csv
import io
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oresift.functions import itemsets, numbers, text


@pytest.fixture(scope="module")
def apply(table):
    def evaluate(column_fn, values, data_type="string"):
        df = table([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate


def csv_values(line):
    return F.transform(text.csv_fields(line), text.csv_value)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_only_finite_decimal_numbers_are_parsed(apply, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "00": 0.0,
        " 4.0 ": 4.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1e+05": 1e5,
        "9" * 100: 1e100,
    }
    invalid = [
        None,
        "",
        ".",
        "55k",
        "$900",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1\n",
        "\t1",
        '"4"',
    ]
    assert apply(numbers.parse_decimal, valid) == list(valid.values())
    assert apply(numbers.parse_decimal, invalid) == [None] * len(invalid)


def test_saturating_int_truncates_toward_zero_and_clamps_on_overflow(apply):
    values = [99.9, -99.9, 9e9, -1e100, math.inf, math.nan, None]
    assert apply(numbers.saturating_int, values, "double") == [
        99,
        -99,
        2**31 - 1,
        -(2**31),
        2**31 - 1,
        0,
        None,
    ]


def test_round_to_cents_rounds_half_up_despite_floating_point_error(apply):
    midpoint = 2592615.675
    values = [math.nextafter(midpoint, 0), midpoint, -midpoint, 1.005, 1.00499, 1e100]
    assert apply(numbers.round_to_cents, values, "double") == [
        2592615.68,
        2592615.68,
        -2592615.68,
        1.01,
        1.0,
        1e100,
    ]


def test_round_to_cents_rounds_down_just_below_midpoint(apply):
    values = [1.00499996, -1.00499996, 2592615.674999, 5e12 + 0.25, None]
    assert apply(numbers.round_to_cents, values, "double") == [
        1.0,
        -1.0,
        2592615.67,
        5e12 + 0.25,
        None,
    ]


def test_clamp_preserves_null_and_nan(apply):
    *clamped, nan = apply(
        lambda value: numbers.clamp(value, 0, 5),
        [-1.0, 2.5, 6.0, None, math.nan],
        "double",
    )
    assert clamped == [0.0, 2.5, 5.0, None] and math.isnan(nan)


def test_string_hash_matches_java_hash_code(spark, apply):
    texts = ["", "Aa", "BB", "polygenelubricants", "é\U0001f642", "x" * 500]
    assert apply(text.string_hash, texts) == [
        spark._jvm.java.util.Objects.hashCode(value) for value in texts
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\é \U0001f642', max_size=5), min_size=1, max_size=5),
        min_size=20,
    )
)
def test_csv_fields_round_trips_csv_writer_output(apply, records):
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
        parsed = apply(csv_values, buffer.getvalue().split("\n")[:-1])
        assert parsed == [[field or None for field in record] for record in records]


def test_csv_fields_returns_null_for_malformed_quoting(apply):
    assert (
        apply(text.csv_fields, ['"', 'a"b', '"a"b', 'a,"b', '"a""', ' "a"'])
        == [None] * 6
    )


def test_long_quoted_field_is_not_truncated(apply):
    assert apply(csv_values, ['"' + 'ab""' * 50_000 + '",z']) == [['ab"' * 50_000, "z"]]


def test_choices_are_trimmed_and_distinct(apply):
    choices = apply(
        lambda answer: itemsets.distinct_choices(answer, ["NA"]),
        [" a b ; c;;a b; NA ;C", " ; ", None],
    )
    assert choices == [["a b", "c", "C"], [], None]


def test_distinct_words_extracts_alphanumeric_tokens(apply):
    assert apply(itemsets.distinct_words, ["Été, été: x2_y ½"]) == [["été", "x2", "y"]]


def test_is_subset_handles_itemsets_of_any_length(table):
    cases = {
        "": True,
        "a": True,
        "ca": True,
        "abx": False,
        "x": False,
        "abcdefg": True,
        "abcdefx": False,
    }
    df = table(
        [(list(items), list("gfedcba")) for items in cases],
        "items array<string>, basket array<string>",
    )
    assert [
        row[0] for row in df.select(itemsets.is_subset("items", "basket")).collect()
    ] == list(cases.values())
