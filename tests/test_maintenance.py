"""Tests that table updates are idempotent and independent of input order and batching, using synthetic data."""

from datetime import datetime
from fractions import Fraction

import pytest

from oresift.maintenance import baskets, deliveries, salaries
from oresift.operators.mining.support import MinSupport
from oresift.plans import ingest, inputs
from oresift.plans.ratings import encode_rating_ids
from oresift.sources.lines import read_lines
from tests.comparison import assert_rows_equal, run_sql

EARLY = datetime(2024, 3, 1)
LATE = datetime(2024, 3, 2)


@pytest.fixture
def delivery(table):
    def make_batch(**files):
        rows = [
            (name, line_no, text)
            for name, lines in files.items()
            for line_no, text in enumerate(lines, 1)
        ]
        return table(rows, "basket_lines")

    return make_batch


def test_load_files_is_idempotent_and_quarantines_raw_invalid_lines(
    spark, store, write_file, tmp_path
):
    # The malformed lines are synthetic.
    write_file("in/1.csv", "u,i,r\na,x, 4 \nu,i,r\nU,I,R\n\n,x,1\n")
    deliveries.load_files(
        store, read_lines(spark, str(tmp_path / "in")), deliveries.RATING_FILES
    )
    write_file("in/2.csv", "other header\na,x,4\n")
    for _ in range(2):
        deliveries.load_files(
            store, read_lines(spark, str(tmp_path / "in")), deliveries.RATING_FILES
        )
    assert store.version == 2
    assert_rows_equal(
        store.read(deliveries.RATING_FILES.table).drop("file_name"),
        2 * [(2, "a", "x", 4.0)],
    )
    quarantined = [
        (4, "U,I,R", "bad_rating"),
        (5, "", "short"),
        (6, ",x,1", "empty_id"),
    ]
    assert_rows_equal(store.read(deliveries.QUARANTINE).drop("file_name"), quarantined)


def test_replayed_survey_file_is_not_double_counted(store, table, delivery):
    initial_df = table(
        [("A", "10", "Yearly")], "country string, salary string, salary_type string"
    )
    first = ["header", '1,A,,"1,000",Monthly']
    second = ["header", "2,,,1,Weekly", '3,A,,5,Yearly,"cut off']
    for batch in (delivery(first=first), delivery(first=first, second=second)):
        salaries.init_pay_summary(store, initial_df)
        salaries.merge_survey_files(store, batch)
    assert_rows_equal(
        store.read(salaries.PAY_SUMMARY),
        [("A", 2, 1, 10.0, 12e3, 12010.0), (None, 1, 1, 52.0, 52.0, 52.0)],
    )


def test_basket_merge_deduplicates_items(store, table, delivery):
    baskets.init_baskets_table(store, table([("1", "b"), ("2", "b")], "basket_pairs"))
    for batch in (
        delivery(x=["1,a", "1,b", "3,"]),
        delivery(x=["1,a"], y=["1,a", "1,c", "2,b"]),
    ):
        baskets.merge_basket_files(store, batch)
    assert_rows_equal(
        store.read(baskets.BASKETS),
        [("1", ["a", "b", "c"], 2), ("2", ["b"], 0), ("3", [""], 1)],
    )


def test_refresh_tracks_added_retained_and_dropped_itemsets(store, table, delivery):
    pairs = table([("1", "a"), ("1", "old"), ("2", "a")], "basket_pairs")
    support = MinSupport(1, Fraction(1, 2))
    baskets.init_itemsets_table(store, pairs, support)
    for _ in range(2):
        baskets.refresh_itemsets(store, pairs, delivery(x=["2,new", "3,new"]), support)
    assert_rows_equal(store.read(baskets.ITEMSETS), [(["a"], 2), (["new"], 2)])
    dropped = [(["old"], 1, 1, "dropped"), (["a", "old"], 1, 1, "dropped")]
    assert_rows_equal(
        store.read(baskets.ITEMSET_CHANGES),
        [(["a"], 2, 2, "stayed"), (["new"], 0, 2, "emerged"), *dropped],
    )


def test_extended_id_dictionary_flags_new_ids(spark, odd_dir):
    query = """
        SELECT kind, id, bool_and(is_new) FROM (
            SELECT user_id AS "user", item_id AS item, false AS is_new FROM ratings_train
            UNION ALL SELECT user_id, item_id, true FROM rating_updates
        ) UNPIVOT (id FOR kind IN ("user", item)) GROUP BY ALL"""
    extended = ingest.id_dictionary_extend(spark, odd_dir)
    assert_rows_equal(
        extended.select("kind", "id", "is_new"), run_sql(query, odd_dir)[1]
    )
    assert all(
        row.first_code == (None if row.is_new else row.code)
        for row in extended.collect()
    )


def test_id_encoding_round_trips(spark, odd_dir):
    encoded = encode_rating_ids(spark, odd_dir)
    original = inputs.read_training_rows(spark, odd_dir)
    assert_rows_equal(encoded.select(*original.columns), original.collect())
    codes = dict(encoded.select("user_id", "user_code").collect())
    assert len(set(codes.values())) == len(codes) and {"Aa", "BB"} <= set(codes)
