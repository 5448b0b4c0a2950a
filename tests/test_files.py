"""Tests for reading and writing text files regardless of splits. Edge-case and malformed lines are synthetic."""

from collections import Counter
from pathlib import Path

import pytest

from oresift.operators.ratings import latest_ratings
from oresift.sources import filesystem, rating_files
from oresift.sources.basket_files import read_basket_pairs
from oresift.sources.editions import current_version_path
from oresift.sources.lines import read_lines
from oresift.sources.survey_files import query_as_view, read_survey_csv
from tests.comparison import assert_rows_equal

HEADER = rating_files.NEIGHBOR_HEADER


@pytest.fixture
def tiny_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.files.openCostInBytes": "10",
        }
    )


def test_line_numbers_do_not_depend_on_splits(spark, write_file, tmp_path, tiny_splits):
    files = {
        "a.txt": [f"line {n}" * (n % 3) for n in range(120)],
        "b c.txt": ["only"],
        "d.txt": ["", "second"],
    }
    for name, lines in files.items():
        write_file(f"in/{name}", "".join(f"{line}\n" for line in lines))
    actual = (
        read_lines(spark, str(tmp_path / "in"))
        .orderBy("file_name", "line_no")
        .collect()
    )
    assert [row[1:] for row in actual] == [
        row for lines in files.values() for row in enumerate(lines, 1)
    ]


def test_header_is_dropped_by_position_or_value(spark, write_file):
    path = write_file("ratings.csv", 'u,i,1\n"a, b ,4,extra\nu,i,1\n,#,five\n')
    data_rows = [('"a', " b ", 4.0), ("", "#", None)]
    assert_rows_equal(
        rating_files.read_ratings_skip_first(spark, path), [*data_rows, ("u", "i", 1.0)]
    )
    assert_rows_equal(
        rating_files.read_ratings_drop_header(spark, path).drop("rating_id"), data_rows
    )


def test_blank_first_line_is_skipped_as_header(
    spark, write_file, tmp_path, tiny_splits
):
    write_file("in/1.csv", "\n" + "".join(f"u{n},i,{n}\n" for n in range(60)))
    write_file("in/2.csv", "h,h,1\nv,j,2\n")
    ratings = rating_files.read_ratings_skip_first(spark, str(tmp_path / "in"))
    assert_rows_equal(
        ratings, [*((f"u{n}", "i", float(n)) for n in range(60)), ("v", "j", 2.0)]
    )


def test_deduplication_keeps_latest_rating_by_file_and_line_order(
    spark, write_file, tmp_path, tiny_splits
):
    write_file(
        "in/1.csv",
        "first header\n" + "".join(f"u,i,{n}\nu,j,{-n}\n" for n in range(100)),
    )
    write_file("in/2.csv", "second header\nu,i,5\nu,i,2\n")
    ratings = latest_ratings(
        rating_files.read_ratings_drop_header(spark, str(tmp_path / "in"))
    )
    assert_rows_equal(ratings, [("u", "i", 2.0), ("u", "j", -99.0)])


def test_prediction_export_is_sorted_and_round_trips(spark, table, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = [
        "",
        " x ",
        '"q',
        "#",
        "10",
        "2",
        "Z",
        "\\",
        "a",
        "a b",
        "\ufffd",
        "\U0001f642",
    ]
    rows = [(user, item, len(user + item) / 3e7) for user in ids for item in ids]
    path = str(tmp_path / "export")
    schema = "user_id string, item_id string, prediction double"
    rating_files.write_predictions(table([("stale", "row", 1.0)], schema), path, HEADER)
    rating_files.write_predictions(table(rows[::-1], schema), path, HEADER)

    parts = [
        part.read_text(encoding="utf-8")
        for part in Path(current_version_path(spark, path)).glob("part-*")
    ]
    assert len(parts) > 1 and all(part.startswith(f"{HEADER}\n") for part in parts)
    numbered = (
        rating_files.read_numbered_predictions(spark, path).orderBy("row_no").collect()
    )
    assert [tuple(row) for row in numbered] == [
        (row_no, *row) for row_no, row in enumerate(rows, 1)
    ]


def test_empty_export_has_header(table, tmp_path):
    empty_df = table([], "user_id string, item_id string, prediction double")
    rating_files.write_predictions(empty_df, str(tmp_path / "export"), HEADER)
    assert [part.read_text() for part in tmp_path.glob("export/*/part-*")] == [
        f"{HEADER}\n"
    ]


def test_last_published_version_is_readable_after_failure_between_renames(
    spark, table, tmp_path, monkeypatch
):
    def publish(rating):
        rating_files.write_ratings(
            table([("u", "i", rating)], "ratings_test"), str(tmp_path)
        )

    def fail_before_publishing(session, source, target):
        if target.endswith("/current"):
            raise OSError("stopped")
        original_rename(session, source, target)

    publish(1.0)
    publish(2.0)
    original_rename = filesystem.rename
    monkeypatch.setattr(filesystem, "rename", fail_before_publishing)
    with pytest.raises(OSError, match="stopped"):
        publish(3.0)
    assert_rows_equal(
        rating_files.read_ratings_skip_first(
            spark, current_version_path(spark, str(tmp_path))
        ),
        [("u", "i", 2.0)],
    )


def test_basket_lines_are_split_on_commas_only(spark, write_file):
    path = write_file("pairs.txt", '1,a\n\nno comma\n1,\n,b\n"2, c ,extra\n')
    assert_rows_equal(
        read_basket_pairs(spark, path),
        [("1", "a"), ("1", ""), ("", "b"), ('"2', " c ")],
    )


def test_survey_columns_are_read_by_name_as_strings(spark, write_file):
    path = write_file(
        "answers.csv",
        'Salary,Remark,Country\n007,"two\nlines\\"," say ""hi"", "\n"",x,\n',
    )
    responses = read_survey_csv(spark, path, multi_line=True)
    assert responses.columns == ["salary", "Remark", "country"]
    assert_rows_equal(
        responses, [("007", "two\nlines\\", ' say "hi", '), (None, "x", None)]
    )


def test_multiline_csv_files_are_splittable(spark, write_file, tmp_path, tiny_splits):
    remarks = {
        "flat": ('"say ""hi"", twice"', 'say "hi", twice'),
        "with breaks %": ('"a\nb,""c""\n"', 'a\nb,"c"\n'),
    }
    for name, (field, _) in remarks.items():
        write_file(
            f"in/{name}.csv",
            "Country,Salary,Remark\n"
            + "".join(f'{name},{n}",{field}\n' for n in range(50)),
        )
    responses = read_survey_csv(spark, str(tmp_path / "in"), multi_line=True)
    assert_rows_equal(
        responses,
        [
            (name, f'{n}"', text)
            for name, (_, text) in remarks.items()
            for n in range(50)
        ],
    )
    n_partitions = Counter(
        country
        for country, _ in set(
            responses.selectExpr("country", "spark_partition_id()").collect()
        )
    )
    assert n_partitions["flat"] > 5 and n_partitions["with breaks %"] > 5


def test_global_temp_view_is_replaceable_and_shared_across_sessions(spark):
    for size in (2, 3):
        assert (
            query_as_view(
                spark.range(size), "shared", "SELECT * FROM global_temp.shared"
            ).count()
            == size
        )
    assert spark.newSession().table("global_temp.shared").count() == 3
