"""End-to-end job tests on synthetic input files small enough to verify by hand."""

import pytest

from oresift import cli
from oresift.jobs import itemsets, ratings, survey
from oresift.sources.reports import read_itemset_report
from tests.comparison import assert_rows_equal

SURVEY_CSV = """\
Country,Salary,SalaryType
Aland,"1,200",Monthly
Aland,500,Weekly
Aland,30000,NA
Aland,NA,Yearly
Aland,0,Yearly
Aland,,Yearly
"Bor, Republic of",00,Yearly
"Bor, Republic of","9,000,000,000",Yearly
Czar,99.9,Yearly
Czar,700,
Côte,abc,Yearly
"""

PROFILES = {
    "a": {"i1": 5, "i2": 3, "i3": 4},
    "b": {"i1": 3, "i2": 1, "i3": 2, "i4": 5},
    "c": {"i1": 1, "i2": 5, "i3": 3, "i5": 4},
    "d": {"i1": 4, "i2": 3, "i3": 5, "i5": 2},
    "e": {"i1": 2, "i2": 2, "i6": 5},
    "f": {"i7": 1},
    "g": {"i1": 1, "i2": 2},
    "p": {"j1": 0, "j2": 2, "j3": 4},
    "q": {"j1": 1, "j2": 0, "j3": 3, "j4": 4},
}

# (user, item, actual rating, expected user-based prediction)
PREDICTION_CASES = [
    ("a", "i4", 5, 5.0),  # Clamped to the upper bound.
    ("a", "i5", 3, 2.666666667),  # A negative and a positive weight.
    ("a", "i6", 3, 4.0),  # The neighbor has zero variance on co-rated items.
    ("a", "i7", 2, 4.0),  # No co-rated items.
    ("a", "i9", 1, 4.0),  # Unknown item.
    ("b", "i4", 5, 5.0),  # The user is their own neighbor.
    ("g", "i4", 4, 0.0),  # Clamped to the lower bound.
    (
        "p",
        "j4",
        4,
        4.0,
    ),  # The neighbor's zero rating is ignored; the user's is included.
    ("z", "i1", 5, 3.0),  # Unknown user.
]

BASKETS = ["a b c a", "a b c", "a b d", "a c 10", "b c 2 10", "a b c 2"]


def parts(output_dir):
    return [
        part.read_text(encoding="utf-8") for part in sorted(output_dir.rglob("part-*"))
    ]


@pytest.fixture
def answers(write_file):
    return write_file("answers.csv", SURVEY_CSV)


@pytest.fixture
def rating_files(write_file):
    train = "".join(
        f"{user},{item},{rating}\n"
        for user in PROFILES
        for item, rating in PROFILES[user].items()
    )
    test = "".join(
        f"{user},{item},{rating}\n"
        for user, item, rating, _ in reversed(PREDICTION_CASES)
    )
    return write_file("train.csv", f"user,item,stars\n{train}"), write_file(
        "test.csv", f"user,item,stars\n{test}"
    )


@pytest.fixture
def basket_file(write_file):
    lines = [
        f"{basket_id},{item}\n"
        for basket_id, basket in enumerate(BASKETS)
        for item in basket.split()
    ]
    return write_file("pairs.txt", "".join(lines))


def test_country_counts_are_appended_as_one_file_per_run(spark, answers, tmp_path):
    survey.report_country_counts(spark, answers, str(tmp_path / "out"))
    cli.main(["country-counts", answers, str(tmp_path / "out")])
    assert parts(tmp_path / "out") == 2 * [
        'Total,8\nAland,3\n"Bor, Republic of",2\nCzar,2\nCôte,1\n'
    ]


def test_country_counts_include_total_for_empty_input(spark, write_file, tmp_path):
    report = survey.report_country_counts(
        spark, write_file("none.csv", "Country,Salary\n"), str(tmp_path / "out")
    )
    assert_rows_equal(report, [(1, True, "Total", 0)])


def test_salary_statistics(spark, answers, tmp_path):
    cli.main(["salary-stats", answers, str(tmp_path / "out")])
    assert parts(tmp_path / "out") == [
        'Aland,3,14400,30000,23466.67\n"Bor, Republic of",2,0,2147483647,4.5E9\nCzar,1,99,99,99.9\nCôte,0,,,\n'
    ]


def test_partition_layouts(spark, answers, tmp_path):
    layouts = survey.report_partition_layouts(spark, answers, str(tmp_path / "out"))
    assert_rows_equal(
        layouts.drop("millis"),
        [("standard", 1, "8", 8, 4, 3), ("partition", 2, "4,4", 8, 4, 3)],
    )
    standard_ms, partition_ms = (row.millis for row in layouts.collect())
    assert parts(tmp_path / "out") == [
        f"standard,8,{standard_ms}\npartition,4,4,{partition_ms}\n"
    ]


def test_user_cf_writes_predictions_and_prints_metrics(
    spark, rating_files, tmp_path, capsys
):
    cli.main(["user-cf", *rating_files, str(tmp_path / "out")])
    lines = "".join(
        f"{user},{item},{prediction}\n"
        for user, item, _, prediction in PREDICTION_CASES
    )
    assert parts(tmp_path / "out") == [f"UserID,MovieId,Pred_rating\n{lines}"]
    *counts, rmse = capsys.readouterr().out.splitlines()
    assert counts == [
        ">=0 and <1: 4",
        ">=1 and <2: 1",
        ">=2 and <3: 2",
        ">=3 and <4: 1",
        ">=4: 1",
    ]
    assert rmse.startswith("RMSE: 1.94682")


def test_factor_model_drops_cold_start_users_and_items(spark, rating_files, tmp_path):
    result = ratings.predict_with_factors(spark, *rating_files, str(tmp_path / "out"))
    [export] = parts(tmp_path / "out")
    header, *rows = (line.split(",") for line in export.splitlines())
    known = [case for case in PREDICTION_CASES if case[0] != "z" and case[1] != "i9"]
    assert header == ["userID", "movieID", "rating"]
    assert [tuple(row[:2]) for row in rows] == [case[:2] for case in known]
    rmse = (
        sum((float(row[2]) - case[2]) ** 2 for row, case in zip(rows, known))
        / len(known)
    ) ** 0.5
    assert float(result.report[-1].removeprefix("RMSE: ")) == pytest.approx(rmse)


@pytest.mark.parametrize(
    ("support", "report"),
    [
        (
            "2",
            "(10),(2),(a),(b),(c)\n\n(10,c),(2,b),(2,c),(a,b),(a,c),(b,c)\n\n(2,b,c),(a,b,c)",
        ),
        ("2.5", "(a),(b),(c)\n\n(a,b),(a,c),(b,c)\n\n(a,b,c)"),
        ("7", ""),
    ],
)
def test_itemset_report(spark, basket_file, tmp_path, support, report):
    cli.main(["itemsets", basket_file, support, str(tmp_path / "out")])
    assert parts(tmp_path / "out") == [report]


@pytest.mark.parametrize("single_file", [True, False])
def test_itemsets_are_sorted_before_removing_apostrophes_and_spaces(
    spark, write_file, tmp_path, configure, single_file
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = write_file("pairs.txt", "1,don't\n1,dont\n1, z\n")
    itemsets.report_frequent_itemsets(
        spark, path, 1, str(tmp_path / "out"), single_file=single_file
    )
    contents = parts(tmp_path / "out")
    assert (len(contents) == 1) == single_file
    assert (
        "".join(contents)
        == "(z),(dont),(dont)\n\n(z,dont),(z,dont),(dont,dont)\n\n(z,dont,dont)"
    )
    assert_rows_equal(
        read_itemset_report(spark, str(tmp_path / "out")),
        enumerate("".join(contents).split("\n"), 1),
    )


def test_cli_query_writes_output_and_persists_tables(spark, sample_dir, tmp_path):
    cli.main(
        [
            "query",
            "pay_period_split",
            sample_dir,
            str(tmp_path / "out"),
            "--tables",
            str(tmp_path / "kept"),
        ]
    )
    partitions = {
        directory.name for directory in (tmp_path / "kept").glob("*/branch=*")
    }
    assert partitions == {"branch=Monthly", "branch=Weekly", "branch=Other"}
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
