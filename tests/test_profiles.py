"""Test partitioning and sketches, whose results are checked against bounds rather than fixed values."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from oresift.operators import partitioning, profiling
from oresift.plans import profiles, salaries
from oresift.sources.editions import current_version_path
from oresift.sources.tables import read_table
from tests.comparison import assert_rows_equal, run_sql


def test_repartitioning_preserves_rows_and_balances_partitions(
    spark, odd_dir, tmp_path
):
    sizes = profiles.survey_spread_evenly(
        spark, odd_dir, str(tmp_path / "spread")
    ).collect()
    responses = read_table(spark, odd_dir, "survey_responses").collect()
    assert sorted(row.partition_id for row in sizes) == list(range(20))
    assert all(
        row.total_rows == len(responses) and abs(row.n_rows - len(responses) / 20) <= 1
        for row in sizes
    )
    assert_rows_equal(
        spark.read.parquet(current_version_path(spark, str(tmp_path / "spread"))).drop(
            "partition_id"
        ),
        responses,
    )


def test_empty_partitions_are_reported(spark):
    sizes = partitioning.partition_sizes(
        partitioning.repartition_round_robin(spark.range(0, 2, 1, 1), 5), 5
    )
    assert sorted(row.n_rows for row in sizes.collect()) == [0, 0, 0, 1, 1]


def test_each_country_maps_to_one_partition(spark, odd_dir):
    layout = profiles.survey_partition_by_country(spark, odd_dir)
    sql = """
        SELECT nullif(country, ''), count(*) FROM survey_responses WHERE salary NOT IN ('', 'NA', '0') GROUP BY 1"""
    assert_rows_equal(layout.select("country", "n_rows"), run_sql(sql, odd_dir)[1])
    rows, totals = layout.collect(), Counter()
    for row in rows:
        totals[row.partition_id] += row.n_rows
    assert len(totals) > 1 and all(
        row.partition_rows == totals[row.partition_id] for row in rows
    )


def test_distinct_estimates_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    df = spark.range(0, 150_000, 1, 3).selectExpr(
        "string(id % 40000) AS a", "string(id % 7) AS b"
    )
    column_groups = {"a": ["a"], "b": ["b"], "both": ["a", "b"]}
    estimates, estimates_with_duplicates = (
        {
            row.quantity: row.estimate
            for row in profiling.estimate_distinct(input_df, column_groups).collect()
        }
        for input_df in (df, df.union(df).repartition(5))
    )
    assert (
        estimates
        == estimates_with_duplicates
        == pytest.approx({"a": 40_000, "b": 7, "both": 150_000}, rel=0.03)
    )


def test_cardinality_estimates_are_exact_for_small_inputs(spark, odd_dir):
    estimates = {
        row.quantity: row[1:]
        for row in profiles.approx_input_cardinalities(spark, odd_dir).collect()
    }
    sql = "SELECT count(*), count(DISTINCT item) FROM basket_pairs WHERE basket_id || item IS NOT NULL"
    assert len(estimates) == 6 and [estimates["words"]] == run_sql(sql, odd_dir)[1]


def test_heavy_hitter_error_bounds_hold_when_cardinality_exceeds_sketch_size(spark):
    total, min_share = 200_000, 0.01
    zipf_expr = "CASE WHEN id % 2 = 0 THEN string(id) ELSE repeat('x', int(200000 / (id + 2000))) END AS item"
    df = spark.range(0, total, 1, 4).selectExpr(zipf_expr)
    counts = dict(df.groupBy("item").count().filter(F.col("count") > 1).collect())
    estimates = {
        row.item: row.estimate
        for row in profiling.heavy_hitters(df, "item", min_share).collect()
    }
    assert {
        item for item, count in counts.items() if count >= min_share * total
    } <= set(estimates)
    assert all(
        counts[item] >= min_share * total / 2 >= abs(estimate - counts[item])
        for item, estimate in estimates.items()
    )


def test_heavy_hitter_counts_are_exact_for_small_inputs(spark, odd_dir):
    sql = """
        SELECT item, count(*) AS n, (sum(n) OVER ())::BIGINT AS total FROM basket_pairs
        WHERE basket_id || item IS NOT NULL GROUP BY item QUALIFY n >= 0.00075 * total"""
    assert_rows_equal(
        profiles.heavy_hitter_items(spark, odd_dir), run_sql(sql, odd_dir)[1]
    )


def test_approximate_medians_of_small_groups_are_exact(spark, odd_dir):
    approx_medians = (
        salaries.salary_quantiles_approx(spark, odd_dir).filter("pct = 50").drop("pct")
    )
    expected = salaries.salary_stats_without_outliers(spark, odd_dir).select(
        "country", "currency", "n", "median_salary"
    )
    assert_rows_equal(approx_medians, expected.collect())


def test_salary_stats_use_single_scan_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = (
        salaries.salary_stats_by_country(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("FileScan") == 1
        and "struct<country:string,salary:string,salary_type:string>" in plan
    )
    assert "Not(In(salary" in plan


def test_fan_out_join_distributes_hot_key_across_tasks(spark):
    left = spark.range(1500).selectExpr("if(id < 1400, 0, id) AS key", "id AS one")
    right = spark.range(1450, 3000).selectExpr(
        "if(id < 1500, id, 0) AS key", "id AS other"
    )
    joined = partitioning.fan_out_join(left, right, "key")
    sizes = [
        size
        for _, size in joined.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 1400 * 1500 + 50 and max(sizes) < sum(sizes) / 2
    checksum = "sum(hash(key, one, other))"
    assert (
        joined.selectExpr(checksum).first()
        == left.join(right, "key").selectExpr(checksum).first()
    )
