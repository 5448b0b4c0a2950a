"""Jobs that read salary survey CSV files and write CSV reports."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from oresift.operators import partitioning, salaries
from oresift.runtime import create_small_df
from oresift.sources.reports import append_csv_report, append_lines
from oresift.sources.survey_files import REPORT_COLUMN_MAPPING, read_survey_csv

_LAYOUT_SCHEMA = (
    "layout string, n_partitions int, sizes string, total_rows bigint, n_countries bigint, top_count bigint, "
    "millis bigint"
)


def _read_survey_responses(
    spark: SparkSession, path: str, multi_line: bool
) -> DataFrame:
    return read_survey_csv(
        spark, path, multi_line=multi_line, columns=list(REPORT_COLUMN_MAPPING)
    )


def report_country_counts(
    spark: SparkSession, input_path: str, output_dir: str, *, multi_line: bool = False
) -> DataFrame:
    """Append a report counting respondents with a salary: the total, then one ``country,n`` line per country."""
    responses = _read_survey_responses(spark, input_path, multi_line)
    counts = salaries.with_total(
        salaries.count_by_country(salaries.filter_has_salary(responses))
    )
    return append_csv_report(
        counts, [F.desc("is_total"), "country"], ["country", "n"], output_dir
    )


def report_salary_stats(
    spark: SparkSession, input_path: str, output_dir: str, *, multi_line: bool = False
) -> DataFrame:
    """Append a report of annual salary statistics with one ``country,n,min,max,mean`` line per country."""
    stats = salaries.salary_stats(_read_survey_responses(spark, input_path, multi_line))
    return append_csv_report(stats, ["country"], stats.columns, output_dir)


def _profile_layout(layout: str, partitioned_df: DataFrame, n_partitions: int) -> Row:
    """Measure partition sizes and time a count by country. Measuring fills the cache, so read time is excluded."""
    partitioned_df.persist()
    try:
        sizes = sorted(
            partitioning.partition_sizes(partitioned_df, n_partitions).collect()
        )
        summary = salaries.count_by_country(partitioned_df).agg(
            F.sum("n"), F.count("*"), F.max("n")
        )
        start_time = time.perf_counter()
        [(total_rows, n_countries, top_count)] = summary.collect()
        elapsed_ms = int((time.perf_counter() - start_time) * 1000)
    finally:
        partitioned_df.unpersist()
    return Row(
        layout=layout,
        n_partitions=n_partitions,
        sizes=",".join(str(size.n_rows) for size in sizes),
        total_rows=total_rows or 0,
        n_countries=n_countries,
        top_count=top_count or 0,
        millis=elapsed_ms,
    )


def report_partition_layouts(
    spark: SparkSession,
    input_path: str,
    report_path: str,
    *,
    n_partitions: int = 2,
    multi_line: bool = False,
) -> DataFrame:
    """Compare source (``standard``) and round-robin (``partition``) partitioning of respondents with a salary.

    Returns the partition sizes and the result and duration of a count by country for each layout, and appends a
    file with one ``layout,size,...,millis`` line per layout to the directory ``report_path``.
    """
    responses = _read_survey_responses(spark, input_path, multi_line)
    countries = salaries.filter_has_salary(responses).select("country")
    baseline_df = partitioning.with_partition_id(countries)
    layouts = [
        _profile_layout(
            "standard", baseline_df, partitioning.partition_count(countries)
        ),
        _profile_layout(
            "partition",
            partitioning.repartition_round_robin(countries, n_partitions),
            n_partitions,
        ),
    ]
    append_lines(
        spark,
        [f"{row.layout},{row.sizes},{row.millis}" for row in layouts],
        report_path,
    )
    return create_small_df(spark, layouts, _LAYOUT_SCHEMA)
