"""Salary statistics by country, updated incrementally from new survey files without rereading old responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.maintenance.deliveries import apply_new_files
from oresift.operators.salaries import (
    merge_pay_summary_aggs,
    summarize_pay,
    annualize_valid_pay,
)
from oresift.sources.store import Change, Replace, Store, Table
from oresift.sources.survey_files import parse_survey_lines

PAY_SUMMARY = Table(
    "pay_summary",
    "country string, n bigint, n_new bigint, min_salary double, max_salary double, total_salary double",
)


def init_pay_summary(store: Store, responses: DataFrame) -> None:
    """Create the pay summary table from the responses if it does not exist yet."""
    if not store.has(PAY_SUMMARY):
        summary = summarize_pay(annualize_valid_pay(responses), "country")
        store.commit(Replace(PAY_SUMMARY, summary.withColumn("n_new", F.lit(0))))


def merge_survey_files(store: Store, lines: DataFrame) -> None:
    """Merge valid records from new files into the summary. ``n_new`` counts the records added incrementally."""

    def build_changes(new_lines: DataFrame) -> list[Change]:
        valid_records = parse_survey_lines(new_lines).filter(F.col("problem").isNull())
        delta = summarize_pay(annualize_valid_pay(valid_records), "country").withColumn(
            "n_new", F.col("n")
        )
        by_country = store.read(PAY_SUMMARY).unionByName(delta).groupBy("country")
        return [
            Replace(
                PAY_SUMMARY,
                by_country.agg(
                    *merge_pay_summary_aggs(), F.sum("n_new").alias("n_new")
                ),
            )
        ]

    apply_new_files(store, lines, build_changes)
