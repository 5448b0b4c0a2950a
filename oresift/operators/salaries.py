"""Cleaning and aggregation of salary survey responses.

The ``country``, ``salary`` and ``salary_type`` columns hold raw text. Currencies are never converted, and
duplicate submissions are not removed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.functions.numbers import (
    INT_MAX,
    parse_decimal,
    round_to_cents,
    saturating_int,
)
from oresift.functions.text import empty_to_null, strip_commas
from oresift.operators.quantiles import exact_quantiles, value_counts
from oresift.operators.relational import skew_join, with_columns_no_inline

# Sentinel values for a skipped question and for a missing salary.
NOT_ANSWERED = "NA"
MISSING_SALARY_VALUES = (NOT_ANSWERED, "0")

# Payments per year. Any other period is treated as yearly.
PERIODS_PER_YEAR = {"Monthly": 12, "Weekly": 52}
OTHER_PERIOD = "Other"

_QUARTILES = {
    "q1": Fraction(1, 4),
    "median_salary": Fraction(1, 2),
    "q3": Fraction(3, 4),
}


def blank_answers_to_null(responses: DataFrame) -> DataFrame:
    """Convert empty strings to null, matching the CSV reader's behavior.

    ``salary`` and ``salary_type`` are left unchanged: their filters already reject empty strings, and predicate
    pushdown only works on unmodified columns.
    """
    string_columns = {name for name, dtype in responses.dtypes if dtype == "string"} - {
        "salary",
        "salary_type",
    }
    return responses.withColumns(
        {name: empty_to_null(F.col(name)) for name in string_columns}
    )


def filter_has_salary(
    responses: DataFrame, missing_values: Sequence[str] = MISSING_SALARY_VALUES
) -> DataFrame:
    """Keep responses with a salary. The filter checks the raw text, so ``00`` and unparseable amounts are kept."""
    return responses.filter(~F.col("salary").isin("", *missing_values))


def _parse_amount() -> Column:
    return parse_decimal(strip_commas(F.col("salary")))


def _payments_per_year(periods: Mapping[str, int]) -> Column:
    cases = [
        F.when(F.col("salary_type") == period, payments)
        for period, payments in periods.items()
    ]
    return F.coalesce(*cases, F.lit(1))


def annualize(
    responses: DataFrame, periods: Mapping[str, int] = PERIODS_PER_YEAR
) -> DataFrame:
    """Keep responses with a salary and pay period, adding ``amount`` and ``annual_salary`` (null if unparseable)."""
    parsed = with_columns_no_inline(
        filter_has_salary(responses).filter(F.col("salary_type") != ""),
        {"amount": _parse_amount()},
    )
    return parsed.withColumn(
        "annual_salary", F.col("amount") * _payments_per_year(periods)
    )


def annualize_valid_pay(responses: DataFrame) -> DataFrame:
    """Apply :func:`annualize` and drop rows with a non-numeric salary."""
    return annualize(responses).filter(F.col("amount").isNotNull())


def count_by_country(responses: DataFrame) -> DataFrame:
    """Return the row count ``n`` per country."""
    return responses.groupBy("country").agg(F.count("*").alias("n"))


def with_total(counts: DataFrame, label: str = "Total") -> DataFrame:
    """Add a grand total row, flagged ``is_total``, to the country counts, even if they are empty."""
    total = counts.agg(
        F.lit(label).alias("country"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")
    )
    return total.select(F.lit(True).alias("is_total"), "country", "n").unionByName(
        counts.withColumn("is_total", F.lit(False))
    )


def _pay_summary_aggs() -> list[Column]:
    return [
        F.count("annual_salary").alias("n"),
        F.min("annual_salary").alias("min_salary"),
        F.max("annual_salary").alias("max_salary"),
        F.sum("annual_salary").alias("total_salary"),
    ]


def merge_pay_summary_aggs() -> list[Column]:
    """Return aggregate expressions that merge :func:`summarize_pay` rows into a single summary row."""
    return [
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
        F.sum("total_salary").alias("total_salary"),
    ]


def mean_pay() -> Column:
    """Return the mean salary of a :func:`summarize_pay` row, or null if it has no valid salaries."""
    return F.try_divide("total_salary", "n")


def summarize_pay(salaries: DataFrame, *keys: str) -> DataFrame:
    """Compute a mergeable summary of annual pay per group: count, minimum, maximum and sum."""
    return salaries.groupBy(*keys).agg(*_pay_summary_aggs())


def salary_stats(responses: DataFrame) -> DataFrame:
    """Report annual pay by country, with min and max as saturated integers and the mean rounded to two decimals."""
    return summarize_pay(annualize(responses), "country").select(
        "country",
        "n",
        saturating_int(F.col("min_salary")).alias("min_salary"),
        saturating_int(F.col("max_salary")).alias("max_salary"),
        round_to_cents(mean_pay()).alias("avg_salary"),
    )


def with_period_category(salaries: DataFrame) -> DataFrame:
    """Add ``branch``: the pay period if it is in ``PERIODS_PER_YEAR``, otherwise ``Other``."""
    period = F.col("salary_type")
    return salaries.withColumn(
        "branch", F.when(period.isin(*PERIODS_PER_YEAR), period).otherwise(OTHER_PERIOD)
    )


def count_drop_reasons(responses: DataFrame) -> DataFrame:
    """Count, per country, rows dropped by each cleaning rule, valid rows, and valid rows that overflow an int."""
    salary = empty_to_null(F.col("salary"))
    rules = {
        "n_null": salary.isNull(),
        "n_na": salary == NOT_ANSWERED,
        "n_zero": salary.isin(*MISSING_SALARY_VALUES),
        "n_no_period": empty_to_null(F.col("salary_type")).isNull(),
        "n_unreadable": F.col("pay").isNull(),
        "n_usable": F.lit(True),
    }
    reason = F.col("reason")
    return (
        responses.withColumn(
            "pay", _parse_amount() * _payments_per_year(PERIODS_PER_YEAR)
        )
        .withColumn(
            "reason",
            F.coalesce(*(F.when(condition, name) for name, condition in rules.items())),
        )
        .groupBy("country")
        .agg(
            F.count("*").alias("n_rows"),
            *(F.count_if(reason == name).alias(name) for name in rules),
            F.count_if((reason == "n_usable") & (F.col("pay") > INT_MAX)).alias(
                "n_over_int"
            ),
        )
    )


def pay_rollup(salaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute pay statistics for every prefix of ``keys``. ``depth`` is the length of the prefix.

    Rows are aggregated once at the finest grain and only those summaries are rolled up. The grand total is
    computed separately because ``rollup`` omits it for empty input.
    """
    base_summary = summarize_pay(salaries, *keys)
    prefixes = [list(keys[:depth]) for depth in range(1, len(keys) + 1)]
    depth = (len(keys) - F.bit_count(F.grouping_id())).alias("depth")
    subtotals = base_summary.groupingSets(prefixes, *keys).agg(
        depth, *merge_pay_summary_aggs()
    )
    grand_total = base_summary.agg(F.lit(0).alias("depth"), *merge_pay_summary_aggs())
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "depth", *keys, "n", "min_salary", "max_salary", mean_pay().alias("avg_salary")
    )


def pay_without_outliers(
    salaries: DataFrame, keys: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute exact quartiles per group, and the mean excluding pay over ``iqr_multiplier`` IQRs outside Q1 to Q3."""
    counts = value_counts(salaries, keys, "annual_salary")
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = iqr_multiplier * (q3 - q1)
    is_outlier = (value < q1 - margin) | (value > q3 + margin)
    inlier_count = F.when(~is_outlier, F.col("times"))
    return (
        skew_join(
            counts, exact_quantiles(counts, keys, _QUARTILES), keys, null_safe=True
        )
        .groupBy(*keys, "n", *_QUARTILES)
        .agg(
            F.sum(F.when(is_outlier, F.col("times")).otherwise(0)).alias("n_outliers"),
            (F.sum(value * inlier_count) / F.sum(inlier_count)).alias("avg_salary"),
        )
    )
