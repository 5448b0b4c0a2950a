"""Queries that clean and aggregate survey salary data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.operators import salaries
from oresift.operators.quantiles import approx_quantiles
from oresift.plans import inputs
from oresift.sources.survey_files import query_as_view
from oresift.sources.tables import read_table

GIVEN_SALARIES_STATEMENT = """
SELECT country, replace(salary, ',', '') AS salary, salary_type
FROM {view}
WHERE salary NOT IN ('', 'NA', '0')
"""

_CLEAN_COLUMNS = (
    "respondent",
    "country",
    "currency",
    "salary_type",
    "amount",
    "annual_salary",
)


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who reported a salary, by country."""
    return salaries.count_by_country(
        salaries.filter_has_salary(inputs.read_responses(spark, data_dir))
    )


def salary_stats_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, minimum, maximum and mean of annual salaries per country, sorted by country."""
    return salaries.salary_stats(inputs.read_responses(spark, data_dir)).orderBy(
        "country"
    )


def survey_annual_salaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one typed row per usable response, with its amount and annual salary, overwriting existing output."""
    cleaned_df = salaries.annualize(inputs.read_responses(spark, data_dir)).select(
        *_CLEAN_COLUMNS
    )
    return inputs.write_output(cleaned_df, output_dir)


def survey_sql_view(
    spark: SparkSession,
    data_dir: str,
    name: str = "responses",
    statement: str = GIVEN_SALARIES_STATEMENT,
) -> DataFrame:
    """Register the raw responses as the view ``global_temp.<name>`` and run a SQL statement against it.

    ``statement`` may use ``{view}`` as a placeholder for the view name.
    """
    responses = read_table(spark, data_dir, "survey_responses")
    return query_as_view(
        responses, name, statement.replace("{view}", f"global_temp.`{name}`")
    )


def pay_period_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write salaries partitioned by pay period (monthly, weekly or other) in a single pass.

    Return the row counts and salary totals of the output by pay period and country.
    """
    annual_salaries = salaries.annualize(inputs.read_responses(spark, data_dir)).select(
        *_CLEAN_COLUMNS
    )
    output_df = inputs.write_output(
        salaries.with_period_category(annual_salaries),
        output_dir,
        partition_by=["branch"],
    )
    return output_df.groupBy("branch", "country").agg(
        F.count("*").alias("n_rows"),
        F.count("annual_salary").alias("n_paid"),
        F.sum("annual_salary").alias("total_annual"),
    )


def salary_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows excluded from the respondent count or salary statistics, by country and reason."""
    return salaries.count_drop_reasons(inputs.read_responses(spark, data_dir))


def salary_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up annual salaries by currency, country and experience, with subtotals and a grand total."""
    valid_salaries = salaries.annualize_valid_pay(
        inputs.read_responses(spark, data_dir)
    )
    return salaries.pay_rollup(valid_salaries, ["currency", "country", "years_coding"])


def salary_stats_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact annual salary quartiles and a mean that excludes outliers, by country and currency."""
    valid_salaries = salaries.annualize_valid_pay(
        inputs.read_responses(spark, data_dir)
    )
    return salaries.pay_without_outliers(valid_salaries, ["country", "currency"])


def salary_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five annual salary percentiles by country and currency, using sketches to avoid a sort."""
    valid_salaries = salaries.annualize_valid_pay(
        inputs.read_responses(spark, data_dir)
    )
    return approx_quantiles(
        valid_salaries, ["country", "currency"], "annual_salary", [10, 25, 50, 75, 90]
    )
