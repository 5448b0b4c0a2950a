"""Streaming respondent counts and salary statistics. The aggregation state is one row per country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oresift.operators import salaries
from oresift.sources.store import Replace, Store, Table
from oresift.sources.survey_files import parse_survey_lines, parse_survey_records
from oresift.streaming.sink import StoreSink

COUNTRY_COUNTS = Table("country_counts", "is_total boolean, country string, n bigint")
SALARY_STATS = Table(
    "salary_stats",
    "country string, n bigint, min_salary int, max_salary int, avg_salary double",
)


def maintain_country_counts(lines: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Count well-formed CSV records that have a salary, by country and in total. The total starts at 0.

    ``lines`` is a stream of ``line_text``, either without headers or with a ``line_no`` column to identify them.
    """
    store = Store(lines.sparkSession, sink.path)
    if not store.has(COUNTRY_COUNTS):
        store.commit(
            Replace(COUNTRY_COUNTS, salaries.with_total(store.read(COUNTRY_COUNTS)))
        )
    records = (
        parse_survey_lines(lines)
        if "line_no" in lines.columns
        else parse_survey_records(lines)
    )
    counts = salaries.count_by_country(
        salaries.filter_has_salary(records.filter(F.col("problem").isNull()))
    )
    return sink.start(
        counts,
        "complete",
        lambda _, batch_df: [Replace(COUNTRY_COUNTS, salaries.with_total(batch_df))],
    )


def maintain_salary_stats(responses: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain the count, minimum, maximum and mean of annual salaries per country."""
    stats = salaries.salary_stats(salaries.blank_answers_to_null(responses))
    return sink.start(
        stats, "complete", lambda _, batch_df: [Replace(SALARY_STATS, batch_df)]
    )
