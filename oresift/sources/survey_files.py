"""Read survey responses from quoted CSV files with a header and expose them as a SQL view."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.functions.text import csv_fields, csv_value
from oresift.operators.relational import with_columns_no_inline
from oresift.sources.csv_files import CSV_DIALECT, read_quoted_csv

# Maps the CSV headers required by the reports to this library's column names.
REPORT_COLUMN_MAPPING = {
    "Country": "country",
    "Salary": "salary",
    "SalaryType": "salary_type",
}

# The fields of a raw survey record, in order.
SURVEY_RECORD_FIELDS = (
    "respondent",
    "country",
    "currency",
    "salary",
    "salary_type",
    "remark",
)


def read_survey_csv(
    spark: SparkSession,
    path: str,
    *,
    multi_line: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read all columns, or only ``columns``, as strings, renaming headers with :data:`REPORT_COLUMN_MAPPING`.

    Empty fields become null. Set ``multi_line`` if quoted values may contain line breaks. Large files are splittable
    in both modes.
    """
    if multi_line:
        return read_quoted_csv(spark, path, columns).withColumnsRenamed(
            REPORT_COLUMN_MAPPING
        )
    df = spark.read.options(**CSV_DIALECT).csv(path, header=True, enforceSchema=False)
    drop_columns = [
        name
        for name in df.columns
        if columns is not None and name.lower() not in map(str.lower, columns)
    ]
    return df.drop(*drop_columns).withColumnsRenamed(REPORT_COLUMN_MAPPING)


def parse_survey_records(lines: DataFrame) -> DataFrame:
    """Parse non-empty lines into :data:`SURVEY_RECORD_FIELDS` columns, setting ``problem`` on malformed quoting."""
    text, fields = F.col("line_text"), F.col("fields")
    values = {
        name: csv_value(F.get(fields, position))
        for position, name in enumerate(SURVEY_RECORD_FIELDS)
    }
    records = with_columns_no_inline(
        lines.filter(text != ""), {"fields": csv_fields(text)}
    )
    return records.withColumns(
        {**values, "problem": F.when(fields.isNull(), "broken_quoting")}
    ).drop("fields")


def parse_survey_lines(lines: DataFrame) -> DataFrame:
    """Skip each file's header by line number and parse the remaining lines with :func:`parse_survey_records`."""
    return parse_survey_records(lines.filter(F.col("line_no") != 1))


def query_as_view(df: DataFrame, view_name: str, query: str) -> DataFrame:
    """Register ``df`` as ``global_temp.<view_name>``, visible to all sessions of the application, and run a query."""
    df.createOrReplaceGlobalTempView(view_name)
    return df.sparkSession.sql(query)
