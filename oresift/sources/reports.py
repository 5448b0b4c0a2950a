"""Text reports of aggregated results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.functions.itemsets import format_report_itemset
from oresift.runtime import materialize
from oresift.sources.csv_files import CSV_DIALECT
from oresift.sources.editions import current_version_path, new_edition
from oresift.sources.lines import assign_global_row_numbers, read_lines


def append_csv_report(
    summary_df: DataFrame,
    sort_cols: Sequence[Column | str],
    columns: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Append one sorted, headerless CSV file to ``output_dir`` and return its rows with their ``line_no``.

    The file is written by a single task, so the input should already be aggregated.
    """
    numbered_df = (
        summary_df.repartition(1)
        .sortWithinPartitions(*sort_cols)
        .select((F.monotonically_increasing_id() + 1).alias("line_no"), "*")
    )
    report_df = materialize(numbered_df, "report")
    output_df = report_df.coalesce(1).sortWithinPartitions("line_no").select(*columns)
    output_df.write.mode("append").options(**CSV_DIALECT).csv(output_dir)
    return report_df


def append_lines(spark: SparkSession, lines: Sequence[str], output_dir: str) -> None:
    """Append a small list of lines to ``output_dir`` as a single text file."""
    spark.range(0, 1, 1, 1).select(F.explode(F.lit(list(lines)))).write.mode(
        "append"
    ).text(output_dir)


def write_itemset_report(
    itemsets_df: DataFrame, path: str, *, single_file: bool = False
) -> None:
    """Replace the report at ``path`` with one line per itemset size, e.g. ``(a,b),(a,c)``, separated by blank lines.

    Lines are never assembled in memory. Each itemset is written as a record that starts with its leading delimiter
    and ends with the record separator ``)``. Itemsets are sorted and written in parallel, and concatenating the part
    files in name order gives the full report. A small report produces one part file. With ``single_file``, a single
    task writes the report regardless of its size.
    """
    sized_df = itemsets_df.select(F.size("items").alias("n_items"), "items")
    first_itemsets_df = sized_df.groupBy("n_items").agg(
        F.min("items").alias("items"), F.lit(True).alias("opens_line")
    )
    prefix = (
        F.when(F.col("opens_line").isNull(), ",(")
        .when(F.col("n_items") > 1, "\n\n(")
        .otherwise("(")
    )
    key_cols = ["n_items", "items"]
    flagged_df = sized_df.join(first_itemsets_df, key_cols, "left")
    sorted_df = (
        flagged_df.repartition(1).sortWithinPartitions(*key_cols)
        if single_file
        else flagged_df.orderBy(*key_cols)
    )
    with new_edition(itemsets_df.sparkSession, path) as staging_dir:
        sorted_df.select(F.concat(prefix, format_report_itemset("items"))).write.text(
            staging_dir, lineSep=")"
        )


def read_itemset_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as ``line_no`` and ``report_line``, merging each part file's last line with the next one's first."""
    fragments_df = assign_global_row_numbers(
        read_lines(spark, current_version_path(spark, path)),
        header_lines=0,
        shared_lines=1,
    )
    report_line = F.array_join(
        F.sort_array(F.collect_list(F.struct("file_name", "line_text")))["line_text"],
        "",
    )
    return fragments_df.groupBy(F.col("row_no").cast("int").alias("line_no")).agg(
        report_line.alias("report_line")
    )
