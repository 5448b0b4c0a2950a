"""Job that mines frequent itemsets from ``basket_id,item`` files and writes a text report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oresift.operators.mining.frequent import frequent_itemsets
from oresift.operators.mining.support import MinSupport
from oresift.runtime import materialize
from oresift.sources.basket_files import read_basket_pairs
from oresift.sources.reports import write_itemset_report


def report_frequent_itemsets(
    spark: SparkSession,
    input_path: str,
    support: float | MinSupport,
    output_path: str,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Write a report of all itemsets that meet the minimum support and return their ``items`` and exact ``support``.

    A numeric ``support`` is an absolute basket count and may be fractional. If no itemset is frequent, the report is
    empty.
    """
    min_support = support if isinstance(support, MinSupport) else MinSupport(support)
    frequent = frequent_itemsets(read_basket_pairs(spark, input_path), min_support)
    itemsets = materialize(frequent.select("items", "support"), "itemsets")
    write_itemset_report(itemsets, output_path, single_file=single_file)
    return itemsets
