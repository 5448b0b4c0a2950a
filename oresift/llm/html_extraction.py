"""Extract the main text of web pages using wrappers inferred from pages of the same host.

Each host's pages are hash-partitioned into cohorts of bounded size, so even a host with a third of all pages causes no
skew. Each cohort infers a wrapper (:mod:`oresift.llm.wrappers`) from all of its pages and uses it to extract their
text (:mod:`oresift.llm.html_sites`).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.llm.batches import (
    Batches,
    Columns,
    as_text,
    map_batches,
    iter_sorted_groups,
)
from oresift.llm.corpus import estimate_num_partitions, save_with_metrics
from oresift.llm.html_sites import Site
from oresift.operators.relational import skew_join

# Approximate minimum cohort size regardless of page size, so there are enough pages to infer the template.
_MIN_COHORT_PAGES = 16
_PARTITION_BYTES = 16 << 20


def _extract_host(url: Column) -> Column:
    return F.coalesce(
        F.lower(
            F.regexp_extract(url, r"^\s*(?:[^:/?#]+:)?//(?:[^/?#]*@)?([^:/?#]*)", 1)
        ),
        F.lit(""),
    )


def _iter_cohorts(batches: Batches, max_bytes: int) -> Iterator[pa.Table]:
    """Yield each cohort's rows as a table, splitting cohorts that exceed ``max_bytes`` because of duplicate rows."""
    for group in iter_sorted_groups(batches, "cohort"):
        buffer, buffered_bytes = [], 0
        for batch in group:
            start = 0
            for end, weight in enumerate(batch["weight"].to_pylist(), 1):
                if (buffered_bytes := buffered_bytes + weight) >= max_bytes:
                    yield pa.Table.from_batches([*buffer, batch[start:end]])
                    buffer, buffered_bytes, start = [], 0, end
            buffer.append(batch[start:])
        if buffered_bytes:
            yield pa.Table.from_batches(buffer)


def extract_main_text(
    pages: DataFrame, *, cohort_pages: int = 64, cohort_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Removes the site template (if the host has at least three pages), link lists and lists of records with bylines.
    Where the wrapper is inconclusive, also removes elements marked up as a menu, header, footer, sidebar, notice, ad,
    form or comment. Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined with a single newline.

    A cohort has about ``cohort_pages`` pages, or as few as 16 if they exceed ``cohort_bytes``. Null or empty HTML gives
    empty text, pages without a host are grouped as one host, and HTML of any length and depth is parsed in full. Ties
    between article elements go to the first. Duplicate rows are preserved, empty input gives no rows, and other columns
    are ignored.
    """
    weight = F.least(F.octet_length("html"), F.lit(cohort_bytes // _MIN_COHORT_PAGES))
    weight = F.greatest(weight, F.lit(cohort_bytes // cohort_pages)).cast("long")
    df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "html",
        _extract_host(F.col("url")).alias("host"),
    )
    df = df.withColumn("weight", weight)
    host_stats = df.groupBy("host").agg(
        F.round(F.sum("weight") / cohort_bytes).cast("long").alias("n_cohorts"),
        F.sum(F.octet_length("html")).alias("n_bytes"),
    )
    host_stats, metrics = save_with_metrics(
        host_stats, "hosts", n_bytes=F.sum("n_bytes")
    )
    df = skew_join(
        df, host_stats.filter(F.col("n_cohorts") > 1).drop("n_bytes"), "host", "left"
    )
    salt = F.pmod(
        F.xxhash64("page_id", "url", "html"), F.coalesce("n_cohorts", F.lit(1))
    )
    df = df.select(
        "page_id", "url", "html", "weight", F.xxhash64("host", salt).alias("cohort")
    )
    df = df.repartition(
        estimate_num_partitions(
            pages.sparkSession, metrics["n_bytes"], _PARTITION_BYTES
        ),
        "cohort",
    )

    def extract_partition(batches: Batches) -> Iterator[Columns]:
        for cohort in _iter_cohorts(batches, 3 * cohort_bytes):
            page_id, url, html = (
                cohort[name].combine_chunks() for name in ("page_id", "url", "html")
            )
            yield page_id, url, Site(as_text(html)).main_texts()

    sorted_df = df.sortWithinPartitions("cohort", "page_id", "url", "html")
    return map_batches(
        sorted_df, extract_partition, "page_id long, url string, text string"
    )
