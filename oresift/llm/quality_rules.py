"""Unsupervised quality rules: two fixed thresholds, followed by outlier detection per language and source.

Distributions differ by source, so each source gets its own robust estimate. A document is rejected if its statistics,
transformed to be approximately normal, are too far from that estimate by Mahalanobis distance. This also catches
unusual combinations of values that are not extreme individually. Texts are read once and never shuffled, and no Python
worker is started.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.llm.corpus import DOCUMENT_KEY, save, save_final_result, texts, row_struct
from oresift.llm.robust_covariance import RobustCovarianceEstimator, chi_square_quantile
from oresift.llm.text_statistics import (
    COUNT_COLUMNS,
    SKETCH_COLUMNS,
    compute_text_counts,
)
from oresift.operators.relational import skew_join

# Maps each feature expression to its minimum standard deviation. Sizes are log-transformed and ratios are
# square-root-transformed to stabilize their variance.
STATISTICS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_marked_chars / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.1,
}

# Quantizing with a power-of-two scale makes coordinate sums exact in any order and limits memory use for quartiles.
_QUANTIZATION_SCALE = 256


@dataclass(frozen=True)
class QualityRules:
    """A text fails if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` percent are repeats.

    The remaining texts are outliers if their distance exceeds the cutoff for tail probability ``tail`` under a normal
    distribution. Estimates use the ``support`` fraction of a group's distinct texts, where exact duplicates and most
    near-duplicates count once. A source with fewer than ``min_texts`` distinct texts in a language falls back to the
    language-wide estimate. If the language also has too few, no outliers are flagged.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    tail: float = 0.001
    support: float = 0.75
    min_texts: int = 30

    def __post_init__(self):
        if self.min_words < 1 or not 0 < self.tail < 1:
            raise ValueError("min_words must be positive, and tail between 0 and 1")


def _group_id(*columns: str) -> Column:
    """Hash the given columns into a group ID, treating null as a distinct value."""
    return F.xxhash64(
        *(
            part
            for name in columns
            for part in (F.isnull(name), F.col(name).cast("string"))
        )
    )


def _quantize_coordinates(expressions: Iterable[str]) -> list[Column]:
    return [
        F.expr(
            f"rint({_QUANTIZATION_SCALE} * {expr}) / {_QUANTIZATION_SCALE} AS x{axis}"
        )
        for axis, expr in enumerate(expressions)
    ]


def _build_group_points(passed_df: DataFrame) -> DataFrame:
    """Return the points of each ``group``, averaging texts that share a sketch value, one sketch column at a time.

    The estimator only tolerates as many outliers as its support excludes, so without deduplication a template making
    up a third of a source would look normal. Near-duplicates with similarity ``s`` to the template remain unmerged with
    a probability of only about ``(1 - s)**2``.
    """
    means = _quantize_coordinates(f"avg(x{axis})" for axis in range(len(STATISTICS)))
    points = passed_df.withColumns(
        {name: F.coalesce(name, "text_hash") for name in SKETCH_COLUMNS}
    )
    points = points.withColumn("group", F.explode(F.array("own_group", "wider_group")))
    for i, name in enumerate(SKETCH_COLUMNS, 1):
        points = points.groupBy("group", name).agg(
            *means, *(F.min(col).alias(col) for col in SKETCH_COLUMNS[i:])
        )
    return points.drop(*SKETCH_COLUMNS)


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    group_cols = _group_id("lang", "source").alias("own_group"), _group_id(
        "lang"
    ).alias("wider_group")
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    counts = save(
        compute_text_counts(texts(documents, *group_cols), sketch=True), "text-counts"
    ).withColumn("base_failed", base_failed)
    passed_df = counts.filter(~base_failed).select(
        "*", *_quantize_coordinates(STATISTICS)
    )

    points = save(_build_group_points(passed_df), "members")
    eligible_groups = (
        points.groupBy("group")
        .count()
        .filter(F.col("count") >= rules.min_texts)
        .select("group")
    )
    eligible_groups = save(eligible_groups, "groups")
    assigned_df = skew_join(
        passed_df,
        eligible_groups.withColumn("own_group", F.col("group")),
        "own_group",
        "left",
    )
    assigned_df = assigned_df.withColumn("group", F.coalesce("group", "wider_group"))
    used_groups = eligible_groups.join(
        assigned_df.select("group").distinct(), "group", "left_semi"
    )

    estimator = RobustCovarianceEstimator(tuple(STATISTICS.values()), rules.support)
    estimates = save(
        estimator.fit(
            save(skew_join(points, used_groups, "group", "left_semi"), "points")
        ),
        "estimates",
    )
    scored_df = skew_join(assigned_df, estimates, "group", "left")
    scored_df = scored_df.select(
        *counts.columns, F.sqrt(estimator.squared_distance()).alias("distance")
    )
    is_outlier = (
        F.col("distance") > chi_square_quantile(1 - rules.tail, len(STATISTICS)) ** 0.5
    )
    results = scored_df.unionByName(
        counts.filter(base_failed), allowMissingColumns=True
    )
    return results.withColumn("kept", ~base_failed & ~is_outlier.eqNullSafe(True))


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality of each ``text`` relative to others with the same ``lang`` and ``source``.

    Returns, for each row, ``doc_id``, the counts from :func:`oresift.llm.text_statistics.compute_text_counts`,
    ``base_failed`` (whether it failed the fixed thresholds), ``kept``, and its Mahalanobis ``distance``. The distance
    is null for failed rows, which are excluded from the estimates, and when there are too few texts for an estimate.

    A null or empty text has no words and fails. A null language or source is treated as a distinct value, and null IDs
    are passed through. Duplicate rows are all returned with the same result, and a row exactly at a threshold is kept.
    Texts are never truncated, and other columns are ignored. Empty input yields an empty result.
    """
    results = save_final_result(
        documents.sparkSession,
        "quality-verdicts",
        lambda: _apply_quality_rules(documents, rules),
    )
    return results.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "distance")


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_quality` marks as kept, with all their original columns."""
    join_keys = [*DOCUMENT_KEY, "own_group"]
    results = save_final_result(
        documents.sparkSession,
        "quality-verdicts",
        lambda: _apply_quality_rules(documents, rules),
    )
    keyed_df = texts(
        documents, row_struct(), _group_id("lang", "source").alias("own_group")
    )
    rejected_keys = results.filter("NOT kept").select(*join_keys).distinct()
    return skew_join(
        keyed_df, rejected_keys, join_keys, "left_anti", null_safe=True
    ).select("row.*")
