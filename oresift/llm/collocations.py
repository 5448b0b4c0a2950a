"""Collocation mining on a compacted de Bruijn graph: finds phrases whose subphrases rarely occur separately.

Each path is scored as a unit. Its edges share subphrases, so each subphrase is looked up only once. Its internal nodes
occur only within the path, so they need no lookup and are not candidates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.llm.corpus import save, save_final_result
from oresift.llm.de_bruijn import PhraseGraph, build_phrase_graph
from oresift.operators.relational import running_total, skew_join

PERFECT_SCORE = 1_000_000

# Grouping key for a path or node: its language, its first candidate, and the length and count its candidates share.
_CARRIER_COLUMNS = ["lang", "first", "size", "a"]


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal so that its products can exceed 64 bits without overflow."""
    return count.cast("decimal(19, 0)")


def _get_subphrase_counts(graph: PhraseGraph) -> DataFrame:
    """Return every subphrase of a path or node that is shorter than its candidates, with its position and count."""
    nodes_and_paths = graph.nodes.filter("size > 1").unionByName(
        graph.paths.withColumn("size", F.lit(graph.max_words))
    )
    words = F.col("words")

    def build_ngrams(length: Column) -> Column:
        def build_ngram(start: Column) -> Column:
            phrase = F.array_join(F.slice(words, start + 1, length), " ")
            return F.struct(
                length.alias("length"), start.alias("start"), phrase.alias("phrase")
            )

        return F.transform(F.sequence(F.lit(0), F.size(words) - length), build_ngram)

    subphrases = (
        nodes_and_paths.select(
            "lang",
            "size",
            F.col("count").alias("a"),
            F.split("phrase", " ").alias("words"),
        )
        .withColumn("first", F.array_join(F.slice(words, 1, F.col("size")), " "))
        .select(
            *_CARRIER_COLUMNS,
            F.inline(
                F.flatten(
                    F.transform(F.sequence(F.lit(1), F.col("size") - 1), build_ngrams)
                )
            ),
        )
    )
    with_counts = skew_join(
        subphrases, graph.nodes.drop("size"), ["lang", "phrase"], "left"
    )
    return with_counts.withColumn("count", F.coalesce("count", "a"))


def _find_min_dice_splits(subphrases: DataFrame, max_words: int) -> DataFrame:
    """Return each candidate's split with the lowest Dice score, with the left and right counts as ``l`` and ``r``."""
    by_length = (
        F.sort_array(
            F.collect_list(
                F.when(F.col("length") == length, F.struct("start", "phrase", "count"))
            )
        )
        for length in range(1, max_words)
    )
    size = F.col("size")
    start = F.col("start")
    ngrams = F.col("parts")

    def score_split(k: Column) -> Column:
        left = ngrams[k - 1][start]
        right = ngrams[size - k - 1][start + k]
        score = F.call_function(
            "div",
            _widen_count(F.col("a")) * (2 * PERFECT_SCORE),
            _widen_count(left["count"]) + right["count"],
        )
        phrase = F.concat_ws(" ", left["phrase"], right["phrase"])
        fields = {
            "score": score,
            "k": k,
            "l": left["count"],
            "r": right["count"],
            "phrase": phrase,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return (
        subphrases.groupBy(*_CARRIER_COLUMNS)
        .agg(F.array(*by_length).alias("parts"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.size(ngrams[0]) - size)))
        .select(
            "lang",
            "a",
            F.array_min(F.transform(F.sequence(F.lit(1), size - 1), score_split)).alias(
                "cut"
            ),
        )
        .select("lang", "a", "cut.*")
    )


def score_collocations(
    graph: PhraseGraph, covered_share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Score each multi-word phrase unless a single longer phrase covers at least ``covered_share`` of its occurrences.

    ``a`` is the count of ``phrase``. Splitting it after ``k`` words gives subphrases with counts ``l`` and ``r`` and
    the Dice ``score`` ``2a / (l + r)``, in integer millionths. The lowest-scoring split is used, with ties broken by
    the smallest ``k``.
    """
    if not 0 < covered_share <= 1:
        raise ValueError("covered_share must be above 0 and at most 1")
    subphrases = save(_get_subphrase_counts(graph), "phrase-parts")
    is_covered = (
        _widen_count(F.col("a")) * covered_share.denominator
        >= _widen_count(F.col("count")) * covered_share.numerator
    )
    covered = subphrases.filter((F.col("length") > 1) & is_covered).select(
        "lang", "phrase"
    )
    return _find_min_dice_splits(subphrases, graph.max_words).join(
        covered, ["lang", "phrase"], "left_anti"
    )


def mine_collocations(
    documents: DataFrame,
    *,
    max_words: int = 4,
    min_count: int = 30,
    covered_share: Fraction = Fraction(4, 5),
    top: int | None = 2000,
    shard_edges: int = 800_000,
) -> DataFrame:
    """Find the ``top`` collocations per ``lang`` in the documents' ``text``, or all of them if ``top`` is None.

    Returns ``lang``, ``rank``, the columns of :func:`score_collocations`, and ``n``, the language's total word count.
    Phrases are ranked by score, then count, then byte order. All arithmetic is exact.

    A null language is treated as ``und``. Null and empty texts contribute nothing, duplicate rows are each counted,
    texts are never truncated, empty input gives empty output, and other columns are ignored. See
    :func:`build_phrase_graph` for the tokenization rules.
    """

    def build_result() -> DataFrame:
        graph = build_phrase_graph(
            documents, max_words=max_words, min_count=min_count, shard_edges=shard_edges
        )
        scored = save(score_collocations(graph, covered_share), "phrase-scores")
        ranked = running_total(
            scored, ["lang"], [F.desc("score"), F.desc("a"), "phrase"], F.lit(1), "rank"
        )
        top_ranked = ranked if top is None else ranked.filter(F.col("rank") <= top)
        return skew_join(top_ranked, graph.totals, "lang").select(
            "lang", "rank", "phrase", "a", "l", "r", "n", "score", "k"
        )

    return save_final_result(documents.sparkSession, "collocations", build_result)
