"""Frequent itemset mining queries over review words and baskets derived from the other tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oresift.functions.itemsets import (
    distinct_choices,
    distinct_words,
    itemset_columns,
    format_itemset,
)
from oresift.maintenance.baskets import (
    ITEMSET_CHANGES,
    refresh_itemsets,
    init_itemsets_table,
)
from oresift.operators.mining import apriori, baskets, containment, patterns, son
from oresift.operators.mining.frequent import (
    frequent_itemsets,
    estimate_frequent_itemsets,
)
from oresift.operators.mining.support import MinSupport
from oresift.operators.mining.top import top_k_itemsets
from oresift.operators.partitioning import ensure_parallelism
from oresift.operators.quantiles import exact_quantiles, value_counts
from oresift.operators.relational import skew_join
from oresift.operators.salaries import NOT_ANSWERED, annualize_valid_pay
from oresift.plans import inputs
from oresift.runtime import materialize
from oresift.sources.tables import read_table

# Minimum support thresholds: the default, then those for co-rated businesses, brands and document words.
USUAL_SUPPORT = MinSupport(40, Fraction(1, 100))
CORATED_SUPPORT = MinSupport(20)
BRAND_SUPPORT = MinSupport(40, Fraction(1, 250))
DOCUMENT_SUPPORT = MinSupport(40, Fraction(4, 5))

SWEPT_PER_MILLE = (5, 10, 20, 50, 100)


def _word_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        frequent_itemsets(inputs.basket_pairs(spark, data_dir), USUAL_SUPPORT),
        "itemsets",
    )


def _items_as_columns(*names: str) -> list[Column]:
    return [F.get("items", position).alias(name) for position, name in enumerate(names)]


def _read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return containment.parse_watchlist(read_table(spark, data_dir, "watched_itemsets"))


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, deduplicated items of each basket."""
    baskets_df = baskets.build_baskets(inputs.basket_pairs(spark, data_dir))
    return baskets_df.select("basket_id", *itemset_columns(), "n_rows")


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent item with the fraction of baskets that contain it."""
    pairs = inputs.basket_pairs(spark, data_dir)
    n_baskets = F.lit(baskets.count_baskets(pairs))
    frequent_df = baskets.item_supports(pairs).filter(
        F.col("support") >= USUAL_SUPPORT.least_count(n_baskets)
    )
    return frequent_df.withColumn("basket_share", F.col("support") / n_baskets)


def candidate_pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level-2 Apriori candidates: every pair of frequent items with its support, which may be 0."""
    *_, pair_level = apriori.mine_first_levels(
        inputs.basket_pairs(spark, data_dir), USUAL_SUPPORT, 2
    )
    is_frequent = apriori.is_frequent().alias("is_frequent")
    return pair_level.counted.select(
        *_items_as_columns("item_a", "item_b"), "support", is_frequent
    )


def candidate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the level-3 Apriori candidates with their support.

    A triple is ``prunable`` without counting its support if its last two items are not a frequent pair.
    """
    *_, pair_level, triple_level = apriori.mine_first_levels(
        inputs.basket_pairs(spark, data_dir), USUAL_SUPPORT, 3
    )
    frequent_tails = pair_level.frequent.select(
        F.col("items").alias("tail"), F.lit(False).alias("prunable")
    )
    candidates = skew_join(
        triple_level.counted.withColumn("tail", F.slice("items", 2, 2)),
        frequent_tails,
        "tail",
        "left",
    )
    return candidates.fillna(True, ["prunable"]).select(
        *_items_as_columns("item_a", "item_b", "item_c"),
        "prunable",
        "support",
        apriori.is_frequent().alias("is_frequent"),
    )


def apriori_level_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count candidate and frequent itemsets per level. Reusing ``output_dir`` resumes an interrupted run."""
    store = inputs.output_store(spark, output_dir)
    return apriori.mine_with_checkpoints(
        inputs.basket_pairs(spark, data_dir), USUAL_SUPPORT, store
    )


def basket_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watchlist itemset, return the baskets that contain all of its words."""
    matches = containment.find_containing_baskets(
        inputs.basket_pairs(spark, data_dir), _read_watchlist(spark, data_dir)
    )
    return matches.select("watch_id", "basket_id", "basket_size")


def watched_itemset_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact support of each distinct watchlist itemset that occurs, and whether it is frequent."""
    pairs = inputs.basket_pairs(spark, data_dir)
    request_counts = (
        _read_watchlist(spark, data_dir)
        .groupBy("items")
        .agg(F.count("*").alias("n_requests"))
    )
    is_frequent = F.col("support") >= USUAL_SUPPORT.least_count(
        F.lit(baskets.count_baskets(pairs))
    )
    support_counts = containment.count_itemsets(pairs, request_counts)
    return support_counts.select(
        *itemset_columns(), "n_requests", "support", is_frequent.alias("is_frequent")
    )


def son_chunk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SON chunk's size and scaled support threshold, to check that the chunks are large enough."""
    return son.ChecksumChunks.of_pairs(
        inputs.basket_pairs(spark, data_dir), USUAL_SUPPORT
    ).sizes


def son_local_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first SON pass: find the locally frequent itemsets in each chunk."""
    chunks = son.ChecksumChunks.of_pairs(
        inputs.basket_pairs(spark, data_dir), USUAL_SUPPORT
    )
    local_itemsets = chunks.index().mine_chunks().join(chunks.sizes, "chunk")
    local_support = F.col("support").alias("local_support")
    return local_itemsets.select(
        "chunk", *itemset_columns(), local_support, "chunk_baskets", "local_threshold"
    )


def son_candidate_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the second SON pass: count the global support of every candidate, including false positives."""
    chunks = son.ChecksumChunks.of_pairs(
        inputs.basket_pairs(spark, data_dir), USUAL_SUPPORT
    )
    return son.verified_candidates(chunks.index()).select(
        *itemset_columns(),
        F.col("n_found").alias("n_chunks"),
        "support",
        apriori.is_frequent().alias("is_frequent"),
    )


def itemset_support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent itemsets by size at several support thresholds, mining only once at the lowest."""
    thresholds = {
        per_mille: MinSupport(USUAL_SUPPORT.count, Fraction(per_mille, 1000))
        for per_mille in SWEPT_PER_MILLE
    }
    itemsets = frequent_itemsets(
        inputs.basket_pairs(spark, data_dir), thresholds[min(thresholds)]
    )
    return patterns.count_at_thresholds(itemsets, thresholds, "per_mille").drop(
        "segment"
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive association rules with confidence of at least 0.5, and their lift, from the frequent word itemsets."""
    rules = patterns.association_rules(_word_itemsets(spark, data_dir))
    return rules.withColumn("antecedent", format_itemset("antecedent")).drop("segment")


def closed_and_maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent word itemsets and flag the maximal ones.

    The support of every frequent itemset can be derived from the closed itemsets.
    """
    closed_itemsets = patterns.closed_itemsets(_word_itemsets(spark, data_dir))
    return closed_itemsets.select(*itemset_columns(), "support", "is_maximal")


def top_itemsets(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent itemsets of two or more words, without requiring a support threshold."""
    return top_k_itemsets(inputs.basket_pairs(spark, data_dir), k).select(
        "place", *itemset_columns(), "support"
    )


def sampled_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the frequent word itemsets from a random sample of whole baskets."""
    estimates = estimate_frequent_itemsets(
        inputs.basket_pairs(spark, data_dir), USUAL_SUPPORT
    )
    return estimates.select(*itemset_columns(), "est_support", "sample_rate")


def itemsets_after_new_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored frequent itemsets with the new files and label each as emerged, stayed or dropped."""
    pairs = inputs.basket_pairs(spark, data_dir)
    store = inputs.output_store(spark, output_dir)
    init_itemsets_table(store, pairs, USUAL_SUPPORT)
    refresh_itemsets(
        store, pairs, read_table(spark, data_dir, "basket_lines"), USUAL_SUPPORT
    )
    return store.read(ITEMSET_CHANGES).select(
        *itemset_columns(), "support_before", "support_after", "outcome"
    )


def frequent_corated_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of businesses co-rated by at least 20 users."""
    pairs = (
        inputs.read_training_rows(spark, data_dir)
        .select("user_id", "item_id")
        .toDF("basket_id", "item")
    )
    return frequent_itemsets(pairs, CORATED_SUPPORT).select(
        *itemset_columns(), "support"
    )


def order_brand_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of brands frequently bought in the same order."""
    line_items = read_table(spark, data_dir, "lineitem").toDF("basket_id", "part")
    brands = (
        read_table(spark, data_dir, "part")
        .toDF("part", "item")
        .filter(F.col("item").isNotNull())
    )
    pairs = materialize(
        skew_join(line_items, brands, "part").drop("part"), "order-brands"
    )
    return frequent_itemsets(pairs, BRAND_SUPPORT).select(*itemset_columns(), "support")


def document_word_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent word itemsets that occur in at least 80% of each language's documents."""
    documents = ensure_parallelism(
        read_table(spark, data_dir, "documents").select("lang", "text")
    )
    word_baskets = documents.select(
        F.col("lang").alias("segment"), distinct_words(F.col("text")).alias("basket")
    )
    itemsets = frequent_itemsets(
        baskets.explode_baskets(baskets.assign_basket_ids(word_baskets)),
        DOCUMENT_SUPPORT,
    )
    return itemsets.select(
        F.col("segment").alias("lang"), *itemset_columns(), "support", "n_baskets"
    )


def _tool_baskets(responses: DataFrame, segment: str, *extra_cols: str) -> DataFrame:
    tools = distinct_choices(F.col("tools"), [NOT_ANSWERED])
    return baskets.assign_basket_ids(
        responses.select(
            F.col(segment).alias("segment"), tools.alias("basket"), *extra_cols
        )
    )


def survey_tool_itemsets_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sets of tools that respondents frequently use together, by country."""
    tool_baskets = _tool_baskets(inputs.read_responses(spark, data_dir), "country")
    itemsets = frequent_itemsets(baskets.explode_baskets(tool_baskets), USUAL_SUPPORT)
    return itemsets.select(
        F.col("segment").alias("country"), *itemset_columns(), "support", "n_baskets"
    )


def tool_set_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median annual salary of respondents using each frequent tool itemset, by currency."""
    tool_baskets = _tool_baskets(
        annualize_valid_pay(inputs.read_responses(spark, data_dir)),
        "currency",
        "annual_salary",
    )
    itemsets = frequent_itemsets(baskets.explode_baskets(tool_baskets), USUAL_SUPPORT)
    labeled_itemsets = itemsets.select(
        "segment", "items", format_itemset("items").alias("itemset")
    )
    matches = containment.containment_join(
        ensure_parallelism(tool_baskets), labeled_itemsets, by=["segment"]
    )
    group_keys = ["segment", "itemset"]
    medians = exact_quantiles(
        value_counts(matches, group_keys, "annual_salary"),
        group_keys,
        {"median_salary": Fraction(1, 2)},
    )
    return medians.toDF("currency", "itemset", "support", "median_salary")
