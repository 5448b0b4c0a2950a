"""Regroup dissimilar texts that share high-frequency tokens, such as combinations of a few boilerplate passages.

A single token cannot separate such texts, so their groups are keyed by several. Exact shingle frequencies are computed
first, giving a sufficiently fine ordering for any corpus, and shingles that occur in the same set of texts are merged
into one weighted *bundle*. Texts are then grouped by the possible prefixes of their shared bundles (prefix filtering).
A text can skip only a limited number of shingles and still meet the similarity threshold, so it has few candidates for
the next shared bundle, and each candidate defines a smaller group. Singleton groups are dropped. Any two texts that
meet the threshold remain in a common group, keyed by the bundles they actually share.
"""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oresift.functions.numbers import ceil_div
from oresift.llm.corpus import save, save_with_metrics
from oresift.llm.shingle_sets import SKETCH_BITS
from oresift.llm.sorted_arrays import count_below
from oresift.operators.relational import skew_join, union_all

# A group is loose if the mean similarity of its members is below this fraction of the threshold.
_LOOSE_SHARE = 0.65
# Maximum key length and row growth factor. A group at either limit goes to tiled comparison without further splitting.
_LONGEST_KEY, _MOST_GROWTH = 16, 128
# Stop splitting all groups once a longer key retains over this fraction of their pairs, as with near-duplicates.
_STALLED_SHARE = 0.9


def is_loose(threshold: Fraction) -> Column:
    """Aggregate that flags loose groups. Above-chance agreement of ``sketch`` bits estimates pairwise similarity."""
    biases = (
        F.avg(2 * F.getbit("sketch", F.lit(bit)) - 1) for bit in range(SKETCH_BITS)
    )
    return sum(bias * bias for bias in biases) / SKETCH_BITS < _LOOSE_SHARE * float(
        threshold
    )


def _bundle_shingles(shingles: DataFrame) -> DataFrame:
    """Return each ``node``'s ``bundles``, rarest first, and their start ``offsets`` plus the final end offset."""
    bundle = F.bit_xor(F.xxhash64("node")).alias("bundle")
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("n_nodes"), bundle
    )
    bundles = (
        skew_join(shingles, shingle_stats, "shingle")
        .groupBy("node", "n_nodes", "bundle")
        .count()
    )
    with_ends = bundles.withColumn(
        "end",
        F.sum("count").over(Window.partitionBy("node").orderBy("n_nodes", "bundle")),
    )
    sorted_bundles = F.sort_array(F.collect_list(F.struct("end", "bundle")))
    offsets = F.array_prepend(sorted_bundles["end"], 0)
    return with_ends.groupBy("node").agg(
        sorted_bundles["bundle"].alias("bundles"), offsets.alias("offsets")
    )


def regroup(shingles: DataFrame, threshold: Fraction) -> DataFrame:
    """Group nodes by their distinct ``shingle`` rows so that any pair meeting ``threshold`` shares a group.

    Each output row has the group's ``hub``, a member ``node``, its ``n_shingles`` and its maximum possible ``overlap``
    within that group.
    """
    offsets, position, skipped, choice = map(
        F.col, ("offsets", "at", "skipped", "choice")
    )
    n_shingles = F.element_at(offsets, -1)
    node_bundles = save(
        _bundle_shingles(shingles).withColumn("n_shingles", n_shingles), "bundles"
    )

    def extend_keys(members: DataFrame) -> DataFrame:
        """Emit each member once per one-bundle extension of its key. A choice past the last bundle ends the key."""
        expanded = skew_join(members.drop("n_shingles"), node_bundles, "node")
        expanded = expanded.withColumn(
            "choice", F.explode(F.sequence(position, position + F.col("n_choices") - 1))
        )
        next_state = {
            "skipped": skipped + offsets[choice] - offsets[position],
            "at": choice + 1,
        }
        return with_choice_count(
            expanded.withColumns(
                {"key": F.xxhash64("key", F.get("bundles", choice)), **next_state}
            )
        )

    def with_choice_count(members: DataFrame) -> DataFrame:
        slack = (
            n_shingles
            - ceil_div(n_shingles * threshold.numerator, threshold.denominator)
            - skipped
        )
        n_choices = F.when(
            position < F.size(offsets),
            count_below(offsets, offsets[position] + slack + 1) - position,
        )
        return members.select(
            "key",
            "node",
            "n_shingles",
            "at",
            "skipped",
            "growth",
            n_choices.alias("n_choices"),
        )

    initial_state = {
        "key": F.lit(0),
        "at": F.lit(0),
        "skipped": F.lit(0),
        "growth": F.lit(1.0),
    }
    members, finished, prev_n_pairs = (
        with_choice_count(node_bundles.withColumns(initial_state)),
        [],
        math.inf,
    )
    can_split = (F.col("growth") <= _MOST_GROWTH).eqNullSafe(True)
    pair_count = F.sum(F.col("size") - 1.0)
    for key_length in itertools.count(1):
        members = extend_keys(members)
        groups = members.groupBy("key").agg(
            F.count("*").alias("size"),
            F.min("node").alias("hub"),
            (F.max("growth") * F.avg("n_choices")).alias("growth"),
        )
        members = skew_join(members.drop("growth"), groups.filter("size > 1"), "key")
        members, metrics = save_with_metrics(
            members, "keyed-groups", splits=F.bool_or(can_split), n_pairs=pair_count
        )
        if (
            not metrics["splits"]
            or key_length == _LONGEST_KEY
            or metrics["n_pairs"] > _STALLED_SHARE * prev_n_pairs
        ):
            break
        finished.append(members.filter(~can_split))
        members, prev_n_pairs = members.filter(can_split), metrics["n_pairs"]
    overlap = (F.col("n_shingles") - skipped).alias("overlap")
    return union_all([*finished, members]).select("hub", "node", "n_shingles", overlap)
