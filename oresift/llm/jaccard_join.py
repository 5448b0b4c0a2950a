"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using adaptive prefix filtering.

1. A count sketch over all documents orders shingles by ascending frequency.
2. Identical texts are deduplicated into one node, indexed by its prefix: its rarest shingles, extended based on
   estimated cost.
3. Two nodes are candidates if their prefixes share as many tokens as both prefix lengths require. Pairs are enumerated
   only for rare tokens. Nodes with a hot token instead join the group of the smallest node with that token, provided
   enough of their shingles follow it to reach the threshold (the positional filter of Xiao et al., 2008).
   Groups with dissimilar members are re-keyed on multiple tokens (:mod:`oresift.llm.loose_groups`).
4. Groups are split into tiles of bounded size. Each tile verifies its shingle sets and emits only a spanning forest.
5. In a multi-tile group, nodes outside the largest component are compared with all nodes that pass the size and
   positional filters, so no edge is missed. No further comparisons are made within the largest component, which is
   where large numbers of near-duplicates end up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oresift.llm.batches import (
    Batches,
    Columns,
    BroadcastHandle,
    as_bytes,
    build_list_array,
    map_batches,
    map_slices,
    sizes_to_offsets,
    slice_batches,
    iter_sorted_groups,
)
from oresift.llm.components import find_connected_components
from oresift.llm.corpus import (
    estimate_num_partitions,
    save,
    save_with_metrics,
    save_final_result,
    texts,
    row_struct,
)
from oresift.llm.loose_groups import is_loose, regroup
from oresift.llm.shingle_sets import (
    ShingleOrder,
    bit_sketch,
    distinct,
    find_set_components,
    shingle_hashes,
    sketch_cells,
)
from oresift.llm.tiles import (
    assign_initial_tiles,
    assign_final_tiles,
    find_unresolved_groups,
    with_block_counts,
    prune_by_size,
)
from oresift.operators.relational import skew_join

_STRIPE_CELLS = 1 << 12
_BYTES_PER_CELL = 512
_FEWEST_SKETCH_BITS = 18
_MOST_SKETCH_BITS = 24
# Fixed per-node weight added to the shingle count, which limits the number of short texts in a tile.
_NODE_WEIGHT = 500
_PARTITION_WEIGHT = 1 << 22
# Regrouping a text is assumed to cost as much as replicating it to this many tiles.
_REGROUPING_COST = 16


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    Texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least ``threshold``.
    The other settings only affect performance: the sketch has ``2 ** sketch_bits`` cells (sized from the corpus by
    default), tokens shared by more than ``crowd`` nodes are not expanded into pairs, and each side of a tile holds
    about ``tile_shingles`` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_bits: int | None = None
    crowd: int = 8
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        has_too_few_cells = (
            self.sketch_bits is not None and 1 << self.sketch_bits < _STRIPE_CELLS
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1 or has_too_few_cells:
            raise ValueError(
                "Use at least one word, a threshold above 0 and up to 1, and at least 12 sketch bits."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point error."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _with_text_digest(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    return (
        texts(documents, *extra_cols)
        .drop("text_hash")
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )


def _choose_sketch_bits(texts_df: DataFrame) -> int:
    """Size the sketch for a few dozen shingles per cell, capped so that it can be broadcast."""
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(
        max((n_bytes // _BYTES_PER_CELL).bit_length(), _FEWEST_SKETCH_BITS),
        _MOST_SKETCH_BITS,
    )


def _build_shingle_order(texts_df: DataFrame, settings: JoinSettings) -> ShingleOrder:
    """Order shingles by frequency, building one count sketch per task and summing the sketches by stripe."""
    n_cells = 1 << (settings.sketch_bits or _choose_sketch_bits(texts_df))

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(n_cells, np.uint32)
        for batch in slice_batches(batches):
            hashes = np.concatenate(
                shingle_hashes(as_bytes(batch["text"]), settings.shingle_words)
            )
            np.add.at(counts, sketch_cells(hashes, n_cells), np.uint32(1))
        stripes = counts.reshape(-1, _STRIPE_CELLS)
        nonzero_stripes = np.flatnonzero(stripes.any(axis=1))
        yield nonzero_stripes, [stripes[idx].tobytes() for idx in nonzero_stripes]

    def sum_stripes(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in slice_batches(batches, "counts"):
            for stripe, counts in zip(
                batch["stripe"].to_pylist(), as_bytes(batch["counts"])
            ):
                sums[stripe] = sums.get(stripe, np.int64(0)) + np.frombuffer(
                    counts, np.uint32
                )
        yield list(sums), [
            np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()
            for total in sums.values()
        ]

    schema = "stripe int, counts binary"
    sketch = np.zeros((n_cells // _STRIPE_CELLS, _STRIPE_CELLS), np.uint32)
    partial_counts = map_batches(texts_df.select("text"), count_shingles, schema)
    for stripe, counts in map_batches(
        partial_counts.repartition("stripe"), sum_stripes, schema
    ).collect():
        sketch[stripe] = np.frombuffer(counts, np.uint32)
    return ShingleOrder(sketch.ravel())


def _nodes(texts_df: DataFrame, settings: JoinSettings) -> tuple[DataFrame, int]:
    """Return one node per distinct text, along with the total weight of all nodes.

    The columns are ``node``, ``digest``, ``first_id``, ``n_shingles``, ``sketch``, ``matches`` and ``prefix``.
    """
    order = BroadcastHandle(
        texts_df.sparkSession, _build_shingle_order(texts_df, settings)
    )
    ratio = settings.ratio

    def compute_prefixes(batch: pa.RecordBatch) -> Columns:
        sets = [
            distinct(hashes)
            for hashes in shingle_hashes(
                as_bytes(batch["text"]), settings.shingle_words
            )
        ]
        tokens, matches = zip(
            *(order.value.prefix(shingles, ratio) for shingles in sets)
        )
        prefix = build_list_array(
            np.concatenate(tokens).view(np.int64),
            sizes_to_offsets([len(part) for part in tokens]),
        )
        return (
            batch["doc_id"],
            batch["digest"],
            list(map(len, sets)),
            list(map(bit_sketch, sets)),
            matches,
            prefix,
        )

    schema = "doc_id long, digest binary, n_shingles long, sketch int, matches int, prefix array<long>"
    prefixes = map_slices(texts_df, compute_prefixes, schema)
    nodes = prefixes.groupBy("digest", "n_shingles", "sketch", "matches", "prefix").agg(
        F.min("doc_id").alias("first_id")
    )
    # Sort first so that a retried task assigns the same IDs as the original attempt.
    with_ids = nodes.sortWithinPartitions("digest").withColumn(
        "node", F.monotonically_increasing_id()
    )
    nodes, metrics = save_with_metrics(
        with_ids, "nodes", weight=F.sum(F.col("n_shingles") + _NODE_WEIGHT)
    )
    return nodes, metrics["weight"] or 0


def _rare_token_pairs(rare_postings: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return both nodes of each pair that shares enough rare tokens, with the first node as ``hub``."""
    posting_lists = rare_postings.groupBy("token")
    posting_lists = posting_lists.agg(
        F.sort_array(F.collect_list(F.struct("node", "n_shingles", "matches"))).alias(
            "holders"
        )
    )
    # Near-duplicates share many tokens, so count identical posting lists before exploding them into pairs.
    posting_lists = (
        posting_lists.groupBy("holders")
        .count()
        .select("*", F.posexplode("holders").alias("place", "one"))
    )
    pairs = posting_lists.select(
        "one",
        "count",
        F.explode(F.slice("holders", F.col("place") + 2, settings.crowd)).alias(
            "other"
        ),
    )
    sizes = "one.n_shingles", "other.n_shingles"
    pairs = pairs.filter(
        F.least(*sizes) * settings.ratio.denominator
        >= F.greatest(*sizes) * settings.ratio.numerator
    )
    pairs = pairs.groupBy("one", "other").agg(F.sum("count").alias("n_shared"))
    candidates = pairs.filter(
        F.col("n_shared") >= F.least("one.matches", "other.matches")
    )
    members = candidates.select(
        F.col("one.node").alias("hub"), F.inline(F.array("one", "other"))
    )
    return members.select(
        "hub", "node", "n_shingles", F.col("n_shingles").alias("overlap")
    )


def _hot_token_members(hot_postings: DataFrame, rare_postings: DataFrame) -> DataFrame:
    """Return the nodes with hot tokens, each with an upper bound on its ``overlap`` with others in the same ``hub``.

    Before their first shared hot token, two nodes can share only rare tokens. That count is taken to be less than
    ``matches``, because otherwise the nodes are already paired by their rare tokens.
    """
    members = hot_postings.groupBy(
        "hub", "node", "n_shingles", "sketch", "matches"
    ).agg(F.min("place").alias("place"))
    members = members.join(rare_postings.groupBy("node").count(), "node", "left")
    max_rare_overlap = F.least(
        F.coalesce("count", F.lit(0)), F.col("matches") - 1, "place"
    )
    overlap = max_rare_overlap + F.col("n_shingles") - F.col("place")
    return members.select(
        "hub", "node", "n_shingles", overlap.alias("overlap"), "sketch"
    )


def _with_max_partner_size(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Deduplicate members and add ``weight`` and ``reach``, the largest partner size their max ``overlap`` allows."""
    numerator, denominator = settings.ratio.as_integer_ratio()
    max_size = F.call_function(
        "div", F.max("overlap") * (denominator + numerator), F.lit(numerator)
    ) - F.col("n_shingles")
    members = save(
        members.groupBy(members.drop("overlap").columns).agg(max_size.alias("reach")),
        "reaches",
    )
    return members.withColumn("weight", F.col("n_shingles") + _NODE_WEIGHT)


def _get_member_texts(
    texts_df: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the nodes that appear in ``members``, joined with their ``text``."""
    member_nodes = nodes.join(members.select("node").distinct(), "node")
    return (
        texts_df.select("digest", "text")
        .dropDuplicates(["digest"])
        .join(member_nodes, "digest")
    )


def _compute_shingles(contents: DataFrame, settings: JoinSettings) -> DataFrame:
    def hash_shingles(batch: pa.RecordBatch) -> Columns:
        sets = [
            distinct(hashes)
            for hashes in shingle_hashes(
                as_bytes(batch["text"]), settings.shingle_words
            )
        ]
        return np.repeat(
            batch["node"].to_numpy(), list(map(len, sets))
        ), np.concatenate(sets).view(np.int64)

    return save(
        map_slices(
            contents.select("node", "text"), hash_shingles, "node long, shingle long"
        ),
        "shingles",
    )


def _build_candidate_groups(
    texts_df: DataFrame, nodes: DataFrame, corpus_weight: int, settings: JoinSettings
) -> DataFrame:
    """Assign nodes to groups (:mod:`oresift.llm.tiles`) so that every matching pair is a candidate in some group."""
    postings = nodes.select(
        "node",
        "n_shingles",
        "sketch",
        "matches",
        F.posexplode("prefix").alias("place", "token"),
    )
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("n_nodes"), F.min("node").alias("hub")
    )
    shared = save(
        skew_join(postings, token_stats.filter(F.col("n_nodes") > 1), "token"),
        "shared-tokens",
    )
    rare, hot = (
        shared.filter((F.col("n_nodes") <= settings.crowd) == is_rare)
        for is_rare in (True, False)
    )
    members = _with_max_partner_size(
        _hot_token_members(hot, rare).unionByName(
            _rare_token_pairs(rare, settings), True
        ),
        settings,
    )

    # Only hot-token members have a sketch. Regroup their loose groups only if the cost exceeds the corpus weight.
    hot_members = prune_by_size(members.filter(F.isnotnull("sketch")))
    loose_groups = hot_members.groupBy("hub").agg(
        is_loose(settings.ratio).alias("is_loose"), F.sum("weight").alias("weight")
    )
    cost = F.col("weight") * F.greatest(
        F.lit(1.0), F.col("weight") / (settings.tile_shingles * _REGROUPING_COST)
    )
    loose_groups, metrics = save_with_metrics(
        loose_groups.filter("is_loose"), "loose-groups", cost=F.sum(cost)
    )
    if (metrics["cost"] or 0) > corpus_weight:
        to_regroup = skew_join(members, loose_groups, "hub", "left_semi")
        regrouped = regroup(
            _compute_shingles(
                _get_member_texts(texts_df, nodes, prune_by_size(to_regroup)), settings
            ),
            settings.ratio,
        )
        members = skew_join(members, loose_groups, "hub", "left_anti").unionByName(
            _with_max_partner_size(regrouped, settings), True
        )
    return prune_by_size(
        members.groupBy("hub", "node", "n_shingles", "weight").agg(
            F.max("reach").alias("reach")
        )
    )


def _verify(
    tiles: DataFrame, contents: DataFrame, settings: JoinSettings, weight: int | None
) -> DataFrame:
    """Verify the candidates in each ``tile`` and return edges from each ``node`` to its smallest connected ``root``."""

    def find_edges(batches: Batches) -> Iterator[Columns]:
        edge_arrays = [np.zeros((2, 0), np.int64)]
        for group in iter_sorted_groups(batches, "tile"):
            nodes, matches, sets, prefixes = [], [], [], []
            for batch in slice_batches(group):
                nodes += batch["node"].to_pylist()
                matches += batch["matches"].to_pylist()
                sets += map(
                    distinct,
                    shingle_hashes(as_bytes(batch["text"]), settings.shingle_words),
                )
                prefixes += list(batch["prefix"].to_numpy(zero_copy_only=False))
            root_indices = find_set_components(
                sets, prefixes, np.array(matches), settings.ratio
            )
            edges = np.array([nodes, np.take(nodes, root_indices)])
            edge_arrays.append(edges[:, edges[0] != edges[1]])
        yield np.hstack(edge_arrays)

    tile_texts = skew_join(tiles.select("tile", "node"), contents, "node")
    tile_texts = tile_texts.repartition(
        estimate_num_partitions(tile_texts.sparkSession, weight, _PARTITION_WEIGHT),
        "tile",
    )
    return save(
        map_batches(
            tile_texts.sortWithinPartitions("tile", "node"),
            find_edges,
            "node long, root long",
        ),
        "tile-links",
    )


def _find_component_roots(
    texts_df: DataFrame, nodes: DataFrame, corpus_weight: int, settings: JoinSettings
) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component. Root nodes are omitted."""
    members, metrics = save_with_metrics(
        _build_candidate_groups(texts_df, nodes, corpus_weight, settings),
        "groups",
        weight=F.sum("weight"),
    )
    contents = save(
        _get_member_texts(texts_df, nodes, members).select(
            "node", "matches", "prefix", "text"
        ),
        "candidate-texts",
    )

    members = with_block_counts(members, settings.tile_shingles)
    roots = find_connected_components(
        _verify(assign_initial_tiles(members), contents, settings, metrics["weight"])
    )

    unresolved, metrics = save_with_metrics(
        find_unresolved_groups(members, roots), "unsettled", weight=F.sum("weight")
    )
    if not metrics["weight"]:
        return roots
    tiles, metrics = save_with_metrics(
        assign_final_tiles(unresolved, settings.tile_shingles),
        "tiles",
        weight=F.sum("weight"),
    )
    return find_connected_components(
        roots.union(_verify(tiles, contents, settings, metrics["weight"]))
    )


def _cluster_distinct_texts(documents: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return ``digest``, ``n_shingles``, ``component_id`` and ``leads`` for each distinct text.

    ``leads`` is true for the representative of each cluster.
    """

    def build_clusters() -> DataFrame:
        texts_df = _with_text_digest(documents)
        nodes, corpus_weight = _nodes(texts_df, settings)
        clustered = nodes.join(
            _find_component_roots(texts_df, nodes, corpus_weight, settings),
            "node",
            "left",
        )
        clustered = clustered.select(
            "digest", "n_shingles", "first_id", F.coalesce("root", "node").alias("root")
        )
        representatives = clustered.groupBy("root").agg(
            F.min(F.struct(F.isnull("first_id"), "first_id", "digest")).alias("top")
        )
        is_representative = F.col("digest") == F.col("top.digest")
        return skew_join(clustered, representatives, "root").select(
            "digest",
            "n_shingles",
            F.col("top.first_id").alias("component_id"),
            is_representative.alias("leads"),
        )

    return save_final_result(documents.sparkSession, "text-classes", build_clusters)


def find_near_duplicate_clusters(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    Words are split on ASCII whitespace, with A-Z lowercased; shingles are compared by 64-bit hash. A text shorter
    than one shingle is treated as a single shingle. A text that is null or has no words matches nothing and forms its
    own component. The threshold is inclusive, and duplicate rows match each other. Texts are never truncated.
    A component whose IDs are all null has a null ``component_id``. Empty input produces empty output.
    """
    clustered = skew_join(
        _with_text_digest(documents).drop("text"),
        _cluster_distinct_texts(documents, settings),
        "digest",
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return clustered.select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row with the smallest ID per :func:`find_near_duplicate_clusters` cluster, preserving all columns."""
    texts_df = _with_text_digest(documents, row_struct())
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    min_id_row = F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id"))
    representatives = (
        _cluster_distinct_texts(documents, settings).filter("leads").select("digest")
    )
    deduplicated = (
        texts_df.filter(has_words)
        .groupBy("digest")
        .agg(min_id_row.alias("row"))
        .join(representatives, "digest")
    )
    return (
        deduplicated.select("row")
        .union(texts_df.filter(~has_words).select("row"))
        .select("row.*")
    )
