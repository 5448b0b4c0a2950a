"""A weighted, compacted de Bruijn graph over the words of a corpus, used to count every frequent phrase.

Edges are the maximum-length phrases, and each connects its prefix node to its suffix node. Only edges are counted, in
a single shuffle. A node's count is the total count of its outgoing edges plus the number of text segments that end
with it. Counts of shorter phrases are derived from longer ones in the same way (:mod:`oresift.llm.word_edges`).

A node is *unary* if all of its flow enters through one edge and leaves through one edge. The edges along such nodes
always occur together, so their first occurrences are consecutive and a single sort finds paths of any length.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oresift.llm.batches import (
    Batches,
    Columns,
    as_bytes,
    map_batches,
    iter_sorted_groups,
)
from oresift.llm.corpus import estimate_num_partitions, save, save_with_metrics
from oresift.llm.word_edges import (
    FLOW_SCHEMA,
    PACKED_SCHEMA,
    Edges,
    pack_edges,
    sum_flows,
)
from oresift.operators.partitioning import distribute_to_tasks
from oresift.operators.relational import skew_join
from oresift.runtime import task_slots

UNDETERMINED = "und"

_SAMPLES_PER_SHARD = 32
# The broadcast boundaries take eight bytes per shard. Beyond this limit (about 20 TB of text), shards grow instead.
_MAX_SHARDS = 1 << 22
_BYTES_PER_WORD = 6


@dataclass(frozen=True)
class PhraseGraph:
    """All phrases of up to ``max_words`` words that occur at least ``min_count`` times in their ``lang``.

    ``paths`` has one ``phrase`` per maximal unary path, from a single edge to a whole boilerplate sentence. All edges
    and inner nodes of a path share its ``count``. ``nodes`` has the ``size``, ``phrase`` and ``count`` of all other
    nodes and of the shorter phrases. ``totals`` has the word count, ``n``, of each language.
    """

    paths: DataFrame
    nodes: DataFrame
    totals: DataFrame
    max_words: int
    min_count: int


def _batch_by_language(
    batches: Batches, max_bytes: int
) -> Iterator[tuple[str, list[bytes]]]:
    """Yield per-language batches of texts, flushing the largest buffer whenever the total reaches ``max_bytes``."""
    buffers = defaultdict(list)
    buffer_sizes = defaultdict(int)
    buffered_bytes = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), as_bytes(batch["text"])):
            buffers[lang].append(text)
            buffer_sizes[lang] += len(text) + 1
            buffered_bytes += len(text) + 1
            if buffered_bytes >= max_bytes:
                largest_lang = max(buffer_sizes, key=buffer_sizes.get)
                buffered_bytes -= buffer_sizes.pop(largest_lang)
                yield largest_lang, buffers.pop(largest_lang)
    yield from buffers.items()


def _sample_shard_boundaries(
    df: DataFrame, max_words: int, shard_edges: int
) -> np.ndarray:
    """Return keys that range-partition the edges into shards of about ``shard_edges``, splitting up hot phrases.

    The boundaries come from a sample, which affects where edges are aggregated but never the result. Texts are sampled
    with probability proportional to their length, and each sampled text contributes about one edge.
    """
    rate = min(1.0, _SAMPLES_PER_SHARD / shard_edges)
    bytes_per_sample = _BYTES_PER_WORD / rate

    def sample_edge_keys(batches: Batches) -> Iterator[Columns]:
        for lang, texts in _batch_by_language(batches, shard_edges * _BYTES_PER_WORD):
            edges = Edges.of(lang, texts, max_words)
            probs = np.repeat(
                [rate * max(1, bytes_per_sample / len(text)) for text in texts],
                np.diff(edges.text_offsets),
            )
            yield [
                edges.keys[np.random.default_rng(len(probs)).random(len(probs)) < probs]
            ]

    sampled_df = df.filter(F.rand(0) * bytes_per_sample < F.octet_length("text"))
    keys, metrics = save_with_metrics(
        map_batches(sampled_df, sample_edge_keys, "key long"),
        "edge-sample",
        n=F.count("*"),
    )
    stride = min(_SAMPLES_PER_SHARD, metrics["n"] // task_slots(df.sparkSession))
    stride = max(1, stride, math.ceil(metrics["n"] / _MAX_SHARDS))
    boundaries = keys.orderBy("key").filter(
        F.monotonically_increasing_id() % 2**33 % stride == stride - 1
    )
    return np.unique(boundaries.toArrow()["key"].to_numpy())


def _count_phrases(
    df: DataFrame, max_words: int, min_count: int, shard_edges: int
) -> DataFrame:
    """Count the frequent phrases of every size and the empty phrase, and record each edge's first occurrence."""
    spark = df.sparkSession
    boundaries = spark.sparkContext.broadcast(
        _sample_shard_boundaries(df, max_words, shard_edges)
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        for lang, texts in _batch_by_language(batches, shard_edges * _BYTES_PER_WORD):
            yield pack_edges(lang, texts, max_words, boundaries.value)

    def aggregate_shards(batches: Batches) -> Iterator[Columns]:
        for group in iter_sorted_groups(batches, "block"):
            shard = pa.Table.from_batches(group)
            for lang in pc.unique(shard["lang"]).to_pylist():
                yield from sum_flows(
                    lang,
                    shard.filter(pc.equal(shard["lang"], lang)),
                    max_words,
                    min_count,
                )

    packed = map_batches(df, pack_partition, PACKED_SCHEMA)
    shards = distribute_to_tasks(
        packed,
        F.col("block"),
        estimate_num_partitions(spark, len(boundaries.value) + 1, 2),
    )
    flows = map_batches(
        shards.sortWithinPartitions("block"), aggregate_shards, FLOW_SCHEMA
    )
    counts = flows.groupBy("lang", "size", "phrase").agg(
        F.sum("count").alias("count"), F.min(F.struct("origin", "place")).alias("first")
    )
    frequent = counts.filter((F.col("count") >= min_count) | (F.col("size") == 0))
    return save(
        frequent.select("lang", "size", "phrase", "count", "first.*"), "phrase-counts"
    )


def _link_unary_paths(edges: DataFrame, nodes: DataFrame, max_words: int) -> DataFrame:
    """Add each edge's ``source`` node, whether that node is ``unary``, and the start position of the edge's ``path``.

    Window partitions are bounded: one origin has at most as many edges as the words that a task packs in one batch.
    """
    sources = nodes.select(
        "lang", F.col("phrase").alias("source"), F.col("count").alias("flow")
    )
    edges = edges.withColumn("source", F.substring_index("phrase", " ", max_words - 1))
    window = Window.partitionBy("lang", "origin").orderBy("place")
    prev_target = F.lag(
        F.struct(
            F.substring_index("phrase", " ", 1 - max_words).alias("source"), "count"
        )
    ).over(window)
    is_unary = prev_target.eqNullSafe(F.struct("source", "count")) & (
        F.col("count") == F.col("flow")
    )
    path_start = F.max(F.when(~F.col("unary"), F.col("place"))).over(window)
    return (
        skew_join(edges, sources, ["lang", "source"])
        .withColumn("unary", is_unary)
        .withColumn("path", path_start)
    )


def build_phrase_graph(
    documents: DataFrame,
    *,
    max_words: int = 4,
    min_count: int = 30,
    shard_edges: int = 800_000,
) -> PhraseGraph:
    """Build the phrase graph of the documents' ``text`` for each ``lang``; a null language becomes ``und``.

    ASCII letters are lowercased. Texts are split into segments at ``.,;:!?`` and at line and page breaks, and segments
    into words at spaces and tabs. Phrases never cross segments, and overlapping occurrences are all counted.

    Null and empty texts contribute nothing, duplicate rows are each counted, and texts are never truncated. Empty input
    gives empty tables, and other columns are ignored. ``shard_edges`` bounds task memory and never affects the result.
    """
    if not 2 <= max_words <= 8 or min_count < 1:
        raise ValueError("max_words must be from 2 to 8, and min_count positive")
    lang, text = (
        F.make_valid_utf8(F.col(name).cast("string")) for name in ("lang", "text")
    )
    df = documents.select(
        F.coalesce(lang, F.lit(UNDETERMINED)).alias("lang"), text.alias("text")
    )
    counts = _count_phrases(df, max_words, min_count, shard_edges)
    size = F.col("size")

    edges = save(
        _link_unary_paths(
            counts.filter(size == max_words),
            counts.filter(size == max_words - 1),
            max_words,
        ),
        "edges",
    )
    new_words = F.when(F.col("unary"), F.substring_index("phrase", " ", -1)).otherwise(
        F.col("phrase")
    )
    path_phrase = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", new_words.alias("added"))))[
            "added"
        ],
        " ",
    )
    paths = edges.groupBy("lang", "origin", "path", "count").agg(
        path_phrase.alias("phrase")
    )
    inner_nodes = edges.filter("unary").select("lang", F.col("source").alias("phrase"))
    nodes = counts.filter(size.between(1, max_words - 1)).join(
        inner_nodes, ["lang", "phrase"], "left_anti"
    )
    compacted = nodes.unionByName(
        paths.withColumn("size", F.lit(max_words)), allowMissingColumns=True
    )
    compacted = save(
        compacted.select("lang", "size", "phrase", "count"), "phrase-graph"
    )
    return PhraseGraph(
        compacted.filter(size == max_words).drop("size"),
        compacted.filter(size < max_words),
        counts.filter(size == 0).select("lang", F.col("count").alias("n")),
        max_words,
        min_count,
    )
