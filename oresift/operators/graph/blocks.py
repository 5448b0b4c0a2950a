"""Ratings partitioned once by user and once by item, for algorithms that alternate between the two sides.

Ids are hash-partitioned into blocks, whose ratings are packed into arrays and cached. Each superstep shuffles one
message from each block to every block it shares ratings with, so an id's values are sent at most once per block and
ratings are never reshuffled. The query plan of a superstep does not depend on the number of values per id.

For large inputs, ratings are shuffled to their block with compact keys (:mod:`oresift.operators.keys`), and each full
id is sent only once. The memory used per rating is therefore independent of id length.

For wide value vectors, ids are partitioned by :mod:`oresift.operators.graph.communities` instead of by hash, so most
of an id's neighbours share a block and need only one copy of its values.

An id with too many ratings for a block is a hot key, flagged in the ``busy`` columns. Its ratings stay in its
neighbours' blocks, which send it partial sums instead of their values, so an item rated by every user causes no skew.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from typing import Self

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oresift.functions.numbers import hash_bucket
from oresift.operators.graph import kernel
from oresift.operators.graph.communities import (
    item_communities,
    user_communities,
    with_community,
)
from oresift.operators.keys import choose_key_encoder, whole_id
from oresift.operators.partitioning import (
    apply_to_blocks,
    distribute_to_tasks,
    assign_blocks,
)
from oresift.operators.ratings import PAIR_KEY, aggregate_by_pair
from oresift.operators.relational import skew_join
from oresift.runtime import (
    SHUFFLE_CLEANUP_SETTING,
    releasing_shuffles,
    scratch_folder,
    scratch_path,
    scratch_scope,
    task_slots,
)

# Pickle the kernel by value so that executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(kernel)

OTHER_SIDE = {"user_id": "item_id", "item_id": "user_id"}

# Maximum ratings per block, maximum incoming values per block, and minimum ratings that justify a separate task.
_LARGEST_BLOCK = 2_000_000
_MOST_NUMBERS = 8_000_000
_SMALLEST_BLOCK = 50_000

# With fewer values per id or fewer full blocks, community detection would shuffle more data than it saves.
_LEAST_GROUPED_WIDTH, _LEAST_GROUPED_BLOCKS = 4, 4

# Shuffle files stay on disk until a job ends, so limit its supersteps to send at most this many values (4 GB).
_STEPS_PER_JOB, _NUMBERS_PER_JOB = 14, 500_000_000

# The partitioning is known, so plan a multi-step job only once, and truncate the long plan string sent to listeners.
_FIXED_PLANS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.constraintPropagation.enabled": False,
    "spark.sql.codegen.useIdInClassName": False,
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.maxPlanStringLength": 10_000,
}


def _make_superstep(
    rule: kernel.UpdateRule | None,
    next_rule: kernel.UpdateRule | None,
    width: int,
    n_tasks: int,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the cogroup function for one superstep.

    A block computes its values with ``rule``, or takes the initial values if there is none. It then emits messages
    for ``next_rule``, or the final values if there is none.
    """

    def superstep(incoming: pa.Table, packed: pa.Table) -> pa.Table:
        if not len(packed):
            return pa.table({})
        block = kernel.Block(packed)
        values = (
            block.receive(incoming, rule) if rule else block.arrange(incoming, width)
        )
        return (
            block.send(values, next_rule, n_tasks)
            if next_rule
            else block.listed(values)
        )

    return superstep


class RatingGraph:
    """Block-partitioned ratings for update rules with up to ``width`` values per id. Use as a context manager.

    Each side has ``n_tasks`` partitions, holding enough blocks to keep each block near ``block_ratings`` ratings. Both
    are derived from the data unless given, and neither affects results. The blocks are cached in a separate session
    and recomputed from a materialised table if an executor is lost. If ``grouped``, the input is already such a table:
    the stored output of :func:`oresift.operators.ratings.aggregate_by_pair`.
    """

    def __init__(
        self,
        ratings: DataFrame,
        width: int,
        n_tasks: int | None = None,
        block_ratings: int | None = None,
        *,
        grouped: bool = False,
    ):
        self._spark = ratings.sparkSession
        self._session = ratings.sparkSession.newSession()
        for name, value in _FIXED_PLANS.items():
            self._session.conf.set(name, value)
        self._session.conf.set(SHUFFLE_CLEANUP_SETTING, True)
        self._folder = scratch_folder(self._spark)

        if grouped:
            edges, n_edges = (
                ratings.select(*PAIR_KEY, "times", "rating"),
                ratings.count(),
            )
        else:
            observation = Observation()
            edges = self._store(
                aggregate_by_pair(ratings.select(*PAIR_KEY, "rating")).observe(
                    observation, F.count("*").alias("n")
                )
            )
            n_edges = observation.get["n"]
        block_ratings = block_ratings or min(_LARGEST_BLOCK, _MOST_NUMBERS // width)
        self._n_cells = n_edges
        min_blocks = max(1, math.ceil(n_edges / block_ratings))
        self._n_tasks = n_tasks or max(
            min_blocks, min(task_slots(self._spark), n_edges // _SMALLEST_BLOCK)
        )
        self._n_blocks = self._n_tasks * math.ceil(min_blocks / self._n_tasks)
        self._session.conf.set("spark.sql.shuffle.partitions", self._n_tasks)

        skew_threshold = block_ratings // 4
        self._counts = {
            key: self._store(edges.groupBy(key).count())
            for key in PAIR_KEY
            if n_edges > skew_threshold
        }
        self._id_key = (
            choose_key_encoder(*(ids.select(key) for key, ids in self._counts.items()))
            if self._counts
            else whole_id
        )
        self._places: dict[str, DataFrame] = {}
        if width >= _LEAST_GROUPED_WIDTH and min_blocks >= _LEAST_GROUPED_BLOCKS:
            with scratch_scope(self._spark), releasing_shuffles(self._spark):
                edges = self._store(self._place(edges, skew_threshold))
        elif min_blocks > 1:
            edges = self._flag_busy(edges, skew_threshold)
            edges = (
                self._store(edges)
                if any(f"busy_{key}" in edges.columns for key in PAIR_KEY)
                else edges
            )
        self._blocks = {key: self._pack(edges, key).persist() for key in PAIR_KEY}
        self._without_ids = {
            key: blocks.drop("ids").groupBy("task", "block")
            for key, blocks in self._blocks.items()
        }
        self._message_schema = StructType.fromDDL(kernel.MESSAGE_SCHEMA)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for blocks in self._blocks.values():
            blocks.unpersist()
        self._folder.discard()

    def ids(self, key: str) -> DataFrame:
        """Return the distinct ``user_id`` or ``item_id`` values."""
        return self._blocks[key].select(F.explode("ids").alias(key))

    def plan(
        self, key: str, values: DataFrame, rules: Sequence[kernel.UpdateRule]
    ) -> DataFrame:
        """Build a query that applies the rules to alternating sides, starting from the values of side ``key``.

        ``values`` has the id column ``key`` and an array column ``values``. The result has the corresponding columns
        for the side updated last, plus ``n_ratings``.
        """
        initial = values.select(F.col(key).alias("id"), "values")
        if self._places:
            initial = initial.join(self._places[key].select("id", "block"), "id")
        else:
            initial = initial.withColumn("block", hash_bucket(self._n_blocks, "id"))
        incoming = self._deal(self._in_own_session(initial))
        for rule, next_rule in zip([None, *rules], [*rules, None]):
            key = OTHER_SIDE[key] if rule else key
            blocks = (
                self._without_ids[key]
                if rule and next_rule
                else self._blocks[key].groupBy("task", "block")
            )
            step = _make_superstep(rule, next_rule, rules[0].width, self._n_tasks)
            # Spark re-aliases the right side's columns, so keep the plan that grows with each step on the left.
            cogrouped = incoming.groupBy("task", "block").cogroup(blocks)
            if next_rule:
                incoming = cogrouped.applyInArrow(
                    step, self._message_schema
                ).repartitionById(self._n_tasks, "task")
        return cogrouped.applyInArrow(step, kernel.VALUE_SCHEMA).withColumnRenamed(
            "id", key
        )

    def run(
        self, key: str, values: DataFrame, rules: Sequence[kernel.UpdateRule]
    ) -> DataFrame:
        """Execute :meth:`plan`, checkpointing to scratch space every few steps.

        Only the final result is kept, and it stays readable after the graph is closed.
        """
        n_steps = max(
            1,
            min(
                _STEPS_PER_JOB,
                _NUMBERS_PER_JOB // max(1, self._n_cells * rules[0].width),
            ),
        )
        with ExitStack() as cleanup:
            for start in range(0, len(rules), n_steps):
                query = self.plan(key, values, rules[start : start + n_steps])
                with cleanup.pop_all():
                    if start + n_steps < len(rules):
                        folder = scratch_folder(self._spark)
                        cleanup.callback(folder.discard)
                        path = self._write(query, f"{folder.path}/values")
                    else:
                        path = self._write(query, scratch_path(self._spark, "values"))
                key, values = query.columns[0], self._spark.read.schema(
                    query.schema
                ).parquet(path)
        return values

    def _write(self, df: DataFrame, path: str | None = None) -> str:
        """Write Parquet and return its path. The default location is deleted when the graph is closed."""
        path = path or f"{self._folder.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    def _store(self, df: DataFrame) -> DataFrame:
        return self._spark.read.schema(df.schema).parquet(self._write(df))

    def _in_own_session(self, df: DataFrame) -> DataFrame:
        """Bind ``df`` to the graph's session. This works because a plan runs in the session of its leftmost input."""
        return self._session.read.schema(df.schema).parquet().limit(0).union(df)

    def _flag_busy(self, edges: DataFrame, skew_threshold: int) -> DataFrame:
        """Add a ``busy_<key>`` flag column for each side that has hot keys."""
        flagged = edges
        for key in PAIR_KEY:
            flags = self._counts[key].select(
                key, (F.col("count") > skew_threshold).alias(f"busy_{key}")
            )
            hot_keys = self._store(flags.filter(f"busy_{key}"))
            if not hot_keys.isEmpty():
                flagged = skew_join(flagged, hot_keys, key, "left").fillna(False)
        return flagged

    def _place(self, edges: DataFrame, skew_threshold: int) -> DataFrame:
        """Add ``block_<key>`` and ``busy_<key>`` for both sides, assigning ids to blocks in community order."""
        user_labels = user_communities(edges)
        assigned = edges
        for key, communities in zip(
            PAIR_KEY, (user_labels, item_communities(edges, user_labels))
        ):
            ids = with_community(self._counts[key], key, communities)
            ids = assign_blocks(
                ids, ["community", key], F.col("count"), self._n_cells, self._n_blocks
            )
            ids = ids.select(key, "block", F.col("count") > skew_threshold).toDF(
                "id", "block", "busy"
            )
            self._places[key] = self._store(ids)
            assigned = skew_join(
                assigned,
                self._places[key].toDF(key, f"block_{key}", f"busy_{key}"),
                key,
            )
        return assigned

    def _deal(self, df: DataFrame) -> DataFrame:
        return distribute_to_tasks(
            df.withColumn("block", F.col("block").cast("int")),
            F.col("block"),
            self._n_tasks,
        )

    def _names(self, key: str) -> DataFrame:
        """Return one row per id of a side: its encoded key as ``id``, the original as ``name``, and its ``block``."""
        hashed = (
            self._counts[key]
            .select(key, hash_bucket(self._n_blocks, key))
            .toDF("id", "block")
        )
        ids = self._places[key] if self._places else hashed
        return ids.select(self._id_key(F.col("id")), "id", "block").toDF(
            "id", "name", "block"
        )

    def _pack(self, edges: DataFrame, key: str) -> DataFrame:
        def side_columns(id_column: str) -> list:
            is_hot = (
                F.col(f"busy_{id_column}")
                if f"busy_{id_column}" in edges.columns
                else F.lit(False)
            )
            block = (
                F.col(f"block_{id_column}")
                if f"block_{id_column}" in edges.columns
                else hash_bucket(self._n_blocks, id_column)
            )
            return [self._id_key(F.col(id_column)), block, is_hot]

        df = edges.select(
            *side_columns(key), *side_columns(OTHER_SIDE[key]), "times", "rating"
        )
        df = df.toDF(
            "id",
            "block",
            "busy",
            "other_id",
            "other_block",
            "other_busy",
            "times",
            "rating",
        )
        if f"busy_{key}" in edges.columns:
            # A hot key only needs the blocks of its non-hot neighbours, not the individual ratings.
            is_remote = F.col("busy") & ~F.col("other_busy")
            routes = df.filter(is_remote).groupBy(
                "id", "block", "busy", "other_block", "other_busy"
            )
            placeholder_id = self._id_key(F.lit("")).alias("other_id")
            routes = routes.agg(
                F.sum("times").alias("times"),
                placeholder_id,
                F.lit(0.0).alias("rating"),
            )
            df = df.filter(~is_remote).unionByName(routes)
        if self._counts:
            df = df.unionByName(self._names(key), allowMissingColumns=True)
        df = df.withColumns(
            {name: F.col(name).cast("int") for name in ("block", "other_block")}
        )
        df = self._in_own_session(df.withColumn("blocks", F.array("block")))
        packed = apply_to_blocks(df, self._n_tasks, kernel.pack, kernel.BLOCK_SCHEMA)
        return self._deal(packed).sortWithinPartitions("task", "block")
