"""Partitioning strategies and metrics on how rows are distributed across partitions."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from oresift.functions.numbers import ceil_div, hash_bucket
from oresift.operators import parcels
from oresift.operators.parcels import Batches
from oresift.operators.relational import running_total, skew_join
from oresift.runtime import (
    materialize_with_metrics,
    shuffle_partition_count,
    task_slots,
)

# Pickle the module by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(parcels)

# Maximum number of task waves. Beyond this, each task processes several blocks sequentially.
_MAX_WAVES = 16

# Target rows per task; fewer rows do not justify the overhead of a separate task.
_ROWS_PER_TASK = 200_000


def partition_count(rows: DataFrame) -> int:
    """Return the number of partitions, including empty ones. Free for a scan; runs the shuffles of any other plan."""
    return rows.rdd.getNumPartitions()


def ensure_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan before expensive per-row work if it has too few splits to keep every core busy."""
    slots = task_slots(scan.sparkSession)
    return scan.repartition(slots) if partition_count(scan) < slots else scan


def repartition_for_expansion(
    rows: DataFrame, n_output_rows: int, *keys: str
) -> DataFrame:
    """Repartition before a step that expands the data to ``n_output_rows``; Spark sizes tasks by input only."""
    n_tasks = min(
        shuffle_partition_count(rows.sparkSession),
        math.ceil(n_output_rows / _ROWS_PER_TASK),
    )
    return rows.repartition(n_tasks, *keys) if n_tasks > 1 else rows


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_bucket: int = 500
) -> DataFrame:
    """Run an inner join whose output may be far larger than its inputs, partitioned by output size.

    Adaptive query execution splits keys by input bytes, so a key with a few thousand rows on each side would stay
    in one task. Instead, both sides of each key are salted into buckets, and every pair of buckets is joined as a
    separate grid cell. Both inputs are read twice.
    """
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    n_left = F.count_if("is_left")
    n_right = F.count_if(~F.col("is_left"))
    grid = tagged_keys.groupBy(key).agg(
        ceil_div(n_left, rows_per_bucket).alias("_rows"),
        ceil_div(n_right, rows_per_bucket).alias("_columns"),
        (n_left * n_right).alias("_size"),
    )
    grid, metrics = materialize_with_metrics(
        grid.where("_size > 0"), "join-grid", size=F.sum("_size")
    )
    max_tasks = _MAX_WAVES * shuffle_partition_count(left.sparkSession)
    n_tasks = max(1, min(max_tasks, math.ceil((metrics["size"] or 0) / _ROWS_PER_TASK)))
    join_keys = [key, "_rows", "_columns"]

    def add_salt(rows: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salted = skew_join(rows, grid.select(*join_keys), key).withColumn(
            salt_col, hash_bucket(F.col(salt_col), *rows.columns)
        )
        replicas = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.col(replica_col) - 1)
        )
        return salted.withColumn(replica_col, replicas).repartition(n_tasks, *join_keys)

    joined = add_salt(left, "_rows", "_columns").join(
        add_salt(right, "_columns", "_rows").hint("merge"), join_keys
    )
    return joined.drop("_rows", "_columns")


def count_blocks(spark: SparkSession, work: int | None, work_per_block: int) -> int:
    """Return the number of blocks needed to stay within ``work_per_block``, with at least one per core."""
    return max(task_slots(spark), math.ceil((work or 0) / work_per_block))


def assign_blocks(
    rows: DataFrame,
    order_by: Sequence[str],
    work: Column,
    total_work: int,
    n_blocks: int,
) -> DataFrame:
    """Assign each row a ``block`` by cumulative work over ``order_by``, which must order the rows uniquely.

    No block exceeds its share by more than one row's work.
    """
    capacity = total_work // n_blocks + 1
    totals = running_total(rows, [], order_by, work, "_filled")
    return totals.withColumn(
        "block", F.call_function("div", F.col("_filled") - work, F.lit(capacity))
    ).drop("_filled")


def distribute_to_tasks(rows: DataFrame, group_id: Column, n_tasks: int) -> DataFrame:
    """Partition rows by ``task = group_id % n_tasks``. Hashing a few groups would leave a third of the tasks idle."""
    return rows.withColumn("task", (group_id % n_tasks).cast("int")).repartitionById(
        n_tasks, "task"
    )


def count_tasks(spark: SparkSession, n_blocks: int) -> int:
    """Return the number of tasks used to process ``n_blocks`` blocks."""
    return min(n_blocks, _MAX_WAVES * shuffle_partition_count(spark))


def group_by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows by their ``block``, an index below ``n_blocks``."""
    return distribute_to_tasks(
        rows, F.col("block"), count_tasks(rows.sparkSession, n_blocks)
    ).groupBy("task", "block")


def apply_to_blocks(
    rows: DataFrame,
    n_tasks: int,
    work: Callable[[Batches], Batches],
    schema: str,
    rising: Sequence[str] = (),
) -> DataFrame:
    """Apply ``work`` to each block's rows, replicating every row to all blocks in its ``blocks`` column.

    Rows are shuffled as :mod:`oresift.operators.parcels`; ``rising`` names the sorted integer list columns to
    delta-encode.
    """
    payload_schema = to_arrow_schema(rows.drop("blocks").schema)

    def run_block(batches: Batches) -> Batches:
        yield from work(parcels.deserialize_batches(batches, payload_schema, rising))

    serialized = rows.mapInArrow(
        lambda batches: parcels.wrap(batches, payload_schema, rising),
        parcels.PARCEL_SCHEMA,
    )
    return (
        distribute_to_tasks(serialized, F.col("block"), n_tasks)
        .groupBy("task", "block")
        .applyInArrow(run_block, schema)
    )


def with_partition_id(rows: DataFrame) -> DataFrame:
    """Tag every row with its current ``partition_id``."""
    return rows.withColumn("partition_id", F.spark_partition_id())


def repartition_round_robin(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition rows round-robin and tag them with their ``partition_id``."""
    return with_partition_id(rows.repartition(n_partitions))


def repartition_by_key(rows: DataFrame, key: str, n_partitions: int) -> DataFrame:
    """Hash-partition rows by ``key`` and tag them with their ``partition_id``."""
    return with_partition_id(rows.repartition(n_partitions, key))


def partition_sizes(tagged: DataFrame, n_partitions: int) -> DataFrame:
    """Return ``n_rows`` per ``partition_id``, including empty partitions."""
    all_partitions = tagged.sparkSession.range(0, n_partitions, 1, 1).select(
        F.col("id").cast("int").alias("partition_id"), F.lit(0).alias("weight")
    )
    return (
        tagged.select("partition_id", F.lit(1).alias("weight"))
        .unionByName(all_partitions)
        .groupBy("partition_id")
        .agg(F.sum("weight").alias("n_rows"))
    )


def key_counts_by_partition(tagged: DataFrame, key: str) -> DataFrame:
    """Return ``n_rows`` per key and partition, with the partition's total row count as ``partition_rows``."""
    counts = tagged.groupBy(key, "partition_id").agg(F.count("*").alias("n_rows"))
    return counts.withColumn(
        "partition_rows", F.sum("n_rows").over(Window.partitionBy("partition_id"))
    )
