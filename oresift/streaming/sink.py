"""A streaming sink that writes to a store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from oresift.runtime import scratch_path, scratch_scope
from oresift.sources.store import Change, Store

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that the caller has not set. A streaming query keeps the config it starts with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class StoreSink:
    """A streaming sink for the store at ``path``. Spark's checkpoint is kept in its ``progress`` subdirectory.

    With a trigger ``interval`` such as ``"1 minute"``, the job runs until stopped. Without one, it processes the
    available data and terminates. In both cases, a restart resumes from the checkpoint.

    Unbounded state is kept on disk in RocksDB. State in ``complete`` output mode is small and stays in memory.
    """

    path: str
    interval: str | None = None

    def start(
        self,
        stream: DataFrame,
        output_mode: str,
        build_changes: Callable[[Store, DataFrame], Sequence[Change]],
    ) -> StreamingQuery:
        """Start a query that commits the result of ``build_changes`` for each micro-batch, along with its batch ID.

        Spark replays a batch if it stopped before checkpointing it. A replayed batch is still computed to rebuild
        Spark's state, but is committed only if the store does not already have it. Each batch is staged to Parquet
        and read back in the caller's session, because the streaming session disables adaptive query execution.
        """
        spark = stream.sparkSession
        store = Store(spark, self.path)

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(spark):
                staging_path = scratch_path(spark, "batch")
                batch_df.write.parquet(staging_path)
                last_batch_id = store.notes.get("batch_id", -1)
                if batch_id < last_batch_id:
                    raise RuntimeError(
                        f"The progress in {self.path} is older than its tables"
                    )
                if batch_id > last_batch_id:
                    store.commit(
                        *build_changes(
                            store,
                            spark.read.schema(batch_df.schema).parquet(staging_path),
                        ),
                        batch_id=batch_id,
                    )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        with _temporary_conf_defaults(
            spark, {} if output_mode == "complete" else _ROCKSDB_STATE_STORE_CONF
        ):
            return writer.option("checkpointLocation", f"{self.path}/progress").start()
