"""Helpers for starting streaming queries and replaying batch tables as streams."""

import math
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rainroute.runtime import files
from rainroute.runtime.concurrency import run_concurrently
from rainroute.runtime.scratch import temporary_folder
from rainroute.runtime.session import get_unset_settings, is_local_mode, overridden

_CHANGELOG_CONFIG_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Some jobs keep every distinct report in the date window in state, so store it on disk rather than on the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG_CONFIG_KEY: "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query, using the RocksDB state store unless the session configures another.

    The first run fixes ``state_partitions`` for the lifetime of the checkpoint. It defaults to the session's number
    of shuffle partitions.
    """
    partition_config = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with overridden(
        spark, get_unset_settings(spark, _ROCKSDB_STATE_CONFIG) | partition_config
    ):
        return writer.option("checkpointLocation", checkpoint).start()


def catch_up(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    state_partitions: int | None = None,
) -> None:
    """Resume a streaming query, process all available input, and stop.

    State is checkpointed as snapshots by default, because a changelog would be replayed row by row on every restart.
    """
    with overridden(spark, get_unset_settings(spark, {_CHANGELOG_CONFIG_KEY: "false"})):
        query = start(
            spark, writer.trigger(availableNow=True), checkpoint, state_partitions
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    tables: Sequence[DataFrame],
    build_writer: Callable[..., DataStreamWriter],
    batches: int = 3,
) -> None:
    """Replay batch tables through a streaming job, passing one stream per table to ``build_writer``.

    Rows arrive in batches in storage order, regardless of event time. The query stops after each batch and resumes
    from its checkpoint for the next, as it does in scheduled runs.
    """
    spark = tables[0].sparkSession
    # The checkpoint is temporary, so local mode can avoid opening Spark's default 200 state store partitions.
    partitions_unset = spark.conf.get("spark.sql.shuffle.partitions", None) is None
    state_partitions = (
        spark.sparkContext.defaultParallelism
        if partitions_unset and is_local_mode(spark)
        else None
    )
    with temporary_folder(spark, "replay") as temp_dir:
        feed_factories = (
            partial(_FileStreamFeed, df, f"{temp_dir}/feed{index}", batches)
            for index, df in enumerate(tables)
        )
        feeds = run_concurrently(spark, feed_factories)
        writer = build_writer(*(feed.stream for feed in feeds))
        for batch_index in range(batches):
            for feed in feeds:
                feed.release(batch_index)
            catch_up(spark, writer, f"{temp_dir}/checkpoint", state_partitions)


class _FileStreamFeed:
    """Stages a table as Parquet files and appends them, batch by batch, to a file stream's source directory."""

    def __init__(self, rows: DataFrame, folder: str, batches: int):
        self._spark = rows.sparkSession
        self._held = f"{folder}/held"
        self._inbox = f"{folder}/inbox"
        rows.write.option(
            "maxRecordsPerFile", math.ceil(rows.count() / (2 * batches))
        ).parquet(self._held)
        self._batches = np.array_split(
            files.list_names(self._spark, self._held), batches
        )
        files.make_folder(self._spark, self._inbox)
        self.stream = self._spark.readStream.schema(rows.schema).parquet(self._inbox)

    def release(self, batch_index: int) -> None:
        if paths := [f"{self._held}/{name}" for name in self._batches[batch_index]]:
            self._spark.read.schema(self.stream.schema).parquet(*paths).write.parquet(
                self._inbox, mode="append"
            )
