"""Intermediate results that outlive any executor, in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import cycle
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainroute.runtime import files
from rainroute.runtime.session import is_local_mode, overridden

BROADCAST_BYTES = 64 * 2**20


class ConvergenceError(RuntimeError):
    """Raised when a loop reaches its iteration limit without converging. No partial result is returned."""


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a local temporary one only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rainroute-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/{label}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a uniquely named scratch folder and delete it on exit."""
    folder = new_scratch_path(spark, label)
    files.make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = files.resolve(spark, folder)
        fs.delete(hadoop_path, True)


def land(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back. ``folder`` must not already exist."""
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def loop_state(
    spark: SparkSession, label: str
) -> Iterator[Callable[..., tuple[DataFrame, dict]]]:
    """Yield a function that saves an iteration's state and returns the saved DataFrame with any requested aggregates.

    Only the two most recent states are retained, and both are deleted on exit.
    """
    slots = cycle(range(2))

    def save_state(rows: DataFrame, *aggregates: Column) -> tuple[DataFrame, dict]:
        state_path = f"{folder}/{next(slots)}"
        rows.write.parquet(state_path, mode="overwrite")
        state_df = spark.read.schema(rows.schema).parquet(state_path)
        return state_df, (
            state_df.agg(*aggregates).first().asDict() if aggregates else {}
        )

    with temporary_folder(spark, label) as folder:
        yield save_state


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage.

    With ``spark.cleaner.referenceTracking.cleanCheckpoints``, Spark deletes the files once they are unreferenced.
    """
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Partitions on a lost executor are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # Let AQE coalesce partitions. Otherwise even a tiny table keeps every shuffle partition and writes a file for each.
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if the estimated size of ``lookup`` is within ``max_bytes``, otherwise a sort-merge join.

    Intended for joins directly after a large scan, where Spark would start shuffling before it knows the size.
    Estimating the size scans ``lookup``, so it should come from a ``checkpoint``.
    """
    estimated_bytes = (
        lookup.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(lookup) if estimated_bytes <= max_bytes else lookup.hint("merge")
