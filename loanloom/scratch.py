"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from loanloom.functions.sql import exprs
from loanloom.session import OBSERVATION_WAIT_SECONDS


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return this process's local temporary directory, which is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="loanloom-", ignore_cleanup_errors=True)


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(_get_process_temp_dir().name)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path under ``spark.checkpoint.dir`` that nothing has used yet."""
    return f"{_get_shared_dir(spark).rstrip('/')}/loanloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write the DataFrame to a reliable checkpoint that survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame and unpersist it on exit. Lineage is kept, so lost partitions are recomputed."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    Unlike a checkpoint, this allows downstream column pruning and gives accurate size statistics for join planning.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measured(rows: DataFrame, metric_expr: str) -> tuple[DataFrame, Any]:
    """Materialize the DataFrame and return it with an aggregate metric, e.g. to check an iteration for convergence."""
    path = new_scratch_path(rows.sparkSession, "step")
    (value,) = write_measured(rows, path, [metric_expr]).values()
    return rows.sparkSession.read.schema(rows.schema).parquet(path), value


def write_measured(
    rows: DataFrame,
    folder: str,
    measures: Sequence[str],
    partition_by: Sequence[str] = (),
    **options: str,
) -> dict[str, Any]:
    """Write the DataFrame to a new Parquet directory and return aggregate metrics observed in the same pass.

    Spark reports observed metrics through its listener bus, which drops events when overloaded. On timeout,
    the metrics are recomputed from the written files to avoid blocking indefinitely.
    """
    observation = Observation()
    results = SimpleQueue()
    timeout = OBSERVATION_WAIT_SECONDS.value_in(rows.sparkSession)
    writer = rows.observe(observation, *exprs(*measures)).write.options(**options)
    writer.parquet(folder, partitionBy=list(partition_by) or None)
    Thread(target=lambda: results.put(observation.get), daemon=True).start()
    try:
        return results.get(timeout=timeout)
    except Empty:
        return (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(folder)
            .selectExpr(*measures)
            .first()
            .asDict()
        )
