"""Spark session setup, tuning settings, small local DataFrames, and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run overflows the default codegen cache of 100 classes, which would force recompilation for each table.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a task write a table's settled and active partitions concurrently instead of sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


class Setting(NamedTuple):
    """An integer tuning setting read from the Spark config. It affects query plans, never results."""

    name: str
    default: int

    def value_in(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# A join key with more rows than this is salted across several tasks.
ROWS_PER_SLICE = Setting("spark.loanloom.join.rowsPerSlice", 50_000)
# Up to this row count, a full table rewrite is cheaper than first finding the directories that a batch affects.
FULL_REWRITE_MAX_ROWS = Setting("spark.loanloom.upsert.rewriteWholeUpToRows", 5_000_000)
# How long to wait for a completed write's observed metrics before computing them from the output files instead.
OBSERVATION_WAIT_SECONDS = Setting("spark.loanloom.write.observationWaitSeconds", 60)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Results do not depend on the settings."""
    builder = SparkSession.builder.appName("loanloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a run report, through Arrow so that it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def in_parallel[T](spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all jobs to finish before raising the first failure, so no write keeps running in the background.
    """
    jobs = list(jobs)
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
