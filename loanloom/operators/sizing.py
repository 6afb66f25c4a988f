"""Size-based broadcast and partitioning decisions. Estimates come from the JVM, as PySpark has no public API for them."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Parquet's usual row group size, and the size below which Spark doesn't split a file.
ROW_GROUP_BYTES = 128 * 2**20
MIN_SPLIT_BYTES = 4 * 2**20

MIN_BYTES_PER_TASK = 2**19
MIN_BYTES_PER_FILE = 8 * 2**20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_unsplittable(
    df: DataFrame, least_bytes_per_task: int = MIN_BYTES_PER_TASK
) -> DataFrame:
    """Repartition a small input across cores before expensive parsing. Large inputs are returned unchanged.

    A file of up to ``ROW_GROUP_BYTES`` is often one Parquet row group, which only a single task can read.
    """
    size_bytes = 0 if df.isStreaming else estimate_size_bytes(df)
    if not least_bytes_per_task < size_bytes <= ROW_GROUP_BYTES:
        return df
    target_partitions = min(
        ceil(size_bytes / least_bytes_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    input_partitions = (
        len(df.inputFiles())
        if size_bytes <= MIN_SPLIT_BYTES
        else _count_nonempty_partitions(df)
    )
    return (
        df.repartition(target_partitions)
        if target_partitions > 2 * input_partitions
        else df
    )


def compact_small_output(df: DataFrame, max_bytes: int) -> DataFrame:
    """Repartition an output of at most ``max_bytes`` if writing it would otherwise produce many small files."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_files = max(
        ceil(max_bytes / MIN_BYTES_PER_FILE),
        min(max_bytes // MIN_BYTES_PER_TASK, num_cores),
        1,
    )
    return (
        df.repartition(num_files)
        if get_shuffle_partitions(df.sparkSession) > 4 * max(num_files, num_cores)
        else df
    )


def _count_nonempty_partitions(df: DataFrame) -> int:
    return df.selectExpr("spark_partition_id()").distinct().count()
