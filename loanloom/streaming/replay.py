"""Replay stored rows through a streaming job to backfill its tables or test it on real data."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.operators.ordering import with_row_number
from loanloom.scratch import new_scratch_path
from loanloom.session import in_parallel
from loanloom.storage.files import HadoopFileStore
from loanloom.streaming.runner import read_file_stream

DEFAULT_NUM_CHUNKS = 3

# Takes one stream per table. The query must terminate once all available data is processed. It is called once per
# chunk, so every chunk after the first is processed by a job resuming from its checkpoint.
StartJob = Callable[..., StreamingQuery]


def replay(
    start_job: StartJob, *dfs: DataFrame, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> None:
    """Replay the DataFrames unchanged in roughly equal chunks, for jobs whose result doesn't depend on row order."""
    chunk_expr = f"monotonically_increasing_id() % {num_chunks} AS portion"
    _replay_chunks(
        start_job, [df.selectExpr("*", chunk_expr) for df in dfs], num_chunks
    )


def replay_in_stored_order(
    start_job: StartJob, parquet_df: DataFrame, num_chunks: int = DEFAULT_NUM_CHUNKS
) -> None:
    """Replay a DataFrame read directly from Parquet in equal chunks, ordered by file path and then row index.

    Chunk boundaries don't depend on how rows are divided into files or how Spark splits those files.
    """
    with_position_df = parquet_df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    numbered_df = with_row_number(with_position_df, ["_file", "_row"], "_number")
    chunk_expr = (
        f"(_number - 1) * {num_chunks} div {max(parquet_df.count(), 1)} AS portion"
    )
    _replay_chunks(
        start_job,
        [numbered_df.selectExpr("* EXCEPT (_number, _file, _row)", chunk_expr)],
        num_chunks,
    )


def _replay_chunks(
    start_job: StartJob, dfs: Sequence[DataFrame], num_chunks: int
) -> None:
    spark = dfs[0].sparkSession
    inboxes = [HadoopFileStore(spark, new_scratch_path(spark, "replay")) for _ in dfs]
    streams = in_parallel(
        spark, (partial(_stage_chunks, df, inbox) for df, inbox in zip(dfs, inboxes))
    )
    for chunk_id in range(num_chunks):
        for inbox in inboxes:
            if inbox.exists(f"held/portion={chunk_id}"):
                inbox.publish(f"held/portion={chunk_id}", f"arrived/{chunk_id}")
        start_job(*streams).awaitTermination()


def _stage_chunks(portioned: DataFrame, inbox: HadoopFileStore) -> DataFrame:
    """Write the rows partitioned by chunk, and return a stream that reads each chunk once it is published."""
    df = portioned.drop("portion")
    portioned.write.parquet(inbox.locate("held"), partitionBy="portion")
    if not inbox.exists("held/portion=0"):
        df.limit(0).write.parquet(inbox.locate("held/portion=0"))
    inbox.make_folder("arrived")
    return read_file_stream(df.sparkSession, inbox.locate("arrived"), df.schema)
