"""Start streaming queries and write their micro-batches to tables exactly once."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from loanloom.scratch import cached
from loanloom.storage.table import Table
from loanloom.storage.warehouse import Warehouse

# Above this many paths, Spark launches a job just to list a table's files.
COMPACT_AT_PARTS = 32

_LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch. Spark retries it after a failure, so each write commits the batch ID together with the rows."""

    rows: DataFrame
    number: int

    def is_due_for(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to the table."""
        last_batch_id = table.version().properties.get(_LAST_BATCH, -1)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.name} is at batch {last_batch_id}, the stream at {self.number}: its checkpoint was lost"
            )
        return last_batch_id < self.number

    def append(self, table: Table, rows: DataFrame) -> None:
        """Call ``Table.append`` unless this batch is already committed to the table."""
        if self.is_due_for(table):
            table.append(rows, {_LAST_BATCH: self.number})
            table.compact(COMPACT_AT_PARTS)

    def upsert(
        self,
        table: Table,
        rows: DataFrame,
        key: Sequence[str],
        properties: Mapping[str, str] | None = None,
        **options,
    ) -> None:
        """Call ``Table.upsert`` unless this batch is already committed to the table."""
        if self.is_due_for(table):
            table.upsert(
                rows, key, {**(properties or {}), _LAST_BATCH: self.number}, **options
            )
            table.compact(COMPACT_AT_PARTS)


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files from a directory and its subdirectories, regardless of file age.

    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger``.
    """
    options = {"recursiveFileLookup": "true", "maxFileAge": "36500d", **options}
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(str(path))
    )


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint stored in the warehouse under ``name``.

    If ``every`` sets a trigger interval, such as '1 minute', the query runs until stopped. Otherwise it processes all
    available data and terminates. Each batch is cached, so the source is read once and ``process_batch`` can plan
    joins using the batch's actual size.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            process_batch(MicroBatch(batch_df, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_cached_batch)
        .trigger(**trigger)
        .start(checkpointLocation=warehouse.files.locate(f"_streams/{name}"))
    )
