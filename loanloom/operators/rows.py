"""Operators to union, deduplicate and replicate rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from loanloom.functions.sql import column_list, quoted
from loanloom.operators.sizing import get_shuffle_partitions

COPIES_PER_CHUNK = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls rank lowest.

    Spark applies a filter on ``row_number`` on the map side too, so each input partition shuffles at most one row
    per key, however many rows the key has.
    """
    order_clause = ", ".join(f"{quoted(column)} DESC NULLS LAST" for column in order_by)
    rank = (
        f"row_number() OVER (PARTITION BY {column_list(key)} ORDER BY {order_clause})"
    )
    return rows.selectExpr("*", f"{rank} AS _rank").filter("_rank = 1").drop("_rank")


def repeat_in_place(rows: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in its ``times`` column, without a shuffle.

    Spark holds all copies of a row in memory, so use this only when the counts are known to be small.
    """
    return rows.selectExpr(
        "*", f"explode(array_repeat(true, int({times}))) AS _copy"
    ).drop(times, "_copy")


def repeat_spread(rows: DataFrame, times: str) -> DataFrame:
    """Replicate rows like ``repeat_in_place``, but split large counts into chunks distributed across tasks."""
    # A square-root chunk size keeps both the chunks per row and the copies per chunk small.
    chunk_size = f"greatest(ceil(sqrt({times})), {COPIES_PER_CHUNK})"
    chunks = (
        rows.filter(f"{times} > {COPIES_PER_CHUNK}")
        .selectExpr("*", f"explode(sequence(0L, {times} - 1, {chunk_size})) AS _start")
        .selectExpr(
            f"* EXCEPT ({times}, _start)",
            f"least({times} - _start, {chunk_size}) AS {times}",
        )
        # An explicit partition count stops AQE from coalescing partitions that are small only before the explode.
        .repartition(get_shuffle_partitions(rows.sparkSession))
    )
    return repeat_in_place(
        rows.filter(f"{times} <= {COPIES_PER_CHUNK}").unionByName(chunks), times
    )
