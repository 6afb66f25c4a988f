"""Row numbering and lag/lead lookups that avoid sending a whole table or key to a single task.

Spark processes each window partition in one task. These operators instead range-partition the rows into *blocks*
of roughly equal size, so a hot key spans many blocks. Windows run within each block, and one summary row per
block carries values across block boundaries.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import exprs, column_list, quoted
from loanloom.scratch import checkpoint
from loanloom.session import create_local_dataframe

BLOCK = "_block"


def with_row_number(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, in the given order."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so checkpoint to ensure that counting and numbering see the same blocks.
    blocks = checkpoint(
        ordered.selectExpr(
            "*",
            f"spark_partition_id() AS {BLOCK}",
            "monotonically_increasing_id() AS _position",
        )
    )
    block_stats = sorted(
        blocks.groupBy(BLOCK).agg(*exprs("count(*)", "min(_position)")).collect()
    )
    starts = accumulate((size for _, size, _ in block_stats), initial=1)
    offsets = [
        (block, start - min_position)
        for (block, _, min_position), start in zip(block_stats, starts)
    ]
    joined = blocks.join(
        F.broadcast(
            create_local_dataframe(
                df.sparkSession, offsets, f"{BLOCK} int, _shift long"
            )
        ),
        BLOCK,
    )
    return joined.selectExpr(
        f"_position + _shift AS {quoted(output_col)}", *map(quoted, df.columns)
    )


def with_block_id(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Add the ``BLOCK`` column required by ``with_previous`` and ``with_next``. Rows may be filtered in between."""
    return checkpoint(
        df.repartitionByRange(key, *order_by).selectExpr(
            "*", f"spark_partition_id() AS {BLOCK}"
        )
    )


def with_previous(
    blocks: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the previous non-null value of ``value_expr`` within each key, like ``lag`` with IGNORE NULLS."""
    return _with_neighbour(blocks, key, order_by, value_expr, output_col, "ASC")


def with_next(
    blocks: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the next non-null value of ``value_expr`` within each key, like ``lead`` with IGNORE NULLS."""
    return _with_neighbour(blocks, key, order_by, value_expr, output_col, "DESC")


def _with_neighbour(
    blocks: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_expr: str,
    output_col: str,
    direction: str,
) -> DataFrame:
    order_clause = ", ".join(f"{quoted(column)} {direction}" for column in order_by)
    in_block_expr = f"""last({value_expr}, true) OVER (PARTITION BY {quoted(key)}, {BLOCK} ORDER BY {order_clause}
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        blocks.selectExpr("*", f"{in_block_expr} AS _inside")
        .join(
            F.broadcast(
                _get_block_carryover(blocks, key, order_by, value_expr, direction)
            ),
            [key, BLOCK],
            "left",
        )
        .selectExpr(
            "* EXCEPT (_inside, _carried)",
            f"coalesce(_inside, _carried) AS {quoted(output_col)}",
        )
    )


def _get_block_carryover(
    blocks: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_expr: str,
    direction: str,
) -> DataFrame:
    """Return one row per block with its first key and that key's last non-null value from preceding blocks."""
    first_agg, last_agg = ("min", "max") if direction == "ASC" else ("max", "min")
    candidate = f"struct({quoted(key)} AS key, struct({column_list(order_by)}) AS position, {value_expr} AS value)"
    boundaries = blocks.groupBy(BLOCK).agg(
        *exprs(
            f"{first_agg}({quoted(key)}) AS entering",
            f"{last_agg}(if({value_expr} IS NULL, NULL, {candidate})) AS leaving",
        )
    )
    unpivoted = boundaries.selectExpr(
        BLOCK,
        "stack(2, false, leaving.key, leaving.value, true, entering, NULL) AS (is_start, key, value)",
    )
    carryover_expr = f"""last(value, true) OVER (PARTITION BY key ORDER BY {BLOCK} {direction}
                                          RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    block_starts = unpivoted.selectExpr(
        BLOCK, "is_start", f"key AS {quoted(key)}", f"{carryover_expr} AS _carried"
    ).filter("is_start")
    return block_starts.drop("is_start")
