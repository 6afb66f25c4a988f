"""Event-time history operators: change detection, validity periods and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.sql import column_list, quoted
from loanloom.operators.ordering import BLOCK, with_block_id, with_next, with_previous


def _filter_run_starts(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    blocks = with_block_id(df, key, [time_col])
    lagged = with_previous(
        blocks,
        key,
        [time_col],
        f"struct({column_list([time_col, *value_cols])})",
        "previous",
    )
    is_unchanged = " AND ".join(
        f"previous.{column} <=> {column}" for column in map(quoted, value_cols)
    )
    return lagged.filter(f"previous IS NULL OR NOT ({is_unchanged})")


def find_run_starts(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return the first row of each run of consecutive rows with equal ``value_cols``, using null-safe comparison.

    The input must have one row per non-null key and time. The added struct ``previous`` holds the time and values
    of the preceding row, and is null for the first row of each key.
    """
    return _filter_run_starts(df, key, time_col, value_cols).drop(BLOCK)


def build_validity_periods(
    df: DataFrame, key: str, time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Return one SCD Type 2 row per run (see ``find_run_starts``), valid until the key's next run starts."""
    periods = with_next(
        _filter_run_starts(df, key, time_col, value_cols),
        key,
        [time_col],
        quoted(time_col),
        "valid_to",
    )
    return periods.selectExpr(
        *map(quoted, [key, *value_cols]),
        f"{quoted(time_col)} AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, time_col: str, version_time_col: str
) -> DataFrame:
    """Join each row to the effective and next versions of its key, without duplicating or dropping rows.

    The struct ``in_force`` is the last version at or before the row's time, and ``upcoming`` the first one after
    it. Both are null where the key or the time is null. Rows and versions are unioned into one timeline per key,
    which avoids a range join of every row with every version of its key.
    """
    version_columns = [column for column in versions.columns if column != key]
    # Versions sort before rows with the same timestamp. Tagging rows with their input partition ID lets the range
    # partitioner split even a large group of rows with the same key and time.
    timeline = df.selectExpr(
        "*", f"{quoted(time_col)} AS _time", "spark_partition_id() AS _turn"
    ).unionByName(
        versions.filter(f"{quoted(key)} IS NOT NULL").selectExpr(
            quoted(key),
            f"{quoted(version_time_col)} AS _time",
            "-1 AS _turn",
            f"struct({column_list(version_columns)}) AS _version",
        ),
        allowMissingColumns=True,
    )
    order_by = ["_time", "_turn"]
    blocks = with_block_id(timeline, key, order_by)
    matched = with_next(
        with_previous(blocks, key, order_by, "_version", "_before"),
        key,
        order_by,
        "_version",
        "_after",
    )
    return matched.filter("_turn >= 0").selectExpr(
        *map(quoted, df.columns),
        "if(_time IS NULL, NULL, _before) AS in_force",
        "if(_time IS NULL, NULL, _after) AS upcoming",
    )
