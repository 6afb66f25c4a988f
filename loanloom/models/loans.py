"""Deduplication to one row per loan, for feeds with duplicate, overlapping and out-of-order records."""

from pyspark.sql import DataFrame

from loanloom.functions.calendar import is_later
from loanloom.functions.sql import quoted
from loanloom.models.staging import LOAN_KEY, filter_active
from loanloom.operators.rows import greatest_per_key

ACTION = "action"


def recency_order(staged: DataFrame) -> list[str]:
    """Return the columns that sort a loan's rows from oldest to latest.

    Timestamp ties go to the database feed, whose name sorts last, and then to the row that is greater in the first
    differing column, so the result is deterministic regardless of row order or duplicates.
    """
    leading_columns = ["last_updated", "source_system"]
    return [
        *leading_columns,
        *(
            column
            for column in staged.columns
            if column not in (*LOAN_KEY, *leading_columns)
        ),
    ]


def get_latest_per_loan(staged: DataFrame) -> DataFrame:
    """Return the full latest row for each loan, even if it is soft-deleted. Rows with a null loan id are dropped."""
    return greatest_per_key(
        staged.filter("loan_id IS NOT NULL"), LOAN_KEY, recency_order(staged)
    )


def get_current_loans(staged: DataFrame) -> DataFrame:
    """Return the loan book used by reports and models: each loan's latest row, unless it is soft-deleted."""
    return filter_active(get_latest_per_loan(staged))


def get_applicable_changes(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert into a target table with one row per loan, each tagged with its ``ACTION``.

    A loan's latest change applies if the loan is new ('inserted') or the change is strictly later than the
    existing row ('updated'). Columns missing from the changes keep their existing value; columns missing from the
    target are ignored. Soft-deleted rows are upserted too, so that a stale change can't restore a deleted loan.
    """
    columns = [column for column in target.columns if column != ACTION]
    shared_columns = [quoted(column) for column in columns if column in changes.columns]
    target_only_columns = [
        quoted(column) for column in columns if column not in changes.columns
    ]
    existing = target.selectExpr(
        *LOAN_KEY,
        *target_only_columns,
        "last_updated AS _stored_time",
        "true AS _is_stored",
    )
    return (
        get_latest_per_loan(changes.selectExpr(*shared_columns))
        .join(existing, list(LOAN_KEY), "left")
        .filter(f"_is_stored IS NULL OR {is_later('last_updated', '_stored_time')}")
        .selectExpr(
            *map(quoted, columns), f"if(_is_stored, 'updated', 'inserted') AS {ACTION}"
        )
    )
