"""Stricter alternatives to the standard customer dimension, which allows multiple rows per key."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.models.dimensions import CUSTOMER
from loanloom.models.staging import filter_active
from loanloom.operators import scd2
from loanloom.operators.history import (
    as_of_join,
    find_run_starts,
    build_validity_periods,
)
from loanloom.operators.ordering import with_row_number
from loanloom.operators.rows import greatest_per_key
from loanloom.schemas import CUSTOMER_ATTRIBUTES

_TIE_BREAKERS = ("loan_id", "source_system", *CUSTOMER_ATTRIBUTES)


def get_latest_attributes(staged: DataFrame) -> DataFrame:
    """Return the employment and housing attributes from the latest active loan row for each ``member_id``."""
    latest = greatest_per_key(
        CUSTOMER.members(staged), ["member_id"], ["last_updated", *_TIE_BREAKERS]
    )
    return latest.selectExpr("member_id", *CUSTOMER_ATTRIBUTES)


def build_latest_customers(staged: DataFrame, load_time: datetime) -> DataFrame:
    """Build the customer dimension with exactly one row per borrower, using ``get_latest_attributes``."""
    return scd2.open_versions(CUSTOMER.keyed(get_latest_attributes(staged)), load_time)


def build_numbered_customers(staged: DataFrame) -> DataFrame:
    """Assign surrogate keys 1 to n to the distinct customer rows, ordered by their values with nulls last."""
    distinct_customers = (
        filter_active(staged)
        .selectExpr("member_id AS customer_id", *CUSTOMER_ATTRIBUTES)
        .distinct()
    )
    return with_row_number(
        distinct_customers,
        [F.asc_nulls_last(column) for column in distinct_customers.columns],
        CUSTOMER.key,
    )


def _get_attribute_observations(staged: DataFrame) -> DataFrame:
    """Return borrower attributes, deduplicated to one row per member and update time."""
    timestamped = CUSTOMER.members(staged).filter("last_updated IS NOT NULL")
    deduplicated = greatest_per_key(
        timestamped, ["member_id", "last_updated"], _TIE_BREAKERS
    )
    return deduplicated.selectExpr("member_id", "last_updated", *CUSTOMER_ATTRIBUTES)


def build_business_time_history(staged: DataFrame) -> DataFrame:
    """Build each borrower's attribute history, with validity periods based on update time rather than load time."""
    periods = build_validity_periods(
        _get_attribute_observations(staged),
        "member_id",
        "last_updated",
        CUSTOMER_ATTRIBUTES,
    )
    return CUSTOMER.keyed(periods, *scd2.VALIDITY_COLUMNS)


def join_customer_at_issue(loans: DataFrame, history: DataFrame) -> DataFrame:
    """Join each active loan row to the borrower's attributes as of the issue date.

    ``history`` contains all retained staged rows. ``match_type`` is 'in_force' if a version was valid on that date,
    'earliest' if the loan predates the borrower's history and falls back to the first version, and 'none' otherwise.
    """
    versions = find_run_starts(
        _get_attribute_observations(history),
        "member_id",
        "last_updated",
        CUSTOMER_ATTRIBUTES,
    ).selectExpr("member_id", "last_updated AS valid_from", *CUSTOMER_ATTRIBUTES)
    active_loans = filter_active(loans).selectExpr(
        "loan_id", "member_id", "issue_date", "loan_amount"
    )
    return as_of_join(
        active_loans, versions, "member_id", "issue_date", "valid_from"
    ).selectExpr(
        *active_loans.columns,
        """CASE WHEN in_force IS NOT NULL THEN 'in_force'
                WHEN upcoming IS NOT NULL THEN 'earliest'
                ELSE 'none' END AS match_type""",
        *(
            f"coalesce(in_force, upcoming).{column} AS {column}"
            for column in ("valid_from", *CUSTOMER_ATTRIBUTES)
        ),
    )
