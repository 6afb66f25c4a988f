"""Schemas for the raw feeds and the tables derived from them."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of a raw loan record, in source table order.
RAW_COLUMNS = (
    "id",
    "address_state",
    "application_type",
    "emp_length",
    "emp_title",
    "grade",
    "home_ownership",
    "issue_date",
    "last_credit_pull_date",
    "last_payment_date",
    "next_payment_date",
    "last_updated",
    "loan_status",
    "member_id",
    "purpose",
    "sub_grade",
    "term",
    "verification_status",
    "annual_income",
    "dti",
    "installment",
    "int_rate",
    "loan_amount",
    "total_acc",
    "total_payment",
    "is_deleted",
)
DATE_COLUMNS = (
    "issue_date",
    "last_credit_pull_date",
    "last_payment_date",
    "next_payment_date",
)
NUMBER_COLUMNS = (
    "annual_income",
    "dti",
    "installment",
    "int_rate",
    "loan_amount",
    "total_acc",
    "total_payment",
)
STAGED_COLUMNS = ("loan_id", *RAW_COLUMNS[1:], "source_system")
CUSTOMER_ATTRIBUTES = ("emp_title", "emp_length", "home_ownership")


def _string_schema_with_overrides(
    names: tuple[str, ...], **type_overrides: DataType
) -> StructType:
    return StructType(
        [StructField(name, type_overrides.get(name, StringType())) for name in names]
    )


_ID_TYPES = {"id": LongType(), "member_id": LongType()}
_DATABASE_TYPES = {
    **_ID_TYPES,
    "last_updated": TimestampNTZType(),
    "is_deleted": BooleanType(),
}

SQLSERVER_SCHEMA = _string_schema_with_overrides(RAW_COLUMNS, **_DATABASE_TYPES)
API_SCHEMA = _string_schema_with_overrides(RAW_COLUMNS, **_ID_TYPES)

# Change records sent by the database after its schema change.
CHANGES_SCHEMA = _string_schema_with_overrides(
    (
        *(name for name in RAW_COLUMNS if name != "total_acc"),
        "servicer",
        "hardship_flag",
    ),
    **_DATABASE_TYPES,
    hardship_flag=BooleanType(),
)
RESPONSES_SCHEMA = _string_schema_with_overrides(
    ("response_id", "fetched_at", "body"),
    response_id=LongType(),
    fetched_at=TimestampNTZType(),
)
