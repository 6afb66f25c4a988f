"""Factories for test loan records, built from default values with per-field overrides."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.models.staging import stage_feed
from loanloom.schemas import API_SCHEMA, SQLSERVER_SCHEMA
from loanloom.session import create_local_dataframe
from loanloom.sources.feeds import API, SQLSERVER, Sources

_DEFAULT_LOAN_FIELDS = {
    "address_state": "CA",
    "application_type": "INDIVIDUAL",
    "emp_length": "2 years",
    "emp_title": "Cook",
    "grade": "B",
    "home_ownership": "RENT",
    "loan_status": "Current",
    "member_id": 1,
    "purpose": "car",
    "sub_grade": "B1",
    "term": " 36 months",
    "verification_status": "Verified",
    "annual_income": "50,000",
    "dti": "0.2",
    "installment": "332.14",
    "int_rate": "0.12",
    "loan_amount": "10,000",
    "total_acc": "10",
    "total_payment": "1000",
}


def day(day_of_month: int) -> datetime:
    return datetime(2023, 12, day_of_month)


def database_loan(
    loan_id: int | None, updated: int | None = 1, **fields: object
) -> dict:
    """Build a SQL Server loan record last updated on the given day of December 2023."""
    date_fields = {"issue_date": "2023-15-01", "last_updated": updated and day(updated)}
    return {
        **_DEFAULT_LOAN_FIELDS,
        **date_fields,
        "id": loan_id,
        "is_deleted": False,
        **fields,
    }


def service_loan(loan_id: int | None, updated: int = 1, **fields: object) -> dict:
    """Build an API loan record last updated on the given day of December 2023."""
    date_fields = {"issue_date": "15-01-2023", "last_updated": f"{updated}-12-2023"}
    return {
        **_DEFAULT_LOAN_FIELDS,
        **date_fields,
        "id": loan_id,
        "is_deleted": "false",
        **fields,
    }


def make_dataframe(
    spark: SparkSession, records: list[dict], schema: StructType
) -> DataFrame:
    return create_local_dataframe(
        spark,
        ([record.get(name) for name in schema.names] for record in records),
        schema,
    ).coalesce(1)


def make_sources(
    spark: SparkSession, sqlserver_records: list[dict], api_records: list[dict] = ()
) -> Sources:
    return {
        SQLSERVER.name: make_dataframe(spark, sqlserver_records, SQLSERVER_SCHEMA),
        API.name: make_dataframe(spark, api_records, API_SCHEMA),
    }


def make_staged_loans(spark: SparkSession, sqlserver_records: list[dict]) -> DataFrame:
    return stage_feed(
        make_dataframe(spark, sqlserver_records, SQLSERVER_SCHEMA), SQLSERVER
    )
