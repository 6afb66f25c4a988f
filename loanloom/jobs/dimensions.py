"""Jobs that build and incrementally load the seven dimensions, plus stricter variants of the customer dimension."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.inputs import (
    EXTRACTS,
    FIRST,
    LATEST,
    LOAD_TIMES,
    SECOND,
    load_and_read_table,
    create_warehouse,
    stage_extract,
    stage_all_extracts,
)
from loanloom.models import dimensions
from loanloom.models.customers import (
    build_business_time_history,
    build_latest_customers,
    build_numbered_customers,
)
from loanloom.models.staging import LOAN_KEY
from loanloom.operators.incremental import (
    get_high_watermark,
    filter_after_watermark,
    upsert,
)
from loanloom.operators.rows import union_all
from loanloom.plans.strict import CUSTOMER_HISTORY, load_customer_history
from loanloom.scratch import materialize
from loanloom.sources.exports import Exports


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer dimension after a full load: one row per borrower, employment and housing combination."""
    return load_and_read_table(spark, folder, dimensions.CUSTOMER.table, [FIRST])


def dim_customer_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 customer dimension after all loads, which insert new borrowers and version changed ones."""
    return load_and_read_table(spark, folder, dimensions.CUSTOMER.table, EXTRACTS)


def dim_creditgrade(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dimension of grade and sub-grade pairs after all loads, including pairs with nulls."""
    return load_and_read_table(spark, folder, dimensions.CREDITGRADE.table, EXTRACTS)


def dim_loanstatus(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loan status dimension after all loads, with each status classified as good, bad or other."""
    return load_and_read_table(spark, folder, dimensions.LOANSTATUS.table, EXTRACTS)


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location dimension (borrower states) after all loads."""
    return load_and_read_table(spark, folder, dimensions.LOCATION.table, EXTRACTS)


def dim_purpose(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loan purpose dimension after all loads."""
    return load_and_read_table(spark, folder, dimensions.PURPOSE.table, EXTRACTS)


def dim_term(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loan term dimension after all loads."""
    return load_and_read_table(spark, folder, dimensions.TERM.table, EXTRACTS)


def dim_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Return the income verification status dimension after all loads."""
    return load_and_read_table(spark, folder, dimensions.VERIFICATION.table, EXTRACTS)


def scd2_customer_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the second load's SCD2 changes to the customer dimension: inserts, expired rows and new versions."""
    first_df = stage_extract(spark, folder, FIRST)
    second_df = stage_extract(spark, folder, SECOND)
    existing_df = materialize(dimensions.CUSTOMER.rows(first_df, LOAD_TIMES[FIRST]))
    staging_df = upsert(
        first_df,
        filter_after_watermark(second_df, get_high_watermark(first_df)),
        LOAN_KEY,
    )
    return dimensions.CUSTOMER.changes(existing_df, staging_df, LOAD_TIMES[SECOND]).rows


def sequential_customer_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assign deterministic integer keys 1 to n, instead of hash keys, to the first extract's customer combinations."""
    return build_numbered_customers(stage_extract(spark, folder, FIRST))


def dim_customer_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Build a customer dimension with exactly one row per borrower, from the borrower's latest active loan record."""
    return build_latest_customers(
        stage_extract(spark, folder, LATEST), LOAD_TIMES[LATEST]
    )


def dim_customer_full_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build a full-history SCD2 customer dimension that detects changes to null and expires missing borrowers."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    for extract_no in EXTRACTS:
        load_customer_history(
            warehouse, exports.extract(extract_no), LOAD_TIMES[extract_no]
        )
    return warehouse.mart(CUSTOMER_HISTORY).read()


def dim_customer_business_time(spark: SparkSession, folder: str) -> DataFrame:
    """Build each borrower's attribute history across all extracts, dated by business time rather than load time."""
    return build_business_time_history(
        union_all(stage_all_extracts(spark, folder).values())
    )
