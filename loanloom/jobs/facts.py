"""Jobs that build and incrementally load the fact tables, plus their stricter variants."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.inputs import (
    EXTRACTS,
    FIRST,
    LATEST,
    LOAD_TIMES,
    load_and_read_table,
    create_warehouse,
    stage_all_extracts,
)
from loanloom.models.customers import join_customer_at_issue
from loanloom.models.facts import FACT_BASE, FACT_LOAN
from loanloom.models.staging import STAGING_TABLE
from loanloom.operators.rows import union_all
from loanloom.plans.elt import load_tables
from loanloom.plans.strict import (
    FACT_BASE_WITH_DELETES,
    load_base_facts_with_deletes,
    load_strict_star,
)
from loanloom.sources.exports import Exports


def fact_base(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base fact table after a full load of the first extract: active loans with their natural keys."""
    return load_and_read_table(spark, folder, FACT_BASE, [FIRST])


def fact_base_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base fact table after all loads, each upserting active rows above the table's own high watermark."""
    return load_and_read_table(spark, folder, FACT_BASE, EXTRACTS)


def fact_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loan fact table after a full load of the first extract, with foreign keys to seven dimensions."""
    return load_and_read_table(spark, folder, FACT_LOAN, [FIRST])


def fact_loan_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Return the loan fact table after all loads, with each batch's dimension keys looked up as of its load."""
    return load_and_read_table(spark, folder, FACT_LOAN, EXTRACTS)


def fact_base_with_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the base fact table after all loads, removing soft-deleted loans and reinserting restored ones."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    for extract_no in EXTRACTS:
        load_tables(
            warehouse,
            exports.extract(extract_no),
            LOAD_TIMES[extract_no],
            [STAGING_TABLE],
        )
        load_base_facts_with_deletes(warehouse)
    return warehouse.mart(FACT_BASE_WITH_DELETES).read()


def fact_loan_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return loan facts with exactly one row per current loan, from a star schema that must pass all data tests."""
    warehouse = create_warehouse(spark)
    load_strict_star(
        warehouse, Exports(spark, folder).extract(LATEST), LOAD_TIMES[LATEST]
    ).raise_for_failures()
    return warehouse.mart(FACT_LOAN).read()


def fact_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Join each active loan record in the latest extract to the borrower's attributes as of the issue date."""
    extracts = stage_all_extracts(spark, folder)
    return join_customer_at_issue(extracts[LATEST], union_all(extracts.values()))
