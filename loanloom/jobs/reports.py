"""Dashboard metrics and exports for the current loans in the latest extract."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.inputs import (
    EXTRACTS,
    LATEST,
    LOAD_TIMES,
    read_current_loans,
    create_warehouse,
    stage_extract,
    build_extract_star_schema,
)
from loanloom.models.facts import FACT_BASE
from loanloom.plans.dashboard import (
    MONTHLY_SUMMARY,
    denormalize_loans,
    publish_loan_export,
    refresh_monthly_summary,
)
from loanloom.plans.elt import load_tables
from loanloom.reports import credit, mart, payments, portfolio
from loanloom.sources.exports import Exports


def bi_loan_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one denormalized row per loan for BI tools, partitioned by issue year, and read the export back."""
    loans = denormalize_loans(stage_extract(spark, folder, LATEST))
    return spark.read.schema(loans.schema).parquet(
        publish_loan_export(create_warehouse(spark), loans)
    )


def summary_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the summary by issue month and status, incrementally refreshed after each base fact load."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    for extract_no in EXTRACTS:
        load_tables(
            warehouse, exports.extract(extract_no), LOAD_TIMES[extract_no], [FACT_BASE]
        )
        refresh_monthly_summary(warehouse)
    return warehouse.mart(MONTHLY_SUMMARY).read()


def star_totals_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate star schema fact counts and amounts per purpose, grade, status, term, verification and state."""
    return mart.totals_by_label(build_extract_star_schema(spark, folder, LATEST))


def good_bad_loan_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute KPIs for good, bad and other loans: count, amounts funded and received, interest rate and DTI."""
    return portfolio.category_kpis(read_current_loans(spark, folder))


def monthly_issuance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly issuance counts and amounts, with the year-to-date total and month-over-month ratio."""
    return portfolio.monthly_issuance(read_current_loans(spark, folder))


def loan_mix_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Build a cube of loan counts, borrower counts and amounts over state, purpose, term and verification."""
    return portfolio.mix_cube(read_current_loans(spark, folder))


def top_borrowers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return each state's top ten borrowers by open loan amount, with their share of the state total."""
    return portfolio.top_borrowers(read_current_loans(spark, folder))


def grade_risk_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up charge-off rate and pricing by sub-grade, by grade and for the whole portfolio."""
    return credit.grade_risk(read_current_loans(spark, folder))


def vintage_chargeoff_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative charge-off rate by months paid for each quarterly vintage."""
    return credit.vintage_curves(read_current_loans(spark, folder))


def payment_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket open loans by credit grade and days past due, as of the latest extract date."""
    return credit.delinquency_aging(
        read_current_loans(spark, folder), LOAD_TIMES[LATEST].date()
    )


def status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute roll rates from loan status transitions between consecutive extracts."""
    return credit.status_moves(
        {
            extract_no: read_current_loans(spark, folder, extract_no)
            for extract_no in EXTRACTS
        }
    )


def status_long_run_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability of eventual charge-off for each loan status from the observed roll rates."""
    return credit.chargeoff_probabilities(status_transitions(spark, folder))


def implied_interest_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each loan's stated rate with the annual rate implied by its amount, installment and term."""
    return payments.implied_rates(read_current_loans(spark, folder))


def scheduled_cash_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly contractual balances, interest and payments of all performing loans."""
    return payments.scheduled_payments(read_current_loans(spark, folder))
