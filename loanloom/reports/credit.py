"""Credit risk reports: charge-off rates, vintage curves, delinquency aging and status transitions."""

from collections.abc import Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame

from loanloom.functions.calendar import month_number, period_start
from loanloom.functions.loans import CHARGED_OFF, is_charged_off, is_open
from loanloom.functions.sql import exprs, all_not_null, stack
from loanloom.models.staging import LOAN_KEY
from loanloom.operators.markov import compute_hitting_probabilities
from loanloom.operators.rows import union_all
from loanloom.scratch import materialize


def grade_risk(loans: DataFrame) -> DataFrame:
    """Return charge-off rate, funded amount and amount-weighted interest rate by sub-grade, by grade and overall."""
    rate_filter = "FILTER (WHERE int_rate IS NOT NULL AND loan_amount > 0)"
    totals = loans.rollup("grade", "sub_grade").agg(
        *exprs(
            "CASE grouping_id() WHEN 0 THEN 'sub_grade' WHEN 1 THEN 'grade' ELSE 'all' END AS level",
            "count(*) AS loan_count",
            f"count_if({is_charged_off()}) AS bad_count",
            f"count_if({is_charged_off()}) / count(*) AS bad_rate",
            "sum(loan_amount) AS funded_amount",
            f"sum(int_rate * loan_amount) {rate_filter} / sum(loan_amount) {rate_filter} AS weighted_int_rate",
        )
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def vintage_curves(loans: DataFrame) -> DataFrame:
    """Return the cumulative charge-off rate by months paid for each quarterly vintage."""
    months_paid = f"greatest({month_number('last_payment_date')} - {month_number('issue_date')}, 0)"
    counts = (
        loans.filter("issue_date IS NOT NULL")
        .selectExpr(
            f"{period_start('issue_date', 'quarter')} AS vintage",
            f"if({is_charged_off()}, {months_paid}, NULL) AS months_paid",
        )
        .groupBy("vintage", "months_paid")
        .agg(*exprs("count(*) AS loans"))
    )
    return (
        counts.selectExpr(
            "*", "sum(loans) OVER (PARTITION BY vintage) AS vintage_loans"
        )
        .filter("months_paid IS NOT NULL")
        .selectExpr(
            "vintage",
            "months_paid",
            "loans AS bad_count",
            "vintage_loans",
            "sum(loans) OVER (PARTITION BY vintage ORDER BY months_paid) / vintage_loans AS cumulative_bad_rate",
        )
    )


def delinquency_aging(loans: DataFrame, as_of: date) -> DataFrame:
    """Return open loan counts and amounts by grade and days-past-due bucket."""
    open_loans = loans.filter(is_open()).selectExpr(
        "*", f"datediff(DATE '{as_of.isoformat()}', date(next_payment_date)) AS days"
    )
    bucket = """CASE WHEN days IS NULL THEN 'unknown'
                     WHEN days <= 0 THEN 'not_due'
                     WHEN days <= 30 THEN 'days_1_30'
                     WHEN days <= 60 THEN 'days_31_60'
                     WHEN days <= 90 THEN 'days_61_90'
                     ELSE 'days_over_90' END"""
    return open_loans.groupBy(*exprs("grade", f"{bucket} AS bucket")).agg(
        *exprs(
            "count(*) AS loan_count",
            "sum(loan_amount) AS funded_amount",
            "sum(installment) AS installment_total",
        )
    )


def status_moves(snapshots: Mapping[int, DataFrame]) -> DataFrame:
    """Compute roll rates: the status transitions of loans present in two consecutive extracts.

    A single aggregation by loan aligns all snapshots, which are already partitioned by loan.
    """
    pivot_exprs = (
        f"max({column}) FILTER (WHERE extract_no = {extract_no}) AS {column}_{extract_no}"
        for extract_no in snapshots
        for column in ("extract_no", "loan_status", "loan_amount")
    )
    transition_cols = (
        (
            f"extract_no_{old}",
            f"extract_no_{new}",
            f"loan_status_{old}",
            f"loan_status_{new}",
            f"loan_amount_{old}",
        )
        for old, new in pairwise(sorted(snapshots))
    )
    transitions = (
        union_all(
            loans.selectExpr("*", f"{extract_no} AS extract_no")
            for extract_no, loans in snapshots.items()
        )
        .groupBy(*LOAN_KEY)
        .agg(*exprs(*pivot_exprs))
        .selectExpr(
            stack(
                transition_cols,
                "from_extract",
                "to_extract",
                "from_status",
                "to_status",
                "amount",
            )
        )
        .filter(all_not_null(["from_extract", "to_extract"]))
        .groupBy("from_extract", "from_status", "to_status")
        .agg(*exprs("count(*) AS loan_count", "sum(amount) AS moved_amount"))
    )
    share = "loan_count / sum(loan_count) OVER (PARTITION BY from_extract, from_status)"
    return transitions.selectExpr(
        "* EXCEPT (moved_amount)", f"{share} AS share", "moved_amount"
    )


def chargeoff_probabilities(transitions: DataFrame) -> DataFrame:
    """Return the probability of eventual charge-off per status, treating ``status_moves`` output as a Markov chain."""
    edges = materialize(
        transitions.filter("from_status IS NOT NULL AND to_status IS NOT NULL")
        .groupBy(*exprs("from_status AS origin", "to_status AS destination"))
        .agg(*exprs("sum(loan_count) AS weight"))
    )
    statuses = (
        edges.selectExpr(
            stack([("origin", "weight"), ("destination", "0L")], "state", "moves")
        )
        .groupBy("state")
        .agg(*exprs("sum(moves) AS move_count"))
    )
    probabilities = compute_hitting_probabilities(
        edges.filter(is_open("origin")), CHARGED_OFF
    )
    return statuses.join(probabilities, "state", "left").selectExpr(
        "state AS loan_status",
        "move_count",
        "coalesce(chance, 0) AS chargeoff_probability",
    )
