"""Implied interest rates and monthly amortization schedules derived from loan terms."""

from pyspark.sql import DataFrame

from loanloom.functions.calendar import month_number, month_of_number
from loanloom.functions.finance import (
    remaining_balance,
    newton_rate_step,
    rate_upper_bound,
)
from loanloom.functions.loans import CURRENT, term_months
from loanloom.functions.sql import exprs, text

# From the upper bound, Newton's method converges to full precision in this many steps for any term and rate.
NEWTON_STEPS = 6


def implied_rates(loans: DataFrame) -> DataFrame:
    """Return each loan's stated annual rate and the rate implied by its amount, installment and term.

    ``implied_rate`` is null unless total installments exceed the principal by more than a relative tolerance of 1e-6.
    """
    bears_interest = "loan_amount > 0 AND installment * term_months - loan_amount > loan_amount * 1e-6"
    rates = (
        loans.selectExpr(
            "loan_id",
            "loan_amount",
            "installment",
            "int_rate",
            f"{term_months()} AS term_months",
        )
        .selectExpr(
            "*", f"if({bears_interest}, installment / loan_amount, NULL) AS payment"
        )
        .selectExpr(
            "*",
            f"if(payment IS NULL, NULL, {rate_upper_bound('payment', 'term_months')}) AS rate",
        )
    )
    # One projection per step keeps the entire iteration within whole-stage codegen.
    for _ in range(NEWTON_STEPS):
        rates = rates.selectExpr(
            "* EXCEPT (rate)",
            f"{newton_rate_step('rate', 'payment', 'term_months')} AS rate",
        )
    return rates.selectExpr("* EXCEPT (payment, rate)", "12 * rate AS implied_rate")


def scheduled_payments(loans: DataFrame) -> DataFrame:
    """Return opening balance, interest and payments due per month over the full term of all performing loans.

    Monthly balances have a closed form, so schedule rows are generated and aggregated without being materialized.
    """
    performing = (
        loans.filter(
            f"loan_status = {text(CURRENT)} AND loan_amount > 0 AND installment > 0"
        )
        .filter("int_rate BETWEEN 0 AND 1 AND issue_date IS NOT NULL")
        .selectExpr(
            "loan_amount",
            "installment",
            "int_rate / 12 AS rate",
            f"{month_number('issue_date')} + 1 AS first_due",
            f"{term_months()} AS months",
        )
    )
    schedule = performing.selectExpr(
        "*", "explode(sequence(0, months - 1)) AS paid"
    ).selectExpr(
        "*",
        "first_due + paid AS due",
        f"{remaining_balance('loan_amount', 'rate', 'installment', 'paid')} AS balance",
    )
    payoff_amount = "balance + balance * rate"
    totals = schedule.groupBy("due").agg(
        *exprs(
            "count(*) AS loan_count",
            "sum(balance) AS opening_balance",
            "sum(balance * rate) AS interest_due",
            f"sum(if(paid = months - 1, {payoff_amount}, least({payoff_amount}, installment))) AS payment_due",
        )
    )
    return totals.selectExpr(f"{month_of_number('due')} AS due_month", "* EXCEPT (due)")
