"""Tests for iterative jobs against naive Python reference implementations."""

import math
from loanloom.reports.payments import implied_rates
from loanloom.session import create_local_dataframe


def present_value(rate, months):
    return math.fsum(
        math.exp(-month * math.log1p(rate)) for month in range(1, months + 1)
    )


def test_implied_rates_recover_extreme_rates_for_all_terms(spark):
    cases = [
        (10 ** (step / 8), months)
        for step in range(-44, 60)
        for months in (1, 2, 3, 12, 36, 84, 360, 600)
    ]
    rows = [
        ("1", present_value(rate, months), 1.0, 12 * rate, str(months))
        for rate, months in cases
    ]
    schema = "loan_id string, loan_amount double, installment double, int_rate double, term string"
    for loan in implied_rates(create_local_dataframe(spark, rows, schema)).collect():
        assert math.isclose(loan.implied_rate, loan.int_rate, rel_tol=1e-9)
