"""Row-level validation rules for loan records. These complement the data tests, which only check keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.functions.loans import FULLY_PAID, is_open, term_months
from loanloom.functions.sql import exprs, quoted, stack, text
from loanloom.models.staging import filter_active

# Each rule is a SQL predicate on a staged row. Rows where it is null (e.g. a missing value) are not checked.
LOAN_RULES = {
    "amount_is_positive": "loan_amount > 0",
    "installment_is_positive": "installment > 0",
    "income_is_not_negative": "annual_income >= 0",
    "payments_are_not_negative": "total_payment >= 0",
    "rate_is_a_fraction": "int_rate BETWEEN 0 AND 1",
    "term_names_months": f"if(term IS NULL, NULL, {term_months()} IS NOT NULL)",
    "sub_grade_belongs_to_grade": "startswith(sub_grade, grade)",
    "paid_after_issue": "last_payment_date >= issue_date",
    "updated_after_issue": "last_updated >= issue_date",
    "closed_loan_has_nothing_due": f"if({is_open()}, NULL, next_payment_date IS NULL)",
    "repaid_loan_returned_its_amount": f"if(loan_status = {text(FULLY_PAID)}, total_payment >= loan_amount, NULL)",
}


def count_rule_violations(
    staged: DataFrame, rules: Mapping[str, str] = LOAN_RULES
) -> DataFrame:
    """Count checked and failing active rows per feed and rule, evaluating all rules in a single scan."""
    count_exprs = (
        f"struct(count({predicate}) AS checked, count_if(NOT ({predicate})) AS broken) AS {quoted(name)}"
        for name, predicate in rules.items()
    )
    rule_results = (
        (text(name), f"{quoted(name)}.checked", f"{quoted(name)}.broken")
        for name in rules
    )
    return (
        filter_active(staged)
        .groupBy("source_system")
        .agg(*exprs(*count_exprs))
        .selectExpr(
            "source_system", stack(rule_results, "rule", "checked_rows", "broken_rows")
        )
    )
