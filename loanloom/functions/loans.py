"""Expressions for classifying loan statuses and parsing loan terms."""

from loanloom.functions.sql import text, string_literal_list

# Status values as they appear in the source feeds; matching is case- and whitespace-sensitive.
FULLY_PAID = "Fully Paid"
CURRENT = "Current"
CHARGED_OFF = "Charged Off"
CLOSED_STATUSES = (FULLY_PAID, CHARGED_OFF)

MAX_TERM_MONTHS = 600


def status_category(status: str = "loan_status") -> str:
    """Classify a status as 'Good Loan', 'Bad Loan' or 'Other'. Returns null for a null status."""
    return f"""CASE WHEN {status} IN ({string_literal_list((FULLY_PAID, CURRENT))}) THEN 'Good Loan'
                    WHEN {is_charged_off(status)} THEN 'Bad Loan'
                    WHEN {status} IS NOT NULL THEN 'Other' END"""


def is_charged_off(status: str = "loan_status") -> str:
    """Check whether the loan was charged off. Never returns null."""
    return f"({status} <=> {text(CHARGED_OFF)})"


def is_open(status: str = "loan_status") -> str:
    """Check whether the loan is neither fully paid nor charged off. A null or unknown status counts as open."""
    return f"({status} IS NULL OR {status} NOT IN ({string_literal_list(CLOSED_STATUSES)}))"


def term_months(term: str = "term") -> str:
    """Extract the first integer from a term label. Returns null unless it is between 1 and ``MAX_TERM_MONTHS``."""
    months = f"try_cast(regexp_substr({term}, '[0-9]+') AS int)"
    return f"if({months} BETWEEN 1 AND {MAX_TERM_MONTHS}, {months}, NULL)"
