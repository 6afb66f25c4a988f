"""Anomaly detection for records that parse correctly but have outlying values or relationships between values.

The baseline is the median and a percentile range of each signal. Unlike mean and variance, these statistics are
robust to the outliers being detected.
"""

from pyspark.sql import DataFrame

from loanloom.functions.calendar import month_number
from loanloom.functions.finance import level_payment
from loanloom.functions.loans import term_months
from loanloom.functions.parsing import finite_or_null
from loanloom.functions.sql import exprs, stack, text
from loanloom.schemas import NUMBER_COLUMNS

ANOMALY_THRESHOLD = 6.0

_OUTPUT_COLUMNS = ("loan_id", "source_system", "last_updated", *NUMBER_COLUMNS)

# Number of standard deviations between the 5th and 95th percentiles of a normal distribution.
_RANGE_IN_DEVIATIONS = 3.29
_BINS_PER_SPREAD = 10
_MAX_BIN = 100_000


def _safe_log(expr: str) -> str:
    """Build a log-like (asinh) expression that accepts zero and negatives, mapping them far from typical amounts."""
    return f"asinh({expr})"


# Signal name -> (SQL expression, minimum spread). A relationship that almost always holds exactly has near-zero
# spread, so the minimum prevents rounding to cents from being flagged as an anomaly.
_SIGNALS = {
    "annual_income": (_safe_log("annual_income"), 0.1),
    "loan_amount": (_safe_log("loan_amount"), 0.1),
    "installment": (_safe_log("installment"), 0.1),
    "total_acc": (_safe_log("total_acc"), 0.1),
    "int_rate": ("int_rate", 0.005),
    "dti": ("dti", 0.01),
    "amount_for_income": ("ln(loan_amount) - ln(annual_income)", 0.1),
    "installment_for_terms": (
        f"ln(installment) - ln(loan_amount * {level_payment('monthly_rate', 'months')})",
        0.02,
    ),
    "overpayment": ("greatest(ln(total_payment) - ln(installment * months), 0)", 0.05),
    "negative_payment": (_safe_log("least(total_payment, 0)"), 0.1),
    "paid_before_issue": (
        f"least({month_number('last_payment_date')} - {month_number('issue_date')}, 0)",
        0.15,
    ),
}


def _with_signals(records: DataFrame) -> DataFrame:
    with_terms = records.selectExpr(
        "*", f"{term_months()} AS months", "int_rate / 12 AS monthly_rate"
    )
    return with_terms.selectExpr(
        "*",
        *(
            f"{finite_or_null(expr)} AS signal_{name}"
            for name, (expr, _) in _SIGNALS.items()
        ),
    )


def fit_baseline_profile(records: DataFrame) -> DataFrame:
    """Compute the ``centre`` and ``spread`` per ``signal`` from staged records. Save the result to score new records.

    Percentiles come from a fine-grained histogram, so they are independent of row order and partitioning.
    """
    signals = (
        (text(name), f"signal_{name}", f"{min_spread / _BINS_PER_SPREAD}D")
        for name, (_, min_spread) in _SIGNALS.items()
    )
    histogram = (
        _with_signals(records)
        .selectExpr(stack(signals, "signal", "value", "width"))
        .filter("value IS NOT NULL")
        .groupBy(
            *exprs(
                "signal",
                "width",
                f"greatest(least(rint(value / width), {_MAX_BIN}), -{_MAX_BIN}) AS bin",
            )
        )
        .count()
    )
    percentiles = histogram.groupBy("signal", "width").agg(
        *exprs("percentile(bin, array(0.05, 0.5, 0.95), count) AS bins")
    )
    spread = f"greatest((bins[2] - bins[0]) / {_RANGE_IN_DEVIATIONS}D, {_BINS_PER_SPREAD}) * width"
    return percentiles.selectExpr(
        "signal", "bins[1] * width AS centre", f"{spread} AS spread"
    )


def score(records: DataFrame, profile: DataFrame) -> DataFrame:
    """Compute each record's ``anomaly_score`` as its largest absolute robust z-score.

    ``oddest_signal`` names the signal that produced the score.
    """
    baseline = profile.select("signal", "centre", "spread").collect()
    # Prepend a null-named sentinel signal with zero deviation so that a record with all-null signals scores 0.
    signal_names = ", ".join(["string(NULL)", *(text(row.signal) for row in baseline)])
    deviations = ", ".join(
        ["0D", *(f"signal_{row.signal} - {row.centre}D" for row in baseline)]
    )
    spreads = ", ".join(["1D", *(f"{row.spread}D" for row in baseline)])
    z_scores = f"zip_with(array({deviations}), array({spreads}), (offset, spread) -> abs(offset) / spread)"
    return (
        _with_signals(records)
        .selectExpr(*_OUTPUT_COLUMNS, f"{z_scores} AS distances")
        .selectExpr("*", "array_max(distances) AS anomaly_score")
        .selectExpr(
            "* EXCEPT (distances)",
            f"element_at(array({signal_names}), int(array_position(distances, anomaly_score))) AS oddest_signal",
            f"anomaly_score >= {ANOMALY_THRESHOLD} AS is_anomaly",
        )
    )
