"""Loan pricing model: a rate card by sub-grade, plus a ridge regression on issue date and application features."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from loanloom.functions.calendar import period_start
from loanloom.functions.sql import exprs
from loanloom.learning import features
from loanloom.operators.joins import spread_join
from loanloom.scratch import materialize

# Fallback prediction when there is no training data.
TYPICAL_RATE = 0.12
LOWEST_RATE, HIGHEST_RATE = 1e-6, 1 - 1e-6

_CATEGORICAL_FEATURES = {
    **features.APPLICATION_CATEGORICAL_FEATURES,
    "year": "year(issue_date)",
    "quarter": period_start("issue_date", "quarter"),
}


def examples(loans: DataFrame) -> DataFrame:
    """Return each loan's features, rate and ``split``. The split is 'unknown' if the rate is null or out of range."""
    has_rate = f"{features.fraction_or_null('int_rate')} IS NOT NULL"
    return materialize(
        loans.selectExpr(
            "loan_id",
            f"{features.split(has_rate, 'unknown')} AS split",
            "int_rate",
            "grade",
            "sub_grade",
            *features.feature_columns(
                features.APPLICATION_NUMERIC_FEATURES, _CATEGORICAL_FEATURES
            ),
        )
    )


def train(examples: DataFrame, model_dir: str) -> None:
    """Fit the rate card and the regression on the training split, and save both to a new directory."""
    mean_rates = (
        features.filter_split(examples, features.TRAIN)
        .rollup("sub_grade")
        .agg(*exprs("avg(int_rate) AS card_rate", "grouping_id() = 1 AS is_overall"))
    )
    mean_rates.filter("sub_grade IS NOT NULL OR is_overall").write.parquet(
        f"{model_dir}/rate_card"
    )
    regression = LinearRegression(solver="l-bfgs", maxIter=20, tol=1e-2)
    features.fit_and_save_model(
        regression,
        _with_base_rate(examples, model_dir),
        f"{model_dir}/regression",
        fallback_labels=[0],
    )


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Compute each loan's ``predicted_rate`` using the saved model."""
    clipped_rate = (
        f"least(greatest(base_rate + prediction, {LOWEST_RATE}D), {HIGHEST_RATE}D)"
    )
    predictions = features.apply_saved_model(
        _with_base_rate(examples, model_dir), f"{model_dir}/regression"
    )
    return predictions.selectExpr(
        "loan_id", "split", "int_rate", f"{clipped_rate} AS predicted_rate"
    )


def evaluate(scores: DataFrame) -> dict[str, float | None]:
    """Return the loan count and mean absolute error for the test split."""
    metrics = (
        "count(*) AS test_loans",
        "avg(abs(predicted_rate - int_rate)) AS mean_absolute_error",
    )
    return (
        features.filter_split(scores, features.TEST)
        .selectExpr(*metrics)
        .first()
        .asDict()
    )


def _with_base_rate(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``base_rate`` and the residual ``label``. Loans with no rate card match get their grade as a feature."""
    rate_card = examples.sparkSession.read.schema(
        "sub_grade string, card_rate double"
    ).parquet(f"{model_dir}/rate_card")
    overall_row = rate_card.filter("sub_grade IS NULL").first()
    base_rate = f"coalesce(card_rate, {overall_row.card_rate if overall_row else TYPICAL_RATE}D)"
    return spread_join(examples, rate_card, ["sub_grade"], "left").selectExpr(
        "*",
        f"{base_rate} AS base_rate",
        f"int_rate - {base_rate} AS label",
        "if(card_rate IS NULL, grade, NULL) AS feature_grade",
    )
