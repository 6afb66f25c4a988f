"""Borrower segmentation using k-means on each borrower's average income, debt ratio, loan amount and rate."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs
from loanloom.scratch import materialize

NUM_SEGMENTS = 5

_FEATURES = {
    "income": "ln(annual_income)",
    "debt_ratio": "dti",
    "amount": "ln(loan_amount)",
    "rate": "int_rate",
}


def build_borrower_features(loans: DataFrame) -> DataFrame:
    """Aggregate valid loans into a loan count and the mean of each feature per borrower."""
    valid_loans = loans.filter(
        "member_id IS NOT NULL AND annual_income > 0 AND loan_amount > 0"
        " AND dti BETWEEN 0 AND 1 AND int_rate BETWEEN 0 AND 1"
    )
    # Round the means so that scaling doesn't amplify floating-point noise in a constant feature.
    mean_exprs = (
        f"rint(avg({expr}) * 1e10) / 1e10 AS {name}" for name, expr in _FEATURES.items()
    )
    return materialize(
        valid_loans.groupBy("member_id").agg(
            *exprs("count(*) AS loan_count", *mean_exprs)
        )
    )


def train(
    borrower_features: DataFrame, model_dir: str, num_segments: int = NUM_SEGMENTS
) -> None:
    """Fit a standard scaler and k-means pipeline, and save it to a new directory."""
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="point"),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        # Only the row solver handles fewer distinct points than clusters.
        KMeans(
            k=num_segments,
            initSteps=num_segments - 1,
            maxIter=30,
            tol=0.02,
            seed=1,
            solver="row",
        ),
    ]
    Pipeline(stages=stages).fit(borrower_features).save(model_dir)


def assign(borrower_features: DataFrame, model_dir: str) -> DataFrame:
    """Assign each borrower the 1-based ``segment`` of the nearest centroid in the saved model."""
    predictions = PipelineModel.load(model_dir).transform(borrower_features)
    return predictions.selectExpr(
        "member_id", "loan_count", "prediction + 1 AS segment"
    )


def segment_borrowers(loans: DataFrame, model_dir: str) -> DataFrame:
    """Train a model, save it to a new directory and assign segments. Nothing is saved if there are no valid loans."""
    borrower_features = build_borrower_features(loans)
    if borrower_features.isEmpty():
        return borrower_features.selectExpr("member_id", "loan_count", "1 AS segment")
    train(borrower_features, model_dir)
    return assign(borrower_features, model_dir)
