"""Charge-off risk model: a logistic regression trained on closed loans, using features known at origination."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from loanloom.functions.loans import CHARGED_OFF, FULLY_PAID
from loanloom.functions.sql import text
from loanloom.learning import features
from loanloom.scratch import materialize

_NUMERIC_FEATURES = {
    "rate": features.standardize(features.fraction_or_null("int_rate"), 0.12, 0.04),
    **features.APPLICATION_NUMERIC_FEATURES,
}
_CATEGORICAL_FEATURES = {"grade": "grade", **features.APPLICATION_CATEGORICAL_FEATURES}


def examples(loans: DataFrame) -> DataFrame:
    """Return each loan's features, ``label`` (1 charged off, 0 fully paid, null open) and ``split``."""
    label = f"CASE loan_status WHEN {text(CHARGED_OFF)} THEN 1 WHEN {text(FULLY_PAID)} THEN 0 END"
    return materialize(
        loans.selectExpr(
            "loan_id",
            f"{features.split(f'{label} IS NOT NULL', 'open')} AS split",
            f"{label} AS label",
            *features.feature_columns(_NUMERIC_FEATURES, _CATEGORICAL_FEATURES),
        )
    )


def train(examples: DataFrame, model_dir: str) -> None:
    """Fit the model on the training split and save it to a new directory."""
    features.fit_and_save_model(
        LogisticRegression(maxIter=30, tol=1e-3),
        examples,
        model_dir,
        fallback_labels=[0, 1],
    )


def score(examples: DataFrame, model_dir: str) -> DataFrame:
    """Predict each loan's charge-off ``probability`` using the saved model."""
    probability = vector_to_array("probability")[1].alias("probability")
    return features.apply_saved_model(examples, model_dir).select(
        "loan_id", "split", "label", probability
    )


def evaluate(scores: DataFrame) -> dict[str, float | None]:
    """Return the loan count, log loss and ROC AUC for the test split."""
    test_df = features.filter_split(scores, features.TEST)
    loan_count, log_loss, has_both_labels = test_df.selectExpr(
        "count(*)",
        "-avg(ln(greatest(if(label = 1, probability, 1 - probability), 1e-15)))",
        "min(label) < max(label)",
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(test_df)
        if has_both_labels
        else None
    )
    return {"test_loans": loan_count, "log_loss": log_loss, "auc": auc}
