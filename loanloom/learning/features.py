"""Loan features available at origination, and training helpers shared by the linear models."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from loanloom.functions.loans import term_months
from loanloom.session import create_local_dataframe

TRAIN = "train"
TEST = "test"

# Categorical features are hashed, so no vocabulary is collected and unseen or null values contribute nothing.
NUM_HASH_FEATURES = 2**13
# Ridge penalty strength as an equivalent number of loans: significant for small portfolios, negligible for large ones.
PRIOR_LOANS = 200


def standardize(expr: str, center: float, scale: float) -> str:
    """Return SQL that centers and scales the expression, preserving nulls."""
    return f"({expr} - {center}D) / {scale}D"


def fraction_or_null(column: str) -> str:
    """Return SQL that yields the column if it is strictly between 0 and 1, and null otherwise."""
    return f"if({column} > 0 AND {column} < 1, {column}, NULL)"


# Scaling parameters are fixed rather than fitted, so test data cannot leak into the features.
APPLICATION_NUMERIC_FEATURES = {
    "income": standardize("ln(annual_income)", 11.0, 0.6),
    "amount": standardize("ln(loan_amount)", 9.3, 0.7),
    "debt_ratio": standardize(fraction_or_null("dti"), 0.17, 0.08),
}
APPLICATION_CATEGORICAL_FEATURES = {
    "term": term_months(),
    "purpose": "lower(trim(purpose))",
    "housing": "home_ownership",
    "verification": "lower(verification_status)",
}


def split(has_target: str, unlabeled_split: str) -> str:
    """Return SQL that deterministically splits labeled loans: ``TEST`` if the id is divisible by 5, else ``TRAIN``."""
    is_held_out = "try_cast(loan_id AS decimal(38, 0)) % 5 = 0"
    return (
        f"if({has_target}, if({is_held_out}, '{TEST}', '{TRAIN}'), '{unlabeled_split}')"
    )


def feature_columns(
    numeric: Mapping[str, str], categorical: Mapping[str, str]
) -> list[str]:
    """Build the feature select list. Numeric features are clipped to [-4, 4], with nulls imputed as 0 and flagged."""
    return [
        *(
            f"least(greatest(coalesce({expr}, 0), -4), 4) AS feature_{name}"
            for name, expr in numeric.items()
        ),
        *(
            f"double({expr} IS NULL) AS feature_lacks_{name}"
            for name, expr in numeric.items()
        ),
        *(f"string({expr}) AS feature_{name}" for name, expr in categorical.items()),
    ]


def filter_split(df: DataFrame, split_name: str) -> DataFrame:
    """Return the rows in the given ``split``."""
    return df.filter(f"split = '{split_name}'")


def fit_and_save_model(
    estimator: Estimator,
    examples: DataFrame,
    model_dir: str,
    fallback_labels: Sequence[int],
) -> None:
    """Fit a feature hashing and ridge regression pipeline on the ``TRAIN`` split and save it to a new directory.

    If the split is empty, fit on one featureless row per fallback label, so the model predicts their mean.
    """
    train_df = filter_split(examples, TRAIN)
    loan_count, label_stddev = train_df.selectExpr(
        "count(*)", "coalesce(stddev_pop(label), 0)"
    ).first()
    if not loan_count:
        fallback_df = create_local_dataframe(
            examples.sparkSession, ([label] for label in fallback_labels), "label int"
        )
        train_df = train_df.unionByName(fallback_df, allowMissingColumns=True)
    # Spark expresses regParam in the units of the label.
    regularized = estimator.copy(
        {estimator.regParam: label_stddev * PRIOR_LOANS / max(loan_count, 1)}
    )
    feature_names = [
        column for column in examples.columns if column.startswith("feature_")
    ]
    hasher = FeatureHasher(
        inputCols=feature_names, outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    Pipeline(stages=[hasher, regularized]).fit(train_df).save(model_dir)


def apply_saved_model(examples: DataFrame, model_dir: str) -> DataFrame:
    """Load the model from ``model_dir`` and add its output columns to the examples."""
    return PipelineModel.load(model_dir).transform(examples)
