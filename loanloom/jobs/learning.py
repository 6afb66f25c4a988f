"""ML jobs that train a model on the latest extract, save it, and score with the saved model."""

import logging

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.inputs import (
    LATEST,
    read_current_loans,
    create_warehouse,
    stage_extract,
)
from loanloom.learning import anomalies, chargeoff, pricing, segments
from loanloom.models.staging import filter_active
from loanloom.scratch import new_scratch_path
from loanloom.storage.files import HadoopFileStore

logger = logging.getLogger(__name__)


def _log_and_save_metrics(
    spark: SparkSession, model_folder: str, metrics: dict
) -> None:
    """Log a model's test set metrics and save them in the model folder."""
    logger.info("model %s on held-out loans: %s", model_folder, metrics)
    HadoopFileStore(spark, model_folder).publish_json("test_metrics.json", metrics)


def chargeoff_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a charge-off classifier on closed loans and score every loan using features known at origination."""
    examples_df = chargeoff.examples(read_current_loans(spark, folder))
    model_folder = new_scratch_path(spark, "chargeoff-model")
    chargeoff.train(examples_df, model_folder)
    scores_df = chargeoff.score(examples_df, model_folder)
    _log_and_save_metrics(spark, model_folder, chargeoff.evaluate(scores_df))
    return scores_df


def interest_rate_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a pricing model and predict each loan's interest rate, to impute missing rates and detect outliers."""
    examples_df = pricing.examples(read_current_loans(spark, folder))
    model_folder = new_scratch_path(spark, "pricing-model")
    pricing.train(examples_df, model_folder)
    scores_df = pricing.score(examples_df, model_folder)
    _log_and_save_metrics(spark, model_folder, pricing.evaluate(scores_df))
    return scores_df


def borrower_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster borrowers into five segments by income, debt ratio, loan size and rate."""
    return segments.segment_borrowers(
        read_current_loans(spark, folder), new_scratch_path(spark, "segment-model")
    )


def loan_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a baseline loan profile and score active records for anomalies, to find parseable but incorrect values."""
    active_df = filter_active(stage_extract(spark, folder, LATEST))
    profile_table = create_warehouse(spark).mart("usual_loan_profile")
    profile_table.replace(anomalies.fit_baseline_profile(active_df))
    return anomalies.score(active_df, profile_table.read())
