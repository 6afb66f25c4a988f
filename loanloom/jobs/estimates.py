"""Sketch-based approximations of metrics whose exact values would require shuffling or rescanning whole extracts."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.inputs import (
    EXTRACTS,
    LATEST,
    create_warehouse,
    stage_extract,
    stage_all_extracts,
)
from loanloom.operators.rows import union_all
from loanloom.reports import estimates
from loanloom.sources.exports import Exports


def approx_distinct_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct borrowers per state and overall across extracts, from a stored sketch per extract and state."""
    sketch_table = create_warehouse(spark).mart("borrower_sketches")
    sketch_table.append(
        union_all(
            estimates.borrower_summaries(staged_df).selectExpr(
                f"{extract_no} AS extract_no", "*"
            )
            for extract_no, staged_df in stage_all_extracts(spark, folder).items()
        )
    )
    return estimates.distinct_borrowers(sketch_table.read())


def approx_extract_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate pairwise loan overlap between source tables from stored sketches, to detect a truncated delivery."""
    tables = Exports(spark, folder).extract_tables(EXTRACTS)
    sketch_table = create_warehouse(spark).mart("loan_id_sketches")
    sketch_table.append(estimates.loan_id_summaries(tables))
    return estimates.table_overlaps(sketch_table.read(), tables)


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of income, amount, rate and debt ratio per credit grade in the latest extract."""
    return estimates.measure_quantiles(stage_extract(spark, folder, LATEST))


def approx_frequent_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent job titles in the latest extract, with approximate counts."""
    return estimates.frequent_titles(stage_extract(spark, folder, LATEST))
