"""Data quality jobs: tests, profiling, reconciliation and monitoring."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.inputs import (
    EXTRACTS,
    FIRST,
    LATEST,
    LOAD_TIMES,
    SECOND,
    load_and_read_table,
    stage_extract,
    stage_all_extracts,
    build_extract_star_schema,
)
from loanloom.models.dimensions import DIMENSION_KEYS
from loanloom.models.facts import FACT_BASE, FACT_LOAN, base_facts
from loanloom.models.star import build_dimensions, build_star
from loanloom.plans.audit import AUDIT_TABLE
from loanloom.quality import (
    data_tests,
    identity,
    labels,
    monitoring,
    profile,
    readability,
    reconciliation,
    rules,
)
from loanloom.session import create_local_dataframe
from loanloom.sources.exports import Exports
from loanloom.sources.responses import observed_fields, response_outcomes


def data_tests_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the 23 declared data tests on the first extract's star schema and return their results."""
    return create_local_dataframe(
        spark,
        data_tests.run_data_tests(build_extract_star_schema(spark, folder, FIRST)),
        data_tests.RESULT_SCHEMA,
    )


def unique_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return the keys that fail uniqueness tests on the first extract's star schema, with occurrence counts."""
    return data_tests.find_duplicate_values(
        build_extract_star_schema(spark, folder, FIRST)
    )


def not_null_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per null loan id or dimension key in the first extract's loan facts."""
    facts = build_extract_star_schema(spark, folder, FIRST)[FACT_LOAN]
    return data_tests.find_null_values(
        facts,
        ["loan_id", *DIMENSION_KEYS],
        show=["loan_id", "loan_amount", "last_updated"],
    )


def relationship_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Find orphan foreign keys in the latest extract's loan facts, checked against the first extract's dimensions."""
    published_dimensions = build_dimensions(
        stage_extract(spark, folder, FIRST), LOAD_TIMES[FIRST]
    )
    return data_tests.find_orphan_values(
        {**build_extract_star_schema(spark, folder, LATEST), **published_dimensions},
        FACT_LOAN,
        show=["loan_id"],
    )


def api_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fields and JSON types observed in API responses, and when each was first and last seen."""
    return observed_fields(Exports(spark, folder).responses())


def api_response_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily API health: accepted response and record counts, and rejected responses by reason."""
    return response_outcomes(Exports(spark, folder).responses())


def label_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find labels in the latest extract that differ from a more frequent label only in case or whitespace.

    These variants create duplicate dimension members.
    """
    return labels.find_spelling_variants(stage_extract(spark, folder, LATEST))


def loan_rule_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Count active records with inconsistent or invalid values in each feed of the latest extract."""
    return rules.count_rule_violations(stage_extract(spark, folder, LATEST))


def date_format_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the format of each string date column in the first extract, to catch swapped days and months."""
    return readability.count_date_format_matches(Exports(spark, folder).extract(FIRST))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the latest extract's raw columns: null, blank and distinct counts, maximum length and mode."""
    return profile.profile_columns(Exports(spark, folder).extract(LATEST))


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the latest extract's two feeds, reporting which contain each loan and any mismatches."""
    return reconciliation.diff_feeds(stage_extract(spark, folder, LATEST))


def extract_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Diff the last two extracts, including dropped loans and changes without a new update timestamp."""
    previous_df = stage_extract(spark, folder, SECOND)
    latest_df = stage_extract(spark, folder, LATEST)
    return reconciliation.diff_extracts(previous_df, latest_df)


def incremental_vs_full_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report loans whose incremental base facts differ from a full rebuild from the latest extract, with the cause."""
    incremental_df = load_and_read_table(spark, folder, FACT_BASE, EXTRACTS)
    return reconciliation.find_drift_from_rebuild(
        incremental_df, stage_extract(spark, folder, LATEST)
    )


def customer_fanout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report first-extract borrowers whose conflicting attributes cause join fan-out, and the amount overstated."""
    return reconciliation.find_customer_fanout(stage_extract(spark, folder, FIRST))


def layer_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row, loan and amount totals by issue year for each layer of a full load, from staging to loan facts."""
    staged = stage_extract(spark, folder, FIRST)
    layers = {
        "staging": staged,
        "deleted": staged.filter("is_deleted"),
        FACT_BASE: base_facts(staged),
        FACT_LOAN: build_star(staged, LOAD_TIMES[FIRST])[FACT_LOAN],
    }
    return reconciliation.compute_control_totals(layers)


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each feed's lag at each load, and the number of its rows skipped by the shared watermark."""
    return monitoring.measure_feed_freshness(
        stage_all_extracts(spark, folder), LOAD_TIMES
    )


def late_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count the late changes a daily load would skip per arrival day, and those skipped only due to clock skew."""
    return monitoring.measure_late_arrivals(
        Exports(spark, folder).table("sqlsrv_arrivals")
    )


def audit_volume_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the audit log with each load's row count change, flagging changes above 20%."""
    return monitoring.detect_volume_changes(Exports(spark, folder).table(AUDIT_TABLE))


def member_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group member ids into connected components, linking ids that share a loan in any feed or extract."""
    return identity.find_linked_members(
        Exports(spark, folder).extract_tables(EXTRACTS).values()
    )
