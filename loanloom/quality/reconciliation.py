"""Reconciliation checks across feeds, extracts and pipeline layers, and against a full rebuild."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.functions.calendar import is_later
from loanloom.functions.sql import exprs, column_list, text
from loanloom.models.dimensions import CUSTOMER
from loanloom.models.facts import FACT_BASE_COLUMNS
from loanloom.models.loans import recency_order
from loanloom.models.staging import LOAN_KEY
from loanloom.operators.diff import diff_by_key
from loanloom.operators.rows import union_all
from loanloom.schemas import CUSTOMER_ATTRIBUTES
from loanloom.sources.feeds import API, SQLSERVER


def diff_feeds(staged: DataFrame) -> DataFrame:
    """Report which feeds contain each loan and, if both do, which columns differ between their latest records.

    Update times are compared by date because the API sends no time component.
    """
    sort_cols = recency_order(staged)
    latest_exprs = (
        f"max(struct({column_list(sort_cols)})) FILTER (WHERE source_system = {text(feed.name)}) AS {alias}"
        for feed, alias in ((SQLSERVER, "one"), (API, "other"))
    )
    latest_by_feed = (
        staged.filter("loan_id IS NOT NULL")
        .groupBy(*LOAN_KEY)
        .agg(*exprs(*latest_exprs))
    )
    match_exprs = {
        name: f"one.{name} <=> other.{name}"
        for name in sorted(sort_cols)
        if name != "source_system"
    }
    match_exprs["last_updated"] = "date(one.last_updated) <=> date(other.last_updated)"
    mismatch_exprs = ", ".join(
        f"if({is_equal}, NULL, {text(name)})" for name, is_equal in match_exprs.items()
    )
    compared = latest_by_feed.selectExpr(
        "loan_id",
        f"""CASE WHEN other IS NULL THEN '{SQLSERVER.name}_only'
                 WHEN one IS NULL THEN '{API.name}_only'
                 ELSE 'both' END AS presence""",
        f"if(one IS NULL OR other IS NULL, NULL, array_compact(array({mismatch_exprs}))) AS differing",
    )
    return compared.selectExpr(
        "loan_id",
        "presence",
        "array_join(differing, ',') AS differing_columns",
        "array_size(differing) AS differing_count",
    )


def diff_extracts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the loans 'added', 'removed' or 'changed' per feed between two staged extracts, ignoring duplicates.

    ``is_silent`` flags changes whose update time did not advance, which incremental loads will never pick up.
    """
    differences = diff_by_key(
        old,
        new,
        ["source_system", *LOAN_KEY],
        carried=["last_updated"],
        measures=[
            "max(last_updated) FILTER (WHERE old_copies > 0) AS old_last_updated",
            "max(last_updated) FILTER (WHERE new_copies > 0) AS new_last_updated",
        ],
        count_repeats=False,
    )
    return differences.selectExpr(
        "source_system",
        "loan_id",
        "CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change_type",
        "old_last_updated",
        "new_last_updated",
        f"old_rows > 0 AND new_rows > 0 AND NOT {is_later('new_last_updated', 'old_last_updated')} AS is_silent",
    )


def find_drift_from_rebuild(base_facts: DataFrame, staged: DataFrame) -> DataFrame:
    """Return loans whose incremental base facts differ from a full rebuild from ``staged``, with the drift reason."""
    # Include soft-deleted rows only to distinguish soft deletes from hard deletes at the source.
    differences = diff_by_key(
        base_facts,
        staged.selectExpr(*FACT_BASE_COLUMNS),
        LOAN_KEY,
        carried=["is_deleted", "total_payment"],
        measures=[
            "any(old_copies <> new_copies AND NOT is_deleted) AS facts_differ",
            "sum(if(is_deleted, 0, new_copies)) AS rebuilt_rows",
            "sum(total_payment * old_copies) FILTER (WHERE old_copies > 0) AS incremental_payment",
            "sum(total_payment * new_copies) FILTER (WHERE new_copies > 0 AND NOT is_deleted) AS rebuilt_payment",
        ],
    )
    return differences.filter("facts_differ").selectExpr(
        "loan_id",
        """CASE WHEN old_rows = 0 THEN 'missing'
                WHEN rebuilt_rows > 0 THEN 'outdated'
                WHEN new_rows > 0 THEN 'deleted_at_source'
                ELSE 'gone_at_source' END AS drift""",
        "old_rows AS incremental_rows",
        "rebuilt_rows",
        "incremental_payment",
        "rebuilt_payment",
    )


def find_customer_fanout(staged: DataFrame) -> DataFrame:
    """Return borrowers whose conflicting attributes fan out their fact rows, with the overstated loan amount."""
    variants = (
        CUSTOMER.members(staged)
        .groupBy("member_id", *CUSTOMER_ATTRIBUTES)
        .agg(*exprs("count(*) AS base_rows", "sum(loan_amount) AS amount"))
    )
    member_totals = variants.groupBy("member_id").agg(
        *exprs(
            "count(*) AS variant_count",
            "sum(base_rows) AS base_rows",
            "sum(amount) AS amount",
        )
    )
    return member_totals.filter("variant_count > 1").selectExpr(
        "member_id AS customer_id",
        "variant_count",
        "base_rows",
        "base_rows * variant_count AS fact_rows",
        "amount * (variant_count - 1) AS overstated_amount",
    )


def compute_control_totals(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts, loan counts and total amounts per layer and issue year, to locate discrepancies in a load."""
    combined = union_all(
        layer.selectExpr(
            f"{text(name)} AS layer",
            "year(issue_date) AS issue_year",
            "loan_id",
            "loan_amount",
            "total_payment",
        )
        for name, layer in layers.items()
    )
    return combined.groupBy("layer", "issue_year").agg(
        *exprs(
            "count(*) AS row_count",
            "count(DISTINCT loan_id) AS loan_count",
            "sum(loan_amount) AS amount_total",
            "sum(total_payment) AS payment_total",
        )
    )
