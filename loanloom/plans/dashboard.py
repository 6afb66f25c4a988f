"""Dashboard outputs: the star schema, a denormalized loan export, and a monthly summary."""

from functools import partial

from pyspark.sql import DataFrame

from loanloom.functions.calendar import period_start
from loanloom.functions.loans import status_category
from loanloom.functions.sql import exprs
from loanloom.models.customers import get_latest_attributes
from loanloom.models.facts import FACT_BASE
from loanloom.models.loans import get_current_loans
from loanloom.operators.incremental import with_keys
from loanloom.operators.joins import spread_join
from loanloom.plans.audit import FULL, INCREMENTAL, TableLoad, log_table_load
from loanloom.plans.followers import UpstreamTracker
from loanloom.plans.runs import RunLog
from loanloom.plans.tables import STAR_TABLES
from loanloom.schemas import CUSTOMER_ATTRIBUTES
from loanloom.scratch import materialize
from loanloom.session import in_parallel
from loanloom.storage.warehouse import Warehouse

LOAN_EXPORT = "bi_loan_export"
MONTHLY_SUMMARY = "summary_by_month_and_status"

_GROUP_COLUMNS = ("issue_month", "loan_status")


def denormalize_loans(staged: DataFrame) -> DataFrame:
    """Return one wide row per current loan, with its dimension labels and the borrower's latest attributes."""
    loans = get_current_loans(staged).drop(*CUSTOMER_ATTRIBUTES)
    return spread_join(
        loans, get_latest_attributes(staged), ["member_id"], "left", count_on=staged
    ).selectExpr(
        "loan_id",
        "member_id AS customer_id",
        *CUSTOMER_ATTRIBUTES,
        "address_state",
        "grade",
        "sub_grade",
        "purpose",
        "term",
        "verification_status",
        "loan_status",
        f"{status_category()} AS loan_status_category",
        "annual_income",
        "loan_amount",
        "int_rate",
        "installment",
        "total_payment",
        "total_acc",
        "dti",
        "issue_date",
        "year(issue_date) AS issue_year",
    )


def publish_loan_export(warehouse: Warehouse, loans: DataFrame) -> str:
    """Overwrite the export with the denormalized loans, partitioned by issue year, and return its stable path."""
    publication = warehouse.publication
    draft = publication.draft(
        loans.hint("rebalance", "issue_year"), partition_by=["issue_year"]
    )
    publication.release(LOAN_EXPORT, draft)
    return publication.path(LOAN_EXPORT)


def publish_mart(warehouse: Warehouse) -> dict[str, str]:
    """Export the star schema to plain Parquet directories and return each table's stable path.

    Only changed tables are copied, and all copies complete before the first directory is swapped. If the last run is
    unfinished the tables may be inconsistent, so this raises ``RuntimeError`` without publishing anything.
    """
    last_run = RunLog(warehouse).last()
    publication = warehouse.publication
    if last_run and not last_run.finished:
        raise RuntimeError(
            f"run {last_run.number} is unfinished; finish it before publishing"
        )
    tables = map(warehouse.mart, STAR_TABLES)
    changed_tables = [
        table
        for table in tables
        if not publication.holds(table.name, table.version().number)
    ]
    copy_tasks = [
        partial(publication.draft, table.read(), table.version().number)
        for table in changed_tables
    ]
    for table, draft in zip(changed_tables, in_parallel(warehouse.spark, copy_tasks)):
        publication.release(table.name, draft)
    return {name: publication.path(name) for name in STAR_TABLES}


def refresh_monthly_summary(warehouse: Warehouse) -> TableLoad:
    """Refresh the summary from the stored base facts, replacing only the groups that gained or lost rows.

    Affected groups are fully re-aggregated, because applying deltas would accumulate rounding errors.
    """
    summary = warehouse.mart(MONTHLY_SUMMARY)
    tracker = UpstreamTracker(summary, warehouse.mart(FACT_BASE))
    facts = _with_issue_month(tracker.leading_rows())
    if tracker.needs_rebuild:
        return log_table_load(
            summary.name,
            FULL,
            summary.replace(_aggregate_totals(facts), tracker.caught_up),
        )
    changed_facts = _with_issue_month(
        tracker.added_rows().unionByName(tracker.replaced_rows())
    )
    affected_groups = materialize(changed_facts.select(*_GROUP_COLUMNS).distinct())
    totals = _aggregate_totals(
        with_keys(facts, affected_groups, _GROUP_COLUMNS, null_safe=True)
    )
    change = summary.upsert(
        totals,
        _GROUP_COLUMNS,
        tracker.caught_up,
        replaced_keys=affected_groups,
        null_safe=True,
    )
    return log_table_load(summary.name, INCREMENTAL, change)


def _with_issue_month(facts: DataFrame) -> DataFrame:
    return facts.selectExpr(
        "*", f"{period_start('issue_date', 'month')} AS issue_month"
    )


def _aggregate_totals(facts: DataFrame) -> DataFrame:
    return facts.groupBy(*_GROUP_COLUMNS).agg(
        *exprs(
            "count(*) AS row_count",
            "coalesce(sum(loan_amount), 0) AS funded_amount",
            "coalesce(sum(total_payment), 0) AS received_amount",
        )
    )
