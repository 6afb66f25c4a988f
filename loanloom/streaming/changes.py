"""Streaming jobs on the database change feed, which contains duplicates, timestamp ties and out-of-order rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.sql import exprs, all_not_null, timestamp_literal
from loanloom.models.dimensions import CUSTOMER, DIMENSION_KEYS
from loanloom.models.facts import Dimensions, build_key_lookups, with_dimension_keys
from loanloom.models.loans import get_latest_per_loan
from loanloom.models.staging import LOAN_KEY, filter_active, stage_with_schema_drift
from loanloom.operators.history import find_run_starts
from loanloom.operators.incremental import (
    MIN_WATERMARK,
    narrowed,
    is_after_watermark,
    with_keys,
)
from loanloom.plans.tables import CLOSED_LOAN_SPLIT_PROPERTIES
from loanloom.scratch import materialize
from loanloom.sources.feeds import SQLSERVER
from loanloom.storage.warehouse import Warehouse
from loanloom.streaming.runner import MicroBatch, start

LOAN_STATES = "loan_states"
DAILY_UPDATES = "daily_updates"
KEYED_CHANGES = "keyed_changes"
STATUS_REPORTS = "stg_status_reports"
STATUS_CHANGES = "status_changes"
TIMELY_CHANGES = "stg_timely_changes"
LATE_CHANGES = "stg_late_changes"


def keep_loan_states(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each loan into ``LOAN_STATES``.

    Deletes are kept as tombstones so an older version can't restore a loan; read the table through ``filter_active``.
    """
    states_table = warehouse.mart(LOAN_STATES)

    def process_batch(batch: MicroBatch) -> None:
        candidates_df = batch.rows
        if states_table.exists():
            candidates_df = candidates_df.unionByName(
                with_keys(states_table.read(), batch.rows, LOAN_KEY)
            )
        batch.upsert(
            states_table,
            get_latest_per_loan(candidates_df),
            LOAN_KEY,
            CLOSED_LOAN_SPLIT_PROPERTIES,
            replaced_keys=batch.rows,
        )

    return start(
        warehouse,
        LOAN_STATES,
        stage_with_schema_drift(changes, SQLSERVER),
        process_batch,
        every,
    )


def count_daily_updates(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate row, delete and null-key counts and total loan amount by update date and status into ``DAILY_UPDATES``.

    The streaming state holds one row per group, and each batch writes only the groups it changed.
    """
    table = warehouse.mart(DAILY_UPDATES)
    group_keys = ["update_day", "loan_status"]
    counts_df = (
        stage_with_schema_drift(changes, SQLSERVER)
        .selectExpr("*", "date(last_updated) AS update_day")
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "count(*) AS row_count",
                "count_if(is_deleted) AS deleted_rows",
                "count_if(loan_id IS NULL OR member_id IS NULL) AS keyless_rows",
                "sum(loan_amount) AS amount_total",
            )
        )
    )

    def process_batch(batch: MicroBatch) -> None:
        # A retried batch must be consumed again for Spark to rebuild its state. It upserts the same totals.
        table.upsert(batch.rows, group_keys, null_safe=True)

    return start(
        warehouse, DAILY_UPDATES, counts_df, process_batch, every, output_mode="update"
    )


def add_dimension_keys(
    warehouse: Warehouse,
    dimensions: Dimensions,
    changes: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append each active change record to ``KEYED_CHANGES`` with its dimension keys and a ``missing_keys`` count."""
    table = warehouse.mart(KEYED_CHANGES)
    missing_keys_expr = " + ".join(f"int({key} IS NULL)" for key in DIMENSION_KEYS)
    columns = [
        "loan_id",
        "last_updated",
        "loan_amount",
        *DIMENSION_KEYS,
        f"{missing_keys_expr} AS missing_keys",
    ]
    lookups = build_key_lookups(dimensions)
    customers_df = materialize(lookups[CUSTOMER.table])

    def process_batch(batch: MicroBatch) -> None:
        pruned_lookups = {
            CUSTOMER.table: narrowed(customers_df, batch.rows, CUSTOMER.natural_key)
        }
        batch.append(
            table,
            with_dimension_keys(batch.rows, {**lookups, **pruned_lookups}).selectExpr(
                *columns
            ),
        )

    return start(
        warehouse,
        KEYED_CHANGES,
        filter_active(stage_with_schema_drift(changes, SQLSERVER)),
        process_batch,
        every,
    )


def log_status_changes(
    warehouse: Warehouse, versions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per loan status transition in ``STATUS_CHANGES``.

    A late-arriving version can add, alter or remove earlier transitions, so all reported statuses are stored and the
    change log is recomputed for every loan in the batch.
    """
    reports_table = warehouse.staging(STATUS_REPORTS)
    changes_table = warehouse.mart(STATUS_CHANGES)
    columns = ["loan_id", "last_updated", "loan_status"]

    def process_batch(batch: MicroBatch) -> None:
        batch.append(reports_table, batch.rows)
        changes_df = _status_changes(
            with_keys(reports_table.read(), batch.rows, LOAN_KEY)
        )
        batch.upsert(changes_table, changes_df, LOAN_KEY, replaced_keys=batch.rows)

    stream_df = (
        filter_active(stage_with_schema_drift(versions, SQLSERVER))
        .filter(all_not_null(columns))
        .select(*columns)
    )
    return start(warehouse, STATUS_CHANGES, stream_df, process_batch, every)


def _status_changes(reports_df: DataFrame) -> DataFrame:
    statuses_df = reports_df.groupBy("loan_id", "last_updated").agg(
        *exprs("max(loan_status) AS loan_status")
    )
    return (
        find_run_starts(statuses_df, "loan_id", "last_updated", ["loan_status"])
        .filter("previous IS NOT NULL")
        .selectExpr(
            "loan_id",
            "last_updated AS changed_at",
            "previous.last_updated AS previous_at",
            "previous.loan_status AS from_status",
            "loan_status AS to_status",
        )
    )


def divert_late_changes(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append changes after the high watermark to ``TIMELY_CHANGES``, and all others to ``LATE_CHANGES``.

    The watermark is the latest update time accepted in earlier batches. Rows at or before it, or with a null timestamp,
    are retained, whereas a batch load would silently skip them. Every row gets ``batch_no``, ``mark`` and ``is_late``.
    """
    on_time_table = warehouse.staging(TIMELY_CHANGES)
    late_table = warehouse.staging(LATE_CHANGES)

    def process_batch(batch: MicroBatch) -> None:
        watermark = on_time_table.version().mark or MIN_WATERMARK
        flagged_df = batch.rows.selectExpr(
            "*",
            f"{batch.number}L AS batch_no",
            f"{timestamp_literal(watermark)} AS mark",
            f"{is_after_watermark(watermark)} IS NOT TRUE AS is_late",
        )
        # Write late rows first: the on-time write advances the watermark, and a retried batch must see the same value.
        batch.append(late_table, flagged_df.filter("is_late"))
        batch.append(on_time_table, flagged_df.filter("NOT is_late"))

    return start(
        warehouse,
        TIMELY_CHANGES,
        stage_with_schema_drift(changes, SQLSERVER),
        process_batch,
        every,
    )
