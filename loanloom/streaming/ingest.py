"""Streaming jobs that stage raw input as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.keys import FINGERPRINT_COLUMNS, row_fingerprint
from loanloom.models.staging import stage_feed, stage_all
from loanloom.operators.incremental import narrowed
from loanloom.operators.positions import MIN_ROWS_PER_BROADCAST_KEY
from loanloom.operators.rows import greatest_per_key
from loanloom.sources.feeds import API, SQLSERVER
from loanloom.sources.responses import loan_records, parse_responses, rejected_responses
from loanloom.storage.warehouse import Warehouse
from loanloom.streaming.runner import MicroBatch, start

API_RECORDS = "stg_api_records"
QUARANTINED_RESPONSES = "quarantine_responses"
LOAN_VERSIONS = "stg_loan_versions"


def stage_responses(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append staged records from API responses to ``API_RECORDS``, and quarantine invalid responses."""
    records_table = warehouse.staging(API_RECORDS)
    quarantine_table = warehouse.staging(QUARANTINED_RESPONSES)

    def process_batch(batch: MicroBatch) -> None:
        batch.append(
            records_table,
            stage_feed(
                loan_records(batch.rows),
                API,
                keep=["response_id", "record_no", "fetched_at"],
            ),
        )
        batch.append(quarantine_table, rejected_responses(batch.rows))

    return start(
        warehouse, API_RECORDS, parse_responses(responses), process_batch, every
    )


def stage_unseen_versions(
    warehouse: Warehouse,
    database_rows: DataFrame,
    service_rows: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Append staged rows to ``LOAN_VERSIONS``, deduplicating across extracts no matter how late a duplicate arrives.

    Rows are stored with a fingerprint, so deduplicating a batch compares only 16 bytes per stored row.
    """
    versions_table = warehouse.staging(LOAN_VERSIONS)

    def process_batch(batch: MicroBatch) -> None:
        # Rows sharing a fingerprint are identical, so any ordering works. dropDuplicates would aggregate every column.
        deduplicated_df = greatest_per_key(
            batch.rows, FINGERPRINT_COLUMNS, ["is_deleted"]
        )
        if versions_table.exists():
            existing_df = versions_table.read().select(*FINGERPRINT_COLUMNS)
            if (
                batch.rows.count() * MIN_ROWS_PER_BROADCAST_KEY
                <= versions_table.version().row_count
            ):
                existing_df = narrowed(existing_df, batch.rows, FINGERPRINT_COLUMNS)
            deduplicated_df = deduplicated_df.join(
                existing_df, list(FINGERPRINT_COLUMNS), "left_anti"
            )
        batch.append(versions_table, deduplicated_df)

    staged_df = stage_all({SQLSERVER.name: database_rows, API.name: service_rows})
    return start(
        warehouse,
        LOAN_VERSIONS,
        staged_df.selectExpr(*row_fingerprint(staged_df.columns), "*"),
        process_batch,
        every,
    )
