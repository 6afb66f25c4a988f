"""Load auditing: a log message per table and a persistent audit log."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.operators.schema_change import conform_to_schema
from loanloom.session import create_local_dataframe
from loanloom.storage.table import WriteResult, Table
from loanloom.storage.warehouse import Warehouse

FULL = "Full"
INCREMENTAL = "Incremental"

AUDIT_TABLE = "audit_log"
AUDIT_SCHEMA = "id bigint, model_name string, load_type string, row_count bigint, load_time timestamp_ntz"

logger = logging.getLogger(__name__)


class TableLoad(NamedTuple):
    """Metrics for one table load. ``row_count`` and ``mark`` (the watermark) describe the whole table after the load."""

    table_name: str
    load_type: str
    rows_written: int
    rows_removed: int
    row_count: int
    mark: datetime | None

    @property
    def rows_before(self) -> int:
        return self.row_count - self.rows_written + self.rows_removed


def log_table_load(table_name: str, load_type: str, result: WriteResult) -> TableLoad:
    """Log a completed table load. The counts come from the write result, so no table scan is needed."""
    logger.info(
        "%s | %s load | %d rows (%d written, %d removed)",
        table_name,
        load_type,
        result.row_count,
        result.rows_written,
        result.rows_removed,
    )
    return TableLoad(table_name, load_type, *result)


def log_skipped_load(table: Table) -> TableLoad:
    """Log a load that was skipped because it has already been applied to the table."""
    version = table.version()
    return log_table_load(
        table.name, INCREMENTAL, WriteResult(0, 0, version.row_count, version.mark)
    )


def import_audit_log(warehouse: Warehouse, previous_log: DataFrame) -> int:
    """Seed the audit log from a previous warehouse's log and return its highest ID. New rows get higher IDs."""
    audit_table = warehouse.mart(AUDIT_TABLE)
    if audit_table.exists():
        raise ValueError(
            "the warehouse has an audit trail already; importing another would repeat ids"
        )
    last_id = previous_log.selectExpr("coalesce(max(id), 0)").first()[0]
    audit_table.append(
        conform_to_schema(previous_log, StructType.fromDDL(AUDIT_SCHEMA)),
        {"last_id": last_id},
    )
    return last_id


def append_audit_log(
    warehouse: Warehouse,
    loads: Sequence[TableLoad],
    load_time: datetime,
    run_number: int,
) -> None:
    """Append one audit row per table load, with monotonically increasing IDs. A run is recorded only once."""
    audit_table = warehouse.mart(AUDIT_TABLE)
    properties = audit_table.version().properties
    if not loads or properties.get("run_number") == run_number:
        return
    last_id = properties.get("last_id", 0)
    rows = [
        (last_id + offset, load.table_name, load.load_type, load.row_count, load_time)
        for offset, load in enumerate(loads, start=1)
    ]
    entries = create_local_dataframe(warehouse.spark, rows, AUDIT_SCHEMA).coalesce(1)
    audit_table.append(
        entries, {"run_number": run_number, "last_id": last_id + len(rows)}
    )
