"""Full and incremental load logic for each of the ten tables.

Every step is idempotent and depends only on stored state, so an interrupted run can simply be restarted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame

from loanloom.functions.keys import surrogate_key
from loanloom.functions.loans import CLOSED_STATUSES, is_open
from loanloom.functions.sql import text
from loanloom.models.dimensions import (
    DIMENSIONS,
    LOANSTATUS,
    Dimension,
    summarize_labels,
)
from loanloom.models.facts import (
    FACT_BASE,
    FACT_LOAN,
    FACT_LOAN_DESCRIPTION,
    Dimensions,
    base_facts,
    loan_facts,
)
from loanloom.models.staging import LOAN_KEY, STAGING_TABLE, filter_active, stage_all
from loanloom.operators.incremental import filter_after_watermark
from loanloom.operators.schema_change import SchemaPolicy
from loanloom.operators.sizing import repartition_if_unsplittable
from loanloom.plans.audit import (
    FULL,
    INCREMENTAL,
    TableLoad,
    log_table_load,
    log_skipped_load,
)
from loanloom.session import in_parallel
from loanloom.sources.feeds import Sources
from loanloom.storage.table import SETTLED_IF, Table
from loanloom.storage.warehouse import Warehouse

DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
STAR_TABLES = (*DIMENSION_TABLES, FACT_LOAN)
ALL_TABLES = (STAGING_TABLE, *DIMENSION_TABLES, FACT_BASE, FACT_LOAN)

# Table properties that keep closed loans, which rarely change, out of the directories that each load rewrites.
CLOSED_LOAN_SPLIT_PROPERTIES = {SETTLED_IF: f"NOT {is_open()}"}
_CLOSED_STATUS_KEYS = ", ".join(
    surrogate_key(text(status)) for status in CLOSED_STATUSES
)
_FACT_PROPERTIES = {
    "description": FACT_LOAN_DESCRIPTION,
    SETTLED_IF: f"{LOANSTATUS.key} IN ({_CLOSED_STATUS_KEYS})",
}


def get_stored_table(warehouse: Warehouse, name: str) -> Table:
    """Resolve a name in ``ALL_TABLES`` to its table in the staging or mart namespace."""
    return warehouse.staging(name) if name == STAGING_TABLE else warehouse.mart(name)


def read_dimensions(warehouse: Warehouse) -> Dimensions:
    """Read the current version of the seven dimension tables."""
    return {name: warehouse.mart(name).read() for name in DIMENSION_TABLES}


def read_star(warehouse: Warehouse) -> Mapping[str, DataFrame]:
    """Read the current version of the dimension tables and the loan fact table."""
    return {name: warehouse.mart(name).read() for name in STAR_TABLES}


def dimension_properties(dimension: Dimension) -> dict:
    """Return a dimension's table and column descriptions as table properties."""
    return {
        "description": dimension.description,
        "column_descriptions": dict(dimension.column_descriptions),
    }


@dataclass(frozen=True)
class TableLoader:
    """Loads the tables for one run. A table that doesn't exist yet always gets a full load."""

    warehouse: Warehouse
    load_time: datetime
    is_full: bool
    schema_policy: SchemaPolicy = SchemaPolicy.IGNORE

    def in_order(self, sources: Sources, tables: Sequence[str]) -> list[TableLoad]:
        """Load tables in dependency order: staging, then dimensions and base facts in parallel, then loan facts."""
        loads = [self.staging(sources)]
        staged = self.warehouse.staging(STAGING_TABLE).read()
        dimensions = [
            dimension for dimension in DIMENSIONS if dimension.table in tables
        ]
        large_table_tasks = [
            partial(self.dimension, dim, staged) for dim in dimensions if dim.attributes
        ]
        large_table_tasks += [self.fact_base] if FACT_BASE in tables else []
        label_task = partial(
            self.label_dimensions,
            [dim for dim in dimensions if not dim.attributes],
            staged,
        )
        loads += chain(
            *in_parallel(
                staged.sparkSession,
                [
                    partial(in_parallel, staged.sparkSession, large_table_tasks),
                    label_task,
                ],
            )
        )
        if FACT_LOAN in tables:
            loads.append(self.fact_loan())
        return loads

    def staging(self, sources: Sources) -> TableLoad:
        def read_all() -> DataFrame:
            return stage_all(
                {
                    name: repartition_if_unsplittable(raw)
                    for name, raw in sources.items()
                }
            )

        def read_newer_than(watermark: datetime | None) -> DataFrame:
            return filter_after_watermark(stage_all(sources), watermark)

        return self._load_loans(
            self.warehouse.staging(STAGING_TABLE), read_all, read_newer_than
        )

    def fact_base(self) -> TableLoad:
        staging = self.warehouse.staging(STAGING_TABLE)
        table = self.warehouse.mart(FACT_BASE)
        return self._load_loans(
            table,
            staging.read,
            lambda watermark: filter_active(staging.read_newer_than(watermark)),
            base_facts,
        )

    def fact_loan(self) -> TableLoad:
        base_table = self.warehouse.mart(FACT_BASE)
        fact_table = self.warehouse.mart(FACT_LOAN)
        transform = partial(loan_facts, dimensions=read_dimensions(self.warehouse))
        return self._load_loans(
            fact_table,
            base_table.read,
            base_table.read_newer_than,
            transform,
            _FACT_PROPERTIES,
        )

    def label_dimensions(
        self, dimensions: Sequence[Dimension], staged: DataFrame
    ) -> list[TableLoad]:
        """Load the dimensions that have no attributes, using one shared scan of staging."""
        summaries = summarize_labels(staged, dimensions) if dimensions else {}
        tasks = (
            partial(self.dimension, dimension, summaries[dimension.table])
            for dimension in dimensions
        )
        return in_parallel(staged.sparkSession, tasks)

    def dimension(self, dimension: Dimension, staged: DataFrame) -> TableLoad:
        table = self.warehouse.mart(dimension.table)
        current_version = table.version()
        idempotency_key = [
            self.warehouse.staging(STAGING_TABLE).version().number,
            self.load_time.isoformat(),
        ]
        properties = {**dimension_properties(dimension), "loaded_from": idempotency_key}
        if self.is_full or not current_version.number:
            return log_table_load(
                table.name,
                FULL,
                table.replace(dimension.rows(staged, self.load_time), properties),
            )
        # Skip a load that was already applied: repeating it would close and reopen keys with conflicting rows again.
        if current_version.properties.get("loaded_from") == idempotency_key:
            return log_skipped_load(table)
        changes, reopened_keys = dimension.changes(
            table.read(current_version), staged, self.load_time
        )
        batch = changes.drop("change_type")
        policy = self.schema_policy
        if reopened_keys is None:
            return log_table_load(
                table.name, INCREMENTAL, table.append(batch, properties, policy)
            )
        change = table.upsert(
            batch,
            [dimension.key],
            properties,
            replaced_keys=reopened_keys,
            policy=policy,
        )
        return log_table_load(table.name, INCREMENTAL, change)

    def _load_loans(
        self,
        table: Table,
        read_all: Callable[[], DataFrame],
        read_newer_than: Callable[[datetime | None], DataFrame],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        properties: Mapping[str, str] = CLOSED_LOAN_SPLIT_PROPERTIES,
    ) -> TableLoad:
        """Rebuild a loan table, or upsert the rows newer than the table's own watermark by loan id."""
        current_version = table.version()
        if self.is_full or not current_version.number:
            return log_table_load(
                table.name, FULL, table.replace(transform(read_all()), properties)
            )
        batch = read_newer_than(current_version.mark)
        change = table.upsert(
            transform(batch),
            LOAN_KEY,
            properties,
            replaced_keys=batch,
            policy=self.schema_policy,
        )
        return log_table_load(table.name, INCREMENTAL, change)
