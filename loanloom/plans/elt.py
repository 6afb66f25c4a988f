"""End-to-end ELT job: land and stage the feeds, load dimensions and facts, write the audit log, and run data tests."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum
from functools import partial

from loanloom.models.facts import FACT_LOAN
from loanloom.models.staging import STAGING_TABLE
from loanloom.operators.schema_change import SchemaPolicy
from loanloom.plans.audit import TableLoad, append_audit_log
from loanloom.plans.landing import land_all
from loanloom.plans.runs import Run, RunLog
from loanloom.plans.tables import ALL_TABLES, TableLoader, read_star
from loanloom.quality.data_tests import (
    DataTestResult,
    raise_for_failures,
    run_data_tests,
)
from loanloom.quality.readability import raise_if_unparseable
from loanloom.session import in_parallel
from loanloom.sources.feeds import Sources, validate_extract
from loanloom.storage.warehouse import Warehouse


class Mode(str, Enum):
    """``AUTO`` runs full loads until one has finished, then incremental loads. ``FULL`` forces a rebuild."""

    AUTO = "auto"
    FULL = "full"


@dataclass(frozen=True)
class RunReport:
    """A run's table loads and data test results. Failed tests do not roll back the loads."""

    loads: Sequence[TableLoad]
    outcomes: Sequence[DataTestResult]

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.outcomes)

    def raise_for_failures(self) -> None:
        """Raise ``DataTestError`` unless every data test passed."""
        raise_for_failures(self.outcomes)


def run_elt(
    warehouse: Warehouse,
    sources: Sources,
    load_time: datetime | None = None,
    mode: Mode | str = Mode.AUTO,
    *,
    schema_policy: SchemaPolicy | str = SchemaPolicy.IGNORE,
    refuse_unreadable: bool = False,
    delivery: int | None = None,
) -> RunReport:
    """Load a full extract into the warehouse. To resume after any interruption, rerun with the same extract.

    An extract that is missing a feed or a column raises ``InvalidExtractError`` before anything is written.

    Args:
        sources: the raw DataFrame of each feed, keyed by feed name.
        load_time: timestamp for dimension versions and audit rows. Defaults to the unfinished run's load time, if
            any, and otherwise to the current UTC time. A value that differs from the unfinished run's starts a new run.
        schema_policy: how an incremental load handles columns that differ from the stored table's schema.
        refuse_unreadable: raise ``UnparseableValueError`` after landing instead of staging unparseable values as null.
        delivery: the extract's delivery number, recorded with the run.
    """
    run_log = RunLog(warehouse)
    run = _begin_run(warehouse, run_log, sources, load_time, mode, ALL_TABLES, delivery)
    landed = land_all(warehouse, sources, run.number)
    if refuse_unreadable:
        raise_if_unparseable(landed)
    loads = TableLoader(
        warehouse, run.load_time, run.is_full, SchemaPolicy(schema_policy)
    ).in_order(landed, run.tables)
    _, results = in_parallel(
        warehouse.spark,
        [partial(_audit_run, warehouse, loads, run), partial(check_mart, warehouse)],
    )
    run_log.finish(run, results)
    return RunReport(loads, results)


def load_tables(
    warehouse: Warehouse,
    sources: Sources,
    load_time: datetime,
    targets: Sequence[str],
    mode: Mode | str = Mode.AUTO,
) -> list[TableLoad]:
    """Load and audit only the target tables and their upstream dependencies, skipping landing and data tests.

    The sources are read more than once, so they must be files rather than live tables.
    """
    run_log = RunLog(warehouse)
    run = _begin_run(
        warehouse, run_log, sources, load_time, mode, _with_upstream(targets)
    )
    loads = TableLoader(warehouse, load_time, run.is_full).in_order(sources, run.tables)
    _audit_run(warehouse, loads, run)
    run_log.finish(run)
    return loads


def check_mart(warehouse: Warehouse) -> list[DataTestResult]:
    """Run the declared data tests on the stored star schema."""
    return run_data_tests(read_star(warehouse))


def _with_upstream(targets: Sequence[str]) -> list[str]:
    unknown = set(targets) - set(ALL_TABLES)
    if unknown:
        raise ValueError(
            f"unknown tables {sorted(unknown)}; choose among {', '.join(ALL_TABLES)}"
        )
    return [
        name
        for name in ALL_TABLES
        if name in targets or name == STAGING_TABLE or FACT_LOAN in targets
    ]


def _begin_run(
    warehouse: Warehouse,
    run_log: RunLog,
    sources: Sources,
    load_time: datetime | None,
    mode: Mode | str,
    tables: Sequence[str],
    delivery: int | None = None,
) -> Run:
    """Validate the arguments before anything is written, then record the start of the run."""
    force_full = Mode(mode) is Mode.FULL
    if load_time and load_time.tzinfo is not None:
        raise ValueError(
            "the load time must carry no time zone, like the times in the feeds"
        )
    validate_extract(sources)
    warehouse.create_namespaces()
    return run_log.begin(load_time, force_full, tables, delivery)


def _audit_run(warehouse: Warehouse, loads: Sequence[TableLoad], run: Run) -> None:
    mart_loads = sorted(
        (load for load in loads if load.table_name != STAGING_TABLE),
        key=lambda load: load.table_name,
    )
    append_audit_log(warehouse, mart_loads, run.load_time, run.number)
