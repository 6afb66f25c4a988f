"""Persistent run log, used to choose between full and incremental loads and to detect restarts."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from itertools import takewhile

from loanloom.quality.data_tests import DataTestResult
from loanloom.storage.files import CommitLog
from loanloom.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Run:
    """A single pipeline run. Restarting an unfinished run keeps its number and load time.

    ``failed_tests`` holds names in the form table.column.test, and ``failure_count`` is the sum of their failures.
    """

    number: int
    load_time: datetime
    is_full: bool
    tables: tuple[str, ...]
    delivery: int | None = None
    finished: bool = False
    failed_tests: tuple[str, ...] = ()
    failure_count: int = 0


class RunLog:
    """Records the start and completion of each run in a warehouse, along with rejected deliveries."""

    def __init__(self, warehouse: Warehouse):
        self._journal = CommitLog(warehouse.files, "_runs")
        self._refusals = CommitLog(warehouse.files, "_refused_deliveries")

    def _read(self, entry_number: int) -> Run:
        entry = self._journal.read(entry_number)
        tuple_fields = {name: tuple(entry[name]) for name in ("tables", "failed_tests")}
        return Run(
            **{
                **entry,
                **tuple_fields,
                "load_time": datetime.fromisoformat(entry["load_time"]),
            }
        )

    def _record(self, run: Run) -> Run:
        self._journal.write(
            self._journal.last_number() + 1,
            {**asdict(run), "load_time": run.load_time.isoformat()},
        )
        return run

    def _newest_first(self) -> Iterator[Run]:
        return map(self._read, range(self._journal.last_number(), 0, -1))

    def last(self) -> Run | None:
        """Return the most recently started run, finished or not."""
        return next(self._newest_first(), None)

    def last_finished_number(self) -> int:
        """Return the number of the last finished run, or 0 if there is none."""
        return next((run.number for run in self._newest_first() if run.finished), 0)

    def finished_after(self, number: int = 0) -> list[Run]:
        """Return the finished runs with a run number greater than ``number``, oldest first."""
        return [
            run
            for run in takewhile(lambda run: run.number > number, self._newest_first())
            if run.finished
        ][::-1]

    def last_loaded_delivery(self) -> int:
        """Return the number of the last delivery whose run finished, or 0 if there is none."""
        return next(
            (
                run.delivery
                for run in self._newest_first()
                if run.finished and run.delivery is not None
            ),
            0,
        )

    def last_refused_delivery(self) -> int:
        """Return the number of the last delivery rejected as invalid, or 0 if there is none."""
        entry_number = self._refusals.last_number()
        return self._refusals.read(entry_number)["delivery"] if entry_number else 0

    def refuse(self, delivery: int, reason: str) -> None:
        """Record a delivery as permanently rejected. This does not create a run."""
        self._refusals.write(
            self._refusals.last_number() + 1, {"delivery": delivery, "reason": reason}
        )

    def begin(
        self,
        load_time: datetime | None,
        force_full: bool,
        tables: Sequence[str],
        delivery: int | None = None,
    ) -> Run:
        """Record the start of a run.

        The run is a full load if forced, if it is the first, or if it follows an unfinished full run. In the last case
        it also includes that run's tables, which may be a mix of stale and rebuilt ones. Without a load time, it
        resumes an unfinished run of the same load type, or else starts a new run at the current UTC time.
        """
        last_run = self.last()
        new_load_time = load_time or datetime.now(UTC).replace(tzinfo=None)
        if last_run is None:
            return self._record(Run(1, new_load_time, True, tuple(tables), delivery))
        full_load_pending = last_run.is_full and not last_run.finished
        is_full = force_full or full_load_pending
        tables = tuple(
            dict.fromkeys((*last_run.tables, *tables) if full_load_pending else tables)
        )
        if (
            not last_run.finished
            and last_run.is_full == is_full
            and load_time in (None, last_run.load_time)
        ):
            return self._record(replace(last_run, tables=tables, delivery=delivery))
        return self._record(
            Run(last_run.number + 1, new_load_time, is_full, tables, delivery)
        )

    def finish(self, run: Run, results: Sequence[DataTestResult] = ()) -> Run:
        """Mark a run as finished once all its tables are written, and record its data test results."""
        failed_tests = tuple(
            sorted(result.full_name for result in results if not result.passed)
        )
        failure_count = sum(result.failures for result in results)
        return self._record(
            replace(
                run,
                finished=True,
                failed_tests=failed_tests,
                failure_count=failure_count,
            )
        )
