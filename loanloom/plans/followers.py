"""Change tracking that keeps a derived table in sync with an upstream loan table loaded by watermark."""

from pyspark.sql import DataFrame

from loanloom.models.staging import LOAN_KEY
from loanloom.operators.incremental import with_keys
from loanloom.storage.table import Table


def backfill_properties(upstream: Table) -> dict:
    """Return the table properties for a write below the upstream watermark, which force derived tables to rebuild."""
    return {"backfilled_in": upstream.version().number + 1}


class UpstreamTracker:
    """Tracks changes to an upstream table since a derived table was last written, across any number of loads.

    Write the derived table with the ``caught_up`` properties, which record the upstream version it reflects.
    """

    def __init__(self, derived: Table, upstream: Table):
        self._leader = upstream
        self._seen = derived.version().properties.get("follows_version", 0)
        current = upstream.version()
        self.needs_rebuild = self._seen < max(
            current.rebuilt_in, current.properties.get("backfilled_in", 0)
        )
        self.caught_up = {"follows_version": current.number}

    def leading_rows(self) -> DataFrame:
        return self._leader.read()

    def added_rows(self) -> DataFrame:
        """Return the upstream rows added since the last processed version.

        Each batch is newer than the preceding watermark, so filtering on that version's watermark finds them all.
        """
        return self._leader.read_newer_than(self._leader.version(self._seen).mark)

    def replaced_rows(self) -> DataFrame:
        """Return the rows of the last processed version that the added rows replaced."""
        return with_keys(
            self._leader.read(self._leader.version(self._seen)),
            self.added_rows(),
            LOAN_KEY,
        )
