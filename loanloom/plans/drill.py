"""Recovery drill: crash a real run just before a commit to verify that a restart completes it on a given storage."""

import logging
from datetime import datetime

from pyspark.sql import SparkSession

from loanloom.plans.elt import run_elt
from loanloom.sources.feeds import Sources
from loanloom.storage.files import HadoopFileStore
from loanloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


class _SimulatedCrash(Exception):
    pass


class _FaultInjectingFiles(HadoopFileStore):
    def __init__(self, spark: SparkSession, root: str, table_name: str):
        super().__init__(spark, root)
        self._table_name = table_name

    def publish(self, draft: str, name: str) -> None:
        if self._table_name in name.split("/"):
            raise _SimulatedCrash
        super().publish(draft, name)


def run_with_simulated_crash(
    warehouse: Warehouse, sources: Sources, load_time: datetime, table_name: str
) -> bool:
    """Run the load and simulate a crash after the table's new files are written but before they are published.

    Returns whether the crash was triggered. It is not triggered if the run has nothing to write to that table.
    """
    faulty_warehouse = Warehouse(warehouse.spark, warehouse.location)
    faulty_warehouse.files = _FaultInjectingFiles(
        warehouse.spark, warehouse.location, table_name
    )
    try:
        run_elt(faulty_warehouse, sources, load_time)
    except _SimulatedCrash:
        logger.info(
            "stopped the run of %s while it was writing %s", load_time, table_name
        )
        return True
    return False
