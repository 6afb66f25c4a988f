"""Shared job inputs: the monthly extract schedule and helpers for reading and loading extracts."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanloom.models.loans import get_current_loans
from loanloom.models.staging import stage_all
from loanloom.models.star import build_star
from loanloom.plans.elt import load_tables
from loanloom.plans.tables import get_stored_table
from loanloom.scratch import new_scratch_path
from loanloom.sources.exports import Exports
from loanloom.storage.warehouse import Warehouse

# Snapshot time of each extract, also used as its load time.
LOAD_TIMES = {1: datetime(2024, 1, 1), 2: datetime(2024, 2, 1), 3: datetime(2024, 3, 1)}
EXTRACTS = tuple(LOAD_TIMES)
FIRST, SECOND, LATEST = EXTRACTS


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def stage_extract(spark: SparkSession, folder: str, extract_no: int) -> DataFrame:
    """Stage and union both feeds of an extract."""
    return stage_all(Exports(spark, folder).extract(extract_no))


def stage_all_extracts(spark: SparkSession, folder: str) -> dict[int, DataFrame]:
    """Stage every extract and return the DataFrames keyed by extract number."""
    return {
        extract_no: stage_extract(spark, folder, extract_no) for extract_no in EXTRACTS
    }


def read_current_loans(
    spark: SparkSession, folder: str, extract_no: int = LATEST
) -> DataFrame:
    """Return the current loans in an extract."""
    return get_current_loans(stage_extract(spark, folder, extract_no))


def build_extract_star_schema(
    spark: SparkSession, folder: str, extract_no: int
) -> Mapping[str, DataFrame]:
    """Build the dimensions and loan facts for a full load of an extract."""
    return build_star(stage_extract(spark, folder, extract_no), LOAD_TIMES[extract_no])


def build_loaded_warehouse(
    spark: SparkSession, folder: str, table_name: str, extracts: Iterable[int]
) -> Warehouse:
    """Create a warehouse and load the table and its upstream dependencies once per extract."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    for extract_no in extracts:
        load_tables(
            warehouse, exports.extract(extract_no), LOAD_TIMES[extract_no], [table_name]
        )
    return warehouse


def load_and_read_table(
    spark: SparkSession, folder: str, table_name: str, extracts: Iterable[int]
) -> DataFrame:
    """Load the table with ``build_loaded_warehouse`` and read it back from storage."""
    return get_stored_table(
        build_loaded_warehouse(spark, folder, table_name, extracts), table_name
    ).read()
