"""Jobs for end-to-end ELT runs, raw data landing and audit logging."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import exprs, text
from loanloom.jobs.inputs import (
    EXTRACTS,
    FIRST,
    LATEST,
    LOAD_TIMES,
    SECOND,
    create_warehouse,
)
from loanloom.models.dimensions import DIMENSIONS
from loanloom.models.facts import FACT_BASE, FACT_LOAN
from loanloom.operators.rows import union_all
from loanloom.plans.audit import AUDIT_TABLE, import_audit_log
from loanloom.plans.dashboard import publish_mart
from loanloom.plans.drill import run_with_simulated_crash
from loanloom.plans.elt import Mode, RunReport, run_elt
from loanloom.plans.landing import accept_responses, land_database, land_responses
from loanloom.plans.purge import purge_departed
from loanloom.plans.tables import ALL_TABLES, read_dimensions, get_stored_table
from loanloom.schemas import RAW_COLUMNS
from loanloom.session import in_parallel, create_local_dataframe
from loanloom.sources.exports import Exports, extract_table_name
from loanloom.sources.feeds import API, SQLSERVER
from loanloom.storage.warehouse import Warehouse

RESPONSES_LOAD_TIME = datetime(2024, 4, 1)

_KEY_COLUMNS = dict.fromkeys(ALL_TABLES, "loan_id") | {
    dimension.table: dimension.key for dimension in DIMENSIONS
}


def _run_extracts(
    warehouse: Warehouse, exports: Exports, extracts: Iterable[int]
) -> list[RunReport]:
    return [
        run_elt(
            warehouse, exports.extract_as_delivered(extract_no), LOAD_TIMES[extract_no]
        )
        for extract_no in extracts
    ]


def elt_first_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial load of the first extract and return row, distinct key and failed test counts per table."""
    warehouse = create_warehouse(spark)
    (report,) = _run_extracts(warehouse, Exports(spark, folder), [FIRST])
    keys = union_all(
        get_stored_table(warehouse, name)
        .read()
        .selectExpr(f"{text(name)} AS name", f"{key} AS key")
        for name, key in _KEY_COLUMNS.items()
    )
    key_counts = dict(keys.groupBy("name").agg(*exprs("count(DISTINCT key)")).collect())
    failed_test_counts = Counter(
        outcome.table_name for outcome in report.outcomes if not outcome.passed
    )
    return create_local_dataframe(
        spark,
        (
            (
                name,
                load_type,
                row_count,
                key_counts.get(name, 0),
                failed_test_counts[name],
            )
            for name, load_type, _, _, row_count, _ in report.loads
        ),
        "table_name string, load_type string, row_count bigint, key_count bigint, failed_tests bigint",
    )


def elt_incremental_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the first extract in full and the rest incrementally, and return load metrics per run and table."""
    reports = _run_extracts(create_warehouse(spark), Exports(spark, folder), EXTRACTS)
    return create_local_dataframe(
        spark,
        (
            (run_no, *load)
            for run_no, report in zip(EXTRACTS, reports)
            for load in report.loads
        ),
        "run_no int, table_name string, load_type string, rows_written bigint, rows_removed bigint, row_count bigint,"
        " mark timestamp_ntz",
    )


def elt_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Crash the second run during the base fact write, resume from persisted state, and return the loan facts."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    _run_extracts(warehouse, exports, [FIRST])
    run_with_simulated_crash(
        warehouse, exports.extract_as_delivered(SECOND), LOAD_TIMES[SECOND], FACT_BASE
    )
    reopened_warehouse = Warehouse(spark, warehouse.location)
    run_elt(reopened_warehouse, exports.extract_as_delivered(SECOND))
    return reopened_warehouse.mart(FACT_LOAN).read()


def elt_rerun_same_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the second extract a day later to show which table loads are idempotent."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    _run_extracts(warehouse, exports, [FIRST, SECOND])
    rerun = run_elt(
        warehouse,
        exports.extract_as_delivered(SECOND),
        LOAD_TIMES[SECOND] + timedelta(days=1),
    )
    return create_local_dataframe(
        spark,
        (
            (load.table_name, load.rows_before, load.rows_written, load.row_count)
            for load in rerun.loads
        ),
        "table_name string, rows_before bigint, rows_written bigint, rows_after bigint",
    )


def elt_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Fully refresh a loaded warehouse from the latest extract, discarding watermarks and dimension history."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    _run_extracts(warehouse, exports, [FIRST, SECOND])
    refresh = run_elt(
        warehouse, exports.extract_as_delivered(LATEST), LOAD_TIMES[LATEST], Mode.FULL
    )
    versions = union_all(
        df.selectExpr(f"{text(name)} AS name", "valid_from")
        for name, df in read_dimensions(warehouse).items()
    )
    min_valid_from = dict(
        versions.groupBy("name").agg(*exprs("min(valid_from)")).collect()
    )
    return create_local_dataframe(
        spark,
        (
            (
                load.table_name,
                load.load_type,
                load.rows_before,
                load.row_count,
                min_valid_from.get(load.table_name),
            )
            for load in refresh.loads
        ),
        "table_name string, load_type string, rows_before bigint, rows_after bigint, oldest_valid_from timestamp_ntz",
    )


def elt_run_from_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ELT pipeline on the raw JSON API responses and the SQL Server table, and return the loan facts."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    sources = {
        SQLSERVER.name: exports.table(extract_table_name(SQLSERVER, LATEST)),
        API.name: accept_responses(warehouse, exports.responses()),
    }
    run_elt(warehouse, sources, RESPONSES_LOAD_TIME)
    return warehouse.mart(FACT_LOAN).read()


def _published_table_stats(
    spark: SparkSession, paths: Mapping[str, str]
) -> dict[str, tuple]:
    """Return each table's row, distinct key and expired row counts, and its payment total.

    Reads the Parquet directories directly, as an external tool would.
    """

    def read_table(name: str) -> DataFrame:
        closed_expr, payment_expr = (
            ("false", "total_payment")
            if name == FACT_LOAN
            else ("NOT is_current", "double(NULL)")
        )
        df = spark.read.parquet(paths[name]).selectExpr(
            text(name), _KEY_COLUMNS[name], closed_expr, payment_expr
        )
        return df.toDF("name", "key", "closed", "payment")

    agg_exprs = exprs(
        "count(*)", "count(DISTINCT key)", "count_if(closed)", "sum(payment)"
    )
    totals = (
        union_all(in_parallel(spark, (partial(read_table, name) for name in paths)))
        .groupBy("name")
        .agg(*agg_exprs)
    )
    return dict.fromkeys(paths, (0, 0, 0, None)) | {
        name: stats for name, *stats in totals.collect()
    }


def elt_publish_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema to fixed paths for BI tools after each run, and return the published table stats."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    rows = []
    for extract_no in EXTRACTS:
        _run_extracts(warehouse, exports, [extract_no])
        for name, (
            row_count,
            key_count,
            closed_rows,
            payment_total,
        ) in _published_table_stats(spark, publish_mart(warehouse)).items():
            rows.append(
                (
                    extract_no,
                    name,
                    row_count,
                    key_count,
                    None if name == FACT_LOAN else closed_rows,
                    payment_total,
                )
            )
    return create_local_dataframe(
        spark,
        rows,
        "run_no int, table_name string, row_count bigint, key_count bigint, closed_rows bigint, payment_total double",
    )


def purge_departed_borrowers(spark: SparkSession, folder: str) -> DataFrame:
    """Load all extracts, purge borrowers with no active row in the latest one, and return their deleted row counts."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    _run_extracts(warehouse, exports, EXTRACTS)
    return purge_departed(warehouse, exports.extract(LATEST)).departed


def land_sqlserver_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Land the first SQL Server extract, overwrite it with the second, and return the raw table."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    land_database(warehouse, exports.path(extract_table_name(SQLSERVER, FIRST)))
    return land_database(warehouse, exports.path(extract_table_name(SQLSERVER, SECOND)))


def land_api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Land the API response records in the raw table and return their known fields as strings."""
    raw_df = land_responses(create_warehouse(spark), Exports(spark, folder).responses())
    return raw_df.selectExpr("response_id", "record_no", *RAW_COLUMNS)


def audit_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Import a previous warehouse's audit log, run two loads, and return the appended audit rows."""
    warehouse = create_warehouse(spark)
    exports = Exports(spark, folder)
    last_id = import_audit_log(warehouse, exports.table(AUDIT_TABLE))
    _run_extracts(warehouse, exports, [FIRST, SECOND])
    return warehouse.mart(AUDIT_TABLE).read().filter(f"id > {last_id}")
