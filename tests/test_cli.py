import json

import pyarrow.parquet as pq
import pytest

from loanloom.cli import EXIT_DATA_TESTS_FAILED, EXIT_EXTRACT_REJECTED, main
from loanloom.jobs.inputs import LOAD_TIMES
from loanloom.jobs.registry import all_jobs
from loanloom.plans.audit import AUDIT_TABLE
from loanloom.plans.dashboard import publish_mart
from loanloom.plans.runs import RunLog
from loanloom.plans.tables import TableLoader
from loanloom.schemas import API_SCHEMA, SQLSERVER_SCHEMA
from loanloom.sources.feeds import API, SQLSERVER
from loanloom.streaming.deliveries import write_delivery_notice
from tests.support.compare import assert_rows
from tests.support.loans import database_loan, service_loan
from tests.support.odd_exports import write_table


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Run a CLI command in the test Spark session and return its exit code and stdout."""
    monkeypatch.setattr("loanloom.cli.build_session", lambda: spark)
    return lambda *args: (main([str(arg) for arg in args]), capsys.readouterr().out)


def test_loading_querying_and_testing_a_warehouse(run, tmp_path):
    write_table(tmp_path, "loans", [database_loan(1)], SQLSERVER_SCHEMA)
    location = tmp_path / "warehouse"
    response_path = tmp_path / "page.json"
    load_args = [
        "load",
        location,
        "--database-files",
        tmp_path / "loans.parquet",
        "--service-responses",
        response_path,
    ]

    response_path.write_text(json.dumps([service_loan(2)]))
    assert run(*load_args, "--load-time", "2024-01-01") == (
        0,
        "23 of 23 data tests passed\n",
    )
    assert "analytics.fact_loan\t2\tLoans" in run("tables", location)[1]
    query = "SELECT purpose, sum(loan_amount) FROM analytics.fact_loan JOIN analytics.dim_purpose USING (purpose_sk)"
    assert "20000.0" in run("sql", location, f"{query} GROUP BY purpose")[1]

    response_path.write_text(json.dumps([service_loan(3, updated=2)] * 2))
    assert run(*load_args) == (EXIT_DATA_TESTS_FAILED, "22 of 23 data tests passed\n")
    assert run("test", location)[0] == EXIT_DATA_TESTS_FAILED
    assert (
        "/raw/api_loan_data/data/" in run("unused", location, "--keep-versions", 1)[1]
    )


def test_interrupted_load_resumes_with_its_original_load_time(
    run, warehouse, tmp_path, monkeypatch
):
    def count_published_customers():
        return pq.read_table(tmp_path / "warehouse/published/dim_customer").num_rows

    def fail_fact_load(loader, original_fact_loan=TableLoader.fact_loan):
        if loader.warehouse.location == warehouse.location:
            raise OSError("stopped on purpose")
        return original_fact_loan(loader)

    write_table(
        tmp_path,
        "loans",
        [database_loan(1), database_loan(2, emp_title="Chef")],
        SQLSERVER_SCHEMA,
    )
    write_table(tmp_path, "service", [], API_SCHEMA)
    load_args = [
        "load",
        warehouse.location,
        "--publish",
        "--database-files",
        tmp_path / "loans.parquet",
    ]
    load_args += ["--service-files", tmp_path / "service.parquet"]
    run(*load_args, "--load-time", LOAD_TIMES[1])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(TableLoader, "fact_loan", fail_fact_load)
        run(*load_args, "--load-time", LOAD_TIMES[2])
    with pytest.raises(RuntimeError, match="run 2 is unfinished"):
        publish_mart(warehouse)
    assert count_published_customers() == 2

    run(*load_args)

    periods = [(LOAD_TIMES[1], LOAD_TIMES[2]), (LOAD_TIMES[2], None)]
    customers_df = (
        warehouse.mart("dim_customer")
        .read()
        .select("emp_title", "valid_from", "valid_to")
    )
    assert_rows(
        customers_df,
        [(title, *period) for title in ("Cook", "Chef") for period in periods],
    )
    audit_counts_df = (
        warehouse.mart(AUDIT_TABLE).read().groupBy("load_time", "load_type").count()
    )
    assert_rows(
        audit_counts_df, [(LOAD_TIMES[1], "Full", 9), (LOAD_TIMES[2], "Incremental", 9)]
    )
    assert count_published_customers() == 4
    unused_folders = warehouse.publication.unused_folders()
    assert publish_mart(warehouse)["fact_loan"].endswith(
        "/warehouse/published/fact_loan"
    )
    assert warehouse.publication.unused_folders() == unused_folders

    write_table(tmp_path, "service", [], API_SCHEMA[:-1])
    assert (run(*load_args)[0], RunLog(warehouse).last().number) == (
        EXIT_EXTRACT_REJECTED,
        2,
    )


def test_watch_refreshes_views_and_fails_only_the_invocation_with_failed_tests(
    run, spark, tmp_path
):
    for feed, loan in ((SQLSERVER, database_loan(1)), (API, service_loan(1))):
        write_table(tmp_path, feed.name, [loan], feed.schema)
        write_delivery_notice(
            spark,
            tmp_path / "inbox",
            1,
            feed,
            tmp_path / f"{feed.name}.parquet",
            LOAD_TIMES[1],
        )
    watch_args = ["watch", tmp_path / "warehouse", tmp_path / "inbox", "--register"]
    assert [run(*watch_args)[0] for _ in range(2)] == [EXIT_DATA_TESTS_FAILED, 0]
    assert_rows(spark.table("analytics.fact_loan").select("loan_id"), ["1", "1"])
    assert run("purge", tmp_path / "warehouse") == (
        0,
        "0 borrowers erased; folders to expire:\n",
    )


def test_every_job_is_listed_with_its_description(run):
    listed_jobs = dict(line.split(maxsplit=1) for line in run("jobs")[1].splitlines())
    assert list(listed_jobs) == list(all_jobs())


def test_job_writes_output_but_does_not_overwrite(run, spark, odd_exports, tmp_path):
    args = [
        "job",
        "date_format_detection",
        odd_exports,
        "--output",
        tmp_path / "layouts",
    ]
    assert run(*args) == (0, "")
    assert spark.read.parquet(str(tmp_path / "layouts")).count() == 54
    with pytest.raises(Exception, match="already exists"):
        run(*args)
