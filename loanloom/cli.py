"""Command-line interface. Exits with 3 if tables were loaded but data tests failed, or 4 for an invalid extract."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame

from loanloom.jobs.registry import all_jobs
from loanloom.operators.schema_change import SchemaPolicy
from loanloom.plans.dashboard import publish_mart
from loanloom.plans.elt import Mode, check_mart, run_elt
from loanloom.plans.landing import accept_responses
from loanloom.plans.purge import purge_departed
from loanloom.quality.data_tests import DataTestResult
from loanloom.session import build_session
from loanloom.sources.database import DatabaseTable
from loanloom.sources.feeds import (
    API,
    FEEDS,
    SQLSERVER,
    InvalidExtractError,
    read_as_delivered,
)
from loanloom.sources.responses import read_response_files
from loanloom.sources.service import fetch_responses
from loanloom.storage.catalog import register_views
from loanloom.storage.warehouse import NAMESPACES, Warehouse
from loanloom.streaming.deliveries import FailedRunsError, load_unattended

EXIT_DATA_TESTS_FAILED = 3
EXIT_EXTRACT_REJECTED = 4

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("loanloom").setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except FailedRunsError as exc:
        logger.error("%s", exc)
        return EXIT_DATA_TESTS_FAILED
    except InvalidExtractError as exc:
        logger.error("the extract was refused: %s", exc)
        return EXIT_EXTRACT_REJECTED


def _load(options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(options)
    sources = {
        SQLSERVER.name: _read_database_rows(warehouse, options),
        API.name: _read_api_rows(warehouse, options),
    }
    validation_options = {
        "schema_policy": options.schema_policy,
        "refuse_unreadable": options.refuse_unreadable,
    }
    report = run_elt(
        warehouse, sources, options.load_time, options.mode, **validation_options
    )
    _run_post_load_steps(warehouse, options)
    return _report_test_results(report.outcomes)


def _run_post_load_steps(warehouse: Warehouse, options: argparse.Namespace) -> None:
    if options.register:
        register_views(warehouse)
    if options.publish:
        for name, path in publish_mart(warehouse).items():
            print(name, path, sep="\t")


def _read_database_rows(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.database_files:
        return read_as_delivered(warehouse.spark, options.database_files)
    return DatabaseTable(**json.loads(options.database.read_text())).read(
        warehouse.spark
    )


def _read_api_rows(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.service_files:
        return read_as_delivered(warehouse.spark, options.service_files)
    if options.service_responses:
        responses = read_response_files(warehouse.spark, options.service_responses)
    else:
        responses = fetch_responses(warehouse.spark, options.service_urls)
    return accept_responses(warehouse, responses, options.refuse_unreadable)


def _test(options: argparse.Namespace) -> int:
    return _report_test_results(check_mart(_open_warehouse(options)))


def _report_test_results(results: Sequence[DataTestResult]) -> int:
    passed_count = sum(result.passed for result in results)
    print(f"{passed_count} of {len(results)} data tests passed")
    return 0 if passed_count == len(results) else EXIT_DATA_TESTS_FAILED


def _watch(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    load_unattended(
        warehouse,
        options.inbox,
        options.every,
        partial(_run_post_load_steps, warehouse, options),
    )


def _purge(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    result = purge_departed(
        warehouse,
        {name: warehouse.raw(feed.raw_table).read() for name, feed in FEEDS.items()},
    )
    _run_post_load_steps(warehouse, options)
    print(
        f"{result.departed.count()} borrowers erased; folders to expire:",
        *result.folders_to_expire,
        sep="\n",
    )


def _list_tables(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    for namespace in NAMESPACES:
        for table in warehouse.tables(namespace):
            version = table.version()
            print(
                f"{namespace}.{table.name}",
                version.row_count,
                version.properties.get("description", ""),
                sep="\t",
            )


def _unused(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    tables = chain.from_iterable(map(warehouse.tables, NAMESPACES))
    unused_table_folders = (
        folder
        for table in tables
        for folder in table.unused_folders(options.keep_versions)
    )
    for folder in chain(unused_table_folders, warehouse.publication.unused_folders()):
        print(folder)


def _run_sql(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    register_views(warehouse)
    _write_or_show(warehouse.spark.sql(options.query), options)


def _run_job(options: argparse.Namespace) -> None:
    _write_or_show(all_jobs()[options.name](build_session(), options.exports), options)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), options.warehouse)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument("warehouse", help="the warehouse's folder")
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="a new folder for the whole result as Parquet; else 20 rows are shown",
    )
    update_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    update_args.add_argument(
        "--register",
        action="store_true",
        help="then update the tables' views in Spark's catalog",
    )
    update_args.add_argument(
        "--publish",
        action="store_true",
        help="then update the star schema's plain Parquet folders",
    )

    parser = argparse.ArgumentParser(prog="loanloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=list(parents)
        )
        subparser.set_defaults(run=handler)
        return subparser

    _add_load_arguments(
        add_command(
            "load", _load, "land, stage, build, audit and test one extract", update_args
        )
    )
    add_command(
        "test", _test, "run the data tests on the stored star schema", warehouse_args
    )
    watch_parser = add_command(
        "watch",
        _watch,
        "load each complete delivery that an inbox has notice of",
        update_args,
    )
    watch_parser.add_argument("inbox", help="the folder of delivery notices")
    watch_parser.add_argument(
        "--every",
        help="keep looking at this interval, such as '1 minute'; else stop when caught up",
    )
    add_command(
        "purge",
        _purge,
        "erase the borrowers without a live row in the last landed extract",
        update_args,
    )
    add_command(
        "tables",
        _list_tables,
        "list the stored tables with their sizes",
        warehouse_args,
    )
    unused_parser = add_command(
        "unused",
        _unused,
        "list the data folders that no recent table version needs",
        warehouse_args,
    )
    unused_parser.add_argument("--keep-versions", type=int, default=2)
    add_command(
        "sql", _run_sql, "query the stored tables", warehouse_args, output_args
    ).add_argument("query")
    add_command("jobs", _list_jobs, "list the ready-made jobs")
    job_parser = add_command(
        "job", _run_job, "run a ready-made job on a folder of exports", output_args
    )
    job_parser.add_argument("name", choices=all_jobs(), metavar="name")
    job_parser.add_argument("exports", help="the folder of exported tables")
    return parser


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    database_group = parser.add_mutually_exclusive_group(required=True)
    database_group.add_argument(
        "--database",
        type=Path,
        help="a JSON file with the JDBC url, table and properties",
    )
    database_group.add_argument(
        "--database-files", help="the loan table, exported as Parquet"
    )
    service_group = parser.add_mutually_exclusive_group(required=True)
    service_group.add_argument(
        "--service-urls",
        nargs="+",
        help="the service's pages, each a JSON array of records",
    )
    service_group.add_argument(
        "--service-responses", help="a folder of saved responses, one per file"
    )
    service_group.add_argument(
        "--service-files", help="the service's records, exported as Parquet"
    )
    parser.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="by default that of a stopped run, or now (UTC)",
    )
    parser.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.AUTO
    )
    parser.add_argument(
        "--schema-policy",
        choices=[policy.value for policy in SchemaPolicy],
        default=SchemaPolicy.IGNORE,
    )
    parser.add_argument(
        "--refuse-unreadable",
        action="store_true",
        help="stop at an unreadable response or value",
    )
