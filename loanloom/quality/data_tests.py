"""Declarative data tests (unique, not null and relationships) that count failures or list the failing rows."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.functions.keys import FINGERPRINT_COLUMNS, row_fingerprint
from loanloom.functions.sql import exprs, quoted, stack, text
from loanloom.models.dimensions import DIMENSIONS
from loanloom.models.facts import FACT_LOAN
from loanloom.operators.joins import spread_join
from loanloom.operators.rows import union_all

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"

RESULT_SCHEMA = "table_name string, column_name string, test_name string, failures bigint, passed boolean"

# DataFrames keyed by table name.
Tables = Mapping[str, DataFrame]

logger = logging.getLogger(__name__)


class TableColumn(NamedTuple):
    table: str
    column: str


class DataTest(NamedTuple):
    """A column constraint. Nulls fail only ``NOT_NULL``. For ``RELATIONSHIPS``, values must exist in ``parent``."""

    kind: str
    subject: TableColumn
    parent: TableColumn | None = None


class DataTestResult(NamedTuple):
    """The result of one test. ``failures`` counts duplicated values for ``UNIQUE``, and rows for the other kinds."""

    table_name: str
    column_name: str
    test_name: str
    failures: int
    passed: bool

    @property
    def full_name(self) -> str:
        return f"{self.table_name}.{self.column_name}.{self.test_name}"

    def __str__(self) -> str:
        return f"{self.test_name}({self.table_name}.{self.column_name}): {self.failures} failures"


class DataTestError(RuntimeError):
    """Raised when data tests fail. The loaded tables are not rolled back."""

    def __init__(self, failed: Sequence[DataTestResult]):
        super().__init__("; ".join(map(str, failed)))
        self.failed = list(failed)


_DIMENSION_KEYS = [
    TableColumn(dimension.table, dimension.key) for dimension in DIMENSIONS
]
_PRIMARY_KEYS = [*_DIMENSION_KEYS, TableColumn(FACT_LOAN, "loan_id")]

MART_TESTS = (
    *(DataTest(kind, key) for key in _PRIMARY_KEYS for kind in (UNIQUE, NOT_NULL)),
    *(
        DataTest(RELATIONSHIPS, TableColumn(FACT_LOAN, key.column), parent=key)
        for key in _DIMENSION_KEYS
    ),
)

# Failure count expression for each kind of test, evaluated over a counter with one row per distinct value: ``holds``
# counts the value's occurrences in the tested or parent column, and ``refers`` counts those in the child column.
_FAILURE_COUNTS = {
    UNIQUE: "count_if(NOT is_null AND holds > 1)",
    NOT_NULL: "sum(if(is_null, holds, 0))",
    RELATIONSHIPS: "sum(if(NOT is_null AND holds = 0, refers, 0))",
}


def _assign_counter_ids(tests: Sequence[DataTest]) -> dict[DataTest, int]:
    """Assign each relationship test its own counter id. Other tests reuse a counter that covers their column."""
    counter_ids: dict[DataTest, int] = {}
    ids_by_column: dict[TableColumn, int] = {}
    for index, test in enumerate(
        sorted(dict.fromkeys(tests), key=lambda test: test.parent is None)
    ):
        shared_id = ids_by_column.setdefault(test.parent or test.subject, index)
        counter_ids[test] = index if test.parent else shared_id
    return counter_ids


def _build_counter_entries(
    tables: Tables, counter_ids: Mapping[DataTest, int]
) -> DataFrame:
    """Unpivot every tested value into a row tagged with its counter id, scanning each table once.

    Values are replaced by fingerprints, as numbers group faster than strings and take half the space of a hashed key.
    """
    entries: dict[str, set[tuple[int, str, bool]]] = defaultdict(set)
    for test, counter_id in counter_ids.items():
        key_column = test.parent or test.subject
        entries[key_column.table].add((counter_id, key_column.column, False))
        if test.parent:
            entries[test.subject.table].add((counter_id, test.subject.column, True))

    def unpivot_table(table: str) -> DataFrame:
        rows = [
            (str(counter), f"string({quoted(column)})", str(is_child))
            for counter, column, is_child in entries[table]
        ]
        return tables[table].selectExpr(
            stack(sorted(rows), "tally", "value", "is_child")
        )

    values = union_all(map(unpivot_table, entries))
    return values.selectExpr(
        "tally", *row_fingerprint(["value"]), "value IS NULL AS is_null", "is_child"
    )


def run_data_tests(
    tables: Tables, tests: Sequence[DataTest] = MART_TESTS
) -> list[DataTestResult]:
    """Run all tests in one Spark query: one scan per table, one shuffle of pre-aggregated counts, and no joins."""
    if not tests:
        return []
    counter_ids = _assign_counter_ids(tests)
    totals = (
        _build_counter_entries(tables, counter_ids)
        .groupBy("tally", "is_null", *FINGERPRINT_COLUMNS)
        .agg(*exprs("count_if(NOT is_child) AS holds", "count_if(is_child) AS refers"))
        .groupBy("tally")
        .agg(
            *exprs(
                *(
                    f"{count_expr} AS {quoted(kind)}"
                    for kind, count_expr in _FAILURE_COUNTS.items()
                )
            )
        )
    )
    totals_by_counter = {row["tally"]: row.asDict() for row in totals.collect()}
    failures = [
        totals_by_counter.get(counter_ids[test], {}).get(test.kind, 0) for test in tests
    ]
    results = [
        DataTestResult(*test.subject, test.kind, count, count == 0)
        for test, count in zip(tests, failures)
    ]
    for result in results:
        if not result.passed:
            logger.warning("data test failed: %s", result)
    return results


def raise_for_failures(results: Sequence[DataTestResult]) -> None:
    """Raise ``DataTestError`` unless every test passed."""
    failed = [result for result in results if not result.passed]
    if failed:
        raise DataTestError(failed)


def find_duplicate_values(
    tables: Tables, tests: Sequence[DataTest] = MART_TESTS
) -> DataFrame:
    """Return the values that fail the ``UNIQUE`` tests, with the row count for each."""
    values = union_all(
        tables[table].selectExpr(
            f"{text(table)} AS table_name",
            f"{text(column)} AS column_name",
            f"string({quoted(column)}) AS key_value",
        )
        for table, column in (test.subject for test in tests if test.kind == UNIQUE)
    )
    counts = (
        values.filter("key_value IS NOT NULL")
        .groupBy(*values.columns)
        .agg(*exprs("count(*) AS row_count"))
    )
    return counts.filter("row_count > 1")


def find_null_values(
    df: DataFrame, columns: Sequence[str], show: Sequence[str]
) -> DataFrame:
    """Return one row per null value in ``columns``, with the column name and the source row's ``show`` columns."""
    checks = {text(column): f"{quoted(column)} IS NULL" for column in columns}
    return (
        df.filter(" OR ".join(checks.values()))
        .selectExpr(
            stack(checks.items(), "column_name", "_is_null"), *map(quoted, show)
        )
        .filter("_is_null")
        .drop("_is_null")
    )


def find_orphan_values(
    tables: Tables,
    child: str,
    show: Sequence[str],
    tests: Sequence[DataTest] = MART_TESTS,
) -> DataFrame:
    """Return one row per ``child`` row and failed ``RELATIONSHIPS`` test, including the ``show`` columns."""
    relationship_tests = [
        test
        for test in tests
        if test.kind == RELATIONSHIPS and test.subject.table == child
    ]
    df, checks = tables[child], []
    for index, (_, (_, column), parent) in enumerate(relationship_tests):
        match_flag = f"_found{index}"
        parent_keys = tables[parent.table].selectExpr(
            f"{quoted(parent.column)} AS {quoted(column)}", f"true AS {match_flag}"
        )
        df = spread_join(
            df, parent_keys.distinct(), [column], "left", count_on=tables[child]
        )
        checks.append(
            (
                text(column),
                text(parent.table),
                f"if({match_flag}, NULL, string({quoted(column)}))",
            )
        )
    stack_expr = stack(checks, "column_name", "parent_table", "key_value")
    return df.selectExpr(stack_expr, *map(quoted, show)).filter("key_value IS NOT NULL")
