from collections import Counter

import pytest

from loanloom.quality import data_tests
from loanloom.quality.data_tests import (
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    DataTest,
    TableColumn,
)
from loanloom.session import create_local_dataframe
from tests.support.compare import assert_rows

PERSON = TableColumn("people", "name")
TESTS = [
    DataTest(UNIQUE, PERSON),
    DataTest(NOT_NULL, PERSON),
    DataTest(UNIQUE, TableColumn("loans", "id")),
    DataTest(NOT_NULL, TableColumn("loans", "borrower")),
    DataTest(RELATIONSHIPS, TableColumn("loans", "borrower"), PERSON),
    DataTest(RELATIONSHIPS, TableColumn("loans", "guarantor"), PERSON),
]


@pytest.fixture
def tables(spark):
    loans = [(1, "a", "x"), (2, "x", "x"), (3, None, "B"), (4, "", None)]
    return {
        "people": create_local_dataframe(
            spark, zip(["a", "a", "a", "b", "", None, None]), "name string"
        ),
        "loans": create_local_dataframe(
            spark, loans, "id int, borrower string, guarantor string"
        ),
    }


def test_mart_declares_23_tests():
    assert Counter(test.kind for test in data_tests.MART_TESTS) == {
        UNIQUE: 8,
        NOT_NULL: 8,
        RELATIONSHIPS: 7,
    }


def test_all_tests_run_even_when_some_fail(tables):
    outcomes = data_tests.run_data_tests(tables, TESTS)
    assert [outcome.failures for outcome in outcomes] == [1, 2, 0, 1, 1, 3]
    with pytest.raises(data_tests.DataTestError) as exc_info:
        data_tests.raise_for_failures(outcomes)
    assert len(exc_info.value.failed) == 5


def test_failing_rows_can_be_listed(tables):
    assert_rows(
        data_tests.find_duplicate_values(tables, TESTS), [("people", "name", "a", 3)]
    )
    nulls_df = data_tests.find_null_values(
        tables["loans"], ["borrower", "guarantor"], show=["id"]
    )
    assert_rows(nulls_df, [("borrower", 3), ("guarantor", 4)])
    orphans_df = data_tests.find_orphan_values(tables, "loans", ["id"], TESTS).drop(
        "parent_table"
    )
    assert_rows(
        orphans_df,
        [
            ("borrower", "x", 2),
            ("guarantor", "x", 1),
            ("guarantor", "x", 2),
            ("guarantor", "B", 3),
        ],
    )


def test_values_are_counted_without_grouping_by_string_columns(tables):
    entries_df = data_tests._build_counter_entries(
        tables, data_tests._assign_counter_ids(TESTS[:1])
    )
    assert "string" not in dict(entries_df.dtypes).values()
    assert sorted(
        row["count"]
        for row in entries_df.groupBy(*entries_df.columns).count().collect()
    ) == [1, 1, 2, 3]
