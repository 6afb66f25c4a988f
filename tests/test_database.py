"""Tests for partitioned JDBC reads. Spark SQL simulates the database by running the same queries and predicates."""

from types import SimpleNamespace

import pytest

from loanloom.operators.rows import union_all
from loanloom.session import create_local_dataframe
from loanloom.sources.database import DatabaseTable
from tests.support.compare import assert_rows


def read_through_spark_sql(spark, ids, slices):
    """Read a table of ``ids`` through a fake JDBC reader and return the DataFrame and per-partition row counts."""
    create_local_dataframe(spark, zip(ids), "id long").createOrReplaceTempView(
        "loan_table"
    )
    partition_sizes = []

    def fake_jdbc(url, table, properties, predicates=None):
        df = spark.sql(f"SELECT * FROM {table}")
        if predicates is None:
            return df
        partition_sizes.extend(df.filter(predicate).count() for predicate in predicates)
        return union_all(map(df.where, predicates))

    fake_session = SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc))
    return (
        DatabaseTable("jdbc:none", "loan_table", slices=slices).read(fake_session),
        partition_sizes,
    )


@pytest.mark.parametrize("slices", [1, 4])
@pytest.mark.parametrize(
    "ids",
    [[], [None], [None, 5, 5, 5, 5, 6, -(2**63), 2**63 - 1]],
    ids=["empty", "null", "odd"],
)
def test_every_row_is_read_exactly_once(spark, ids, slices):
    df, _ = read_through_spark_sql(spark, ids, slices)
    assert_rows(df, zip(ids))


def test_outlier_id_does_not_skew_partitions(spark):
    _, partition_sizes = read_through_spark_sql(
        spark, [*range(99), 2**63 - 1], slices=4
    )
    assert max(partition_sizes) == 25


def test_repr_omits_credentials():
    # Dummy password; the repr can end up in logs.
    table = DatabaseTable(
        "jdbc:none;password=sesame", "loans", properties={"password": "sesame"}
    )
    assert "sesame" not in repr(table)
