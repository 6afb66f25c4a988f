"""Full-table JDBC reads, partitioned across parallel connections."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_JDBC_DEFAULTS = {"fetchsize": "10000", "preferTimestampNTZ": "true"}


def partition_bounds_query(table: str, column: str, num_partitions: int) -> str:
    """Build a query for the upper bounds of ``num_partitions`` ranges of a column with equal row counts.

    With a fixed stride between the minimum and maximum, a single outlier id would put nearly all rows in one
    partition.
    """
    return (
        f"SELECT MAX({column}) AS cut_point FROM "
        f"(SELECT {column}, NTILE({num_partitions}) OVER (ORDER BY {column}) AS tile FROM {table} WHERE {column} IS NOT NULL) "
        "AS tiles GROUP BY tile"
    )


def range_predicates(column: str, upper_bounds: Iterable[int]) -> list[str]:
    """Build non-overlapping partition predicates that cover every row, including null and out-of-range values."""
    bounds = sorted({int(bound) for bound in upper_bounds})
    if not bounds:
        return [f"{column} IS NULL", f"{column} IS NOT NULL"]
    inner_ranges = [
        f"{column} > {lower} AND {column} <= {upper}"
        for lower, upper in zip(bounds, bounds[1:])
    ]
    return [
        f"{column} IS NULL",
        f"{column} <= {bounds[0]}",
        *inner_ranges,
        f"{column} > {bounds[-1]}",
    ]


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC source table.

    Attributes:
        split_column: the integer column used to partition the read, ideally an indexed one.
        slices: the number of ranges to split the read into; 1 reads over a single connection.
        properties: JDBC options such as ``user`` and ``password``; excluded from ``repr``.
    """

    url: str = field(repr=False)
    table: str
    split_column: str = "id"
    slices: int = 32
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the full table as is. Each partition runs its own query, so read from an idle table or a snapshot."""
        properties = {**_JDBC_DEFAULTS, **self.properties}
        if self.slices <= 1:
            return spark.read.jdbc(self.url, self.table, properties=properties)
        query = partition_bounds_query(self.table, self.split_column, self.slices)
        bounds = spark.read.jdbc(
            self.url, f"({query}) AS cuts", properties=properties
        ).collect()
        predicates = range_predicates(self.split_column, (bound for (bound,) in bounds))
        return spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=properties
        )


def read_loan_table(spark: SparkSession, source: DatabaseTable | str) -> DataFrame:
    """Read the loan table from the database or from the path of its Parquet export."""
    return (
        source.read(spark)
        if isinstance(source, DatabaseTable)
        else spark.read.parquet(str(source))
    )
