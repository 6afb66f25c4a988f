"""The two fact tables of active loans: one with natural keys and one with dimension surrogate keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs, all_not_null
from loanloom.models.dimensions import CUSTOMER, DIMENSION_KEYS, DIMENSIONS, Dimension
from loanloom.models.staging import LOAN_KEY, filter_active
from loanloom.operators.joins import spread_join
from loanloom.operators.rows import COPIES_PER_CHUNK, repeat_in_place, repeat_spread
from loanloom.operators.sizing import fits_broadcast, get_shuffle_partitions
from loanloom.scratch import materialize

FACT_BASE = "fact_base"
FACT_LOAN = "fact_loan"
FACT_LOAN_DESCRIPTION = (
    "Loans, with their amounts, their dates and the key of each dimension."
)

# The columns of the two fact tables, in order.
FACT_BASE_COLUMNS = (
    "loan_id",
    "member_id",
    "grade",
    "sub_grade",
    "purpose",
    "loan_status",
    "term",
    "verification_status",
    "address_state",
    "annual_income",
    "loan_amount",
    "int_rate",
    "installment",
    "total_acc",
    "total_payment",
    "dti",
    "issue_date",
    "last_payment_date",
    "next_payment_date",
    "last_credit_pull_date",
    "last_updated",
    "is_deleted",
)
FACT_LOAN_COLUMNS = (
    "loan_id",
    *DIMENSION_KEYS,
    "annual_income",
    "loan_amount",
    "int_rate",
    "installment",
    "total_payment",
    "total_acc",
    "dti",
    "issue_date",
    "last_payment_date",
    "next_payment_date",
    "last_updated",
)

# Dimensions and their key lookups (current rows only), by table name.
Dimensions = Mapping[str, DataFrame]
Lookups = Mapping[str, DataFrame]


def base_facts(staged: DataFrame) -> DataFrame:
    """Return one fact row per active staged row. A soft-deleted row doesn't exclude other rows of the same loan."""
    return filter_active(staged).selectExpr(*FACT_BASE_COLUMNS)


def base_facts_without_deleted_loans(staged: DataFrame) -> DataFrame:
    """Return ``base_facts``, excluding loans that have a soft-deleted row at their latest update time."""
    deletion_status = staged.groupBy(*LOAN_KEY).agg(
        *exprs(
            "any(is_deleted) AS has_deleted_row",
            "max(last_updated) <=> max(last_updated) FILTER (WHERE is_deleted) AS deleted_is_newest",
        )
    )
    deleted_keys = deletion_status.filter(
        "has_deleted_row AND deleted_is_newest"
    ).select(*LOAN_KEY)
    return spread_join(base_facts(staged), deleted_keys, LOAN_KEY, "left_anti")


def _build_key_lookup(dimension: Dimension, rows: DataFrame) -> DataFrame:
    """Select the natural key and surrogate key of each current dimension row."""
    return rows.filter("is_current").selectExpr(
        *(
            f"{dimension.name_of(column)} AS {column}"
            for column in dimension.natural_key
        ),
        dimension.key,
    )


def _count_column_name(dimension: Dimension) -> str:
    """Return the name of the column that holds the number of current rows per natural key."""
    return f"_{dimension.subject}_rows"


def build_key_lookups(dimensions: Dimensions) -> Lookups:
    """Build each dimension's surrogate key lookup for ``with_dimension_keys``."""
    return {
        dimension.table: _build_key_lookup(dimension, dimensions[dimension.table])
        for dimension in DIMENSIONS
    }


def with_dimension_keys(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """Add the surrogate key of each dimension's matching current row, or null. No rows are duplicated or dropped.

    ``dimension_rows`` is the number of matching combinations of dimension rows, with a minimum of 1.
    """
    return _join_keys_and_counts(rows, lookups)[0]


def _join_keys_and_counts(
    rows: DataFrame, lookups: Lookups
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the ``with_dimension_keys`` result and the joined counts by table, which include all counts above 1."""
    joined, counts_by_table = rows, {}
    for dimension in DIMENSIONS:
        lookup = lookups[dimension.table]
        if dimension.attributes:
            joined, counts_by_table[dimension.table] = _with_key_and_count(
                joined, rows, dimension, lookup
            )
        else:
            joined = spread_join(
                joined, lookup, dimension.natural_key, "left", count_on=rows
            )
    count_columns = [
        _count_column_name(dimension)
        for dimension in DIMENSIONS
        if dimension.attributes
    ]
    fanout_expr = " * ".join(f"coalesce({column}, 1)" for column in count_columns)
    return (
        joined.selectExpr("*", f"{fanout_expr} AS dimension_rows").drop(*count_columns),
        counts_by_table,
    )


def _with_key_and_count(
    facts: DataFrame, rows: DataFrame, dimension: Dimension, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Join ``facts`` to a dimension that can have multiple current rows per key. Return the result and joined counts.

    The surrogate key is a hash of the natural key, so for a large dimension only counts other than 1 need to be joined
    back to the facts. When most keys match exactly once, the rest can be broadcast, which avoids shuffling full rows.
    """
    natural_key = list(dimension.natural_key)
    count_column = _count_column_name(dimension)
    key_counts = lookup.groupBy(*natural_key).agg(*exprs(f"count(*) AS {count_column}"))
    key_counts = key_counts.selectExpr(
        "*", f"{dimension.hashed_key} AS {dimension.key}"
    )
    if fits_broadcast(key_counts):
        return (
            spread_join(facts, key_counts, natural_key, "left", count_on=rows),
            key_counts,
        )
    missing_or_duplicate_keys = materialize(
        _count_missing_or_duplicate_keys(rows, lookup, natural_key, count_column)
    )
    is_matched = f"{all_not_null(natural_key)} AND {count_column} IS DISTINCT FROM 0"
    joined = spread_join(
        facts, missing_or_duplicate_keys, natural_key, "left", count_on=rows
    ).selectExpr(
        f"* EXCEPT ({count_column})",
        f"if({is_matched}, {dimension.hashed_key}, NULL) AS {dimension.key}",
        f"nullif({count_column}, 0) AS {count_column}",
    )
    return joined, missing_or_duplicate_keys


def _count_missing_or_duplicate_keys(
    rows: DataFrame, lookup: DataFrame, natural_key: Sequence[str], count: str
) -> DataFrame:
    """Return match counts for the natural keys in ``rows`` that don't have exactly one current dimension row.

    A single aggregation over the union of both inputs avoids a sort.
    """
    combined = rows.selectExpr(*natural_key, "true AS _asked").union(
        lookup.selectExpr(*natural_key, "false")
    )
    aggregations = exprs(f"count_if(NOT _asked) AS {count}", "any(_asked) AS _asked")
    key_counts = (
        combined.filter(all_not_null(natural_key))
        .groupBy(*natural_key)
        .agg(*aggregations)
    )
    return key_counts.filter(f"_asked AND {count} <> 1").drop("_asked")


def loan_facts(base: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the star schema's fact table, repeating each active base row once per matching current dimension row.

    A borrower whose loans have conflicting attributes has multiple current rows, so those loans fan out.
    """
    lookups = build_key_lookups(dimensions)
    facts, counts_by_table = _join_keys_and_counts(filter_active(base), lookups)
    repeat_rows = (
        repeat_spread
        if _has_skewed_key(counts_by_table[CUSTOMER.table], lookups[CUSTOMER.table])
        else repeat_in_place
    )
    return repeat_rows(
        facts.selectExpr(*FACT_LOAN_COLUMNS, "dimension_rows"), "dimension_rows"
    )


def _has_skewed_key(key_counts: DataFrame, customers: DataFrame) -> bool:
    """Check whether one borrower's fact rows would exceed the average partition size.

    A borrower with n dimension rows has at least n loans, each repeated n times.
    """
    (max_count,) = key_counts.selectExpr(
        f"coalesce(max({_count_column_name(CUSTOMER)}), 0)"
    ).first()
    return (
        max_count > COPIES_PER_CHUNK
        and max_count**2
        > customers.count() / get_shuffle_partitions(customers.sparkSession)
    )


def build_strict_loan_facts(loans: DataFrame) -> DataFrame:
    """Build exactly one fact row per loan row. Surrogate keys are hashed from the row itself, so no join is needed."""
    key_exprs = (
        f"if({dimension.admits}, {dimension.hashed_key}, NULL) AS {dimension.key}"
        for dimension in DIMENSIONS
    )
    return loans.selectExpr("*", *key_exprs).selectExpr(*FACT_LOAN_COLUMNS)
