"""Approximate metrics from sketches, which need one scan, shuffle no loan rows and can be merged across loads."""

from collections.abc import Iterable, Mapping
from itertools import combinations

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs, quoted, stack, text
from loanloom.models.dimensions import CUSTOMER
from loanloom.models.staging import filter_active
from loanloom.operators import sketches
from loanloom.operators.rows import union_all

MEASURES = ("annual_income", "loan_amount", "int_rate", "dti")
PERCENTILES = (5, 25, 50, 75, 95)
MIN_FREQUENT_SHARE = 0.005

_BORROWER_SUMMARIES = {
    "row_count": sketches.row_count(),
    "members": sketches.distinct_sketch("member_id"),
}


def borrower_summaries(staged: DataFrame) -> DataFrame:
    """Return the count and member id sketch of active rows with a member, per state. Store one result per extract."""
    return sketches.aggregate_summaries(
        CUSTOMER.members(staged), ["address_state"], _BORROWER_SUMMARIES
    )


def distinct_borrowers(summaries: DataFrame) -> DataFrame:
    """Estimate distinct borrowers per state and overall from the ``borrower_summaries`` of any number of extracts."""
    totals = summaries.rollup("address_state").agg(
        *exprs(
            "if(grouping_id() = 0, 'state', 'all') AS level",
            "sum(row_count) AS row_count",
            "hll_sketch_estimate(hll_union_agg(members)) AS borrowers",
        )
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def loan_id_summaries(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a theta sketch of the loan ids in each non-empty raw table."""
    ids = union_all(
        raw.selectExpr(f"{text(name)} AS table_name", "id")
        for name, raw in raw_tables.items()
    )
    return sketches.aggregate_summaries(
        ids, ["table_name"], {"ids": sketches.set_sketch("id")}
    )


def table_overlaps(summaries: DataFrame, table_names: Iterable[str]) -> DataFrame:
    """Estimate the distinct loan counts and overlap of each pair of named tables from ``loan_id_summaries``."""

    def estimate(sketch: str) -> str:
        return f"coalesce(theta_sketch_estimate({sketch}), 0)"

    def build_overlap_exprs(left: str, right: str) -> tuple[str, ...]:
        intersection = f"theta_intersection({quoted(left)}, {quoted(right)})"
        return (
            text(left),
            text(right),
            estimate(quoted(left)),
            estimate(quoted(right)),
            estimate(intersection),
        )

    names = sorted(table_names)
    pivoted = summaries.selectExpr(
        *(
            f"any_value(ids) FILTER (WHERE table_name = {text(name)}) AS {quoted(name)}"
            for name in names
        )
    )
    pairs = (build_overlap_exprs(left, right) for left, right in combinations(names, 2))
    columns = ("left_table", "right_table", "left_loans", "right_loans", "shared_loans")
    return pivoted.selectExpr(stack(pairs, *columns))


def measure_quantiles(staged: DataFrame) -> DataFrame:
    """Estimate the ``PERCENTILES`` of each column in ``MEASURES`` over active rows, per credit grade."""
    values = filter_active(staged).selectExpr(
        "grade", stack(((text(name), name) for name in MEASURES), "measure", "value")
    )
    summaries = sketches.aggregate_summaries(
        values.filter("value IS NOT NULL"),
        ["grade", "measure"],
        {
            "value_count": sketches.row_count(),
            "spread": sketches.quantile_sketch("value"),
        },
    )
    estimates = (
        (str(pct), f"kll_sketch_get_quantile_double(spread, {pct / 100}D)")
        for pct in PERCENTILES
    )
    return summaries.selectExpr("*", stack(estimates, "percentile", "estimate")).select(
        "grade", "measure", "percentile", "value_count", "estimate"
    )


def frequent_titles(staged: DataFrame) -> DataFrame:
    """Estimate counts for job titles found in about ``MIN_FREQUENT_SHARE`` or more of the active rows with a title.

    The threshold is slightly below that share so that sketch error cannot exclude a qualifying title.
    """
    threshold = 0.8 * MIN_FREQUENT_SHARE
    # Group by a constant so that empty input yields no rows. A global aggregation would fail merging zero sketches.
    summary = sketches.aggregate_summaries(
        filter_active(staged)
        .filter("emp_title IS NOT NULL")
        .selectExpr("emp_title", "'all' AS scope"),
        ["scope"],
        {
            "total_rows": sketches.row_count(),
            "titles": sketches.frequency_sketch("emp_title"),
        },
    )
    return (
        summary.selectExpr(
            f"inline(approx_top_k_estimate(titles, {round(2 / threshold)}))",
            "total_rows",
        )
        .toDF("emp_title", "estimated_rows", "total_rows")
        .filter(f"estimated_rows >= total_rows * {threshold}D")
    )
