"""Tests that sketch estimates stay within their documented error bounds."""

import pytest
from loanloom.reports import estimates


@pytest.fixture(scope="module")
def many_rows(spark):
    """Return rows whose cardinality exceeds every sketch's exact capacity. Every 200th row has the same title."""
    return spark.range(0, 400_000, 1, 16).selectExpr(
        "id",
        "string(id) AS member_id",
        "'CA' AS address_state",
        "'A' AS grade",
        "false AS is_deleted",
        "if(id % 200 = 0, 'Cook', string(id)) AS emp_title",
        *(f"double(id) AS {name}" for name in estimates.MEASURES),
    )


def test_distinct_counts_are_within_tolerance_at_high_cardinality(many_rows):
    for row in estimates.distinct_borrowers(
        estimates.borrower_summaries(many_rows)
    ).collect():
        assert row.borrowers == pytest.approx(400_000, rel=0.03)
    tables = {
        "early": many_rows.filter("id < 300000"),
        "late": many_rows.filter("id >= 100000"),
    }
    (overlap,) = estimates.table_overlaps(
        estimates.loan_id_summaries(tables), tables
    ).collect()
    assert overlap[2:] == pytest.approx((300_000, 300_000, 200_000), rel=0.02)


def test_quantiles_and_frequencies_are_within_tolerance_at_high_cardinality(many_rows):
    for row in estimates.measure_quantiles(many_rows).collect():
        assert row.estimate == pytest.approx(4_000 * row.percentile, abs=2_000)
    assert estimates.frequent_titles(many_rows).collect() == [
        ("Cook", pytest.approx(2_000, abs=400), 400_000)
    ]
