"""Tests for surrogate key lookups against a customer dimension that is too large to broadcast."""

from loanloom.jobs.inputs import LOAD_TIMES
from loanloom.models import facts as fact_tables
from loanloom.models.facts import base_facts, loan_facts
from loanloom.models.star import build_dimensions
from tests.support.compare import assert_rows
from tests.support.loans import database_loan, make_staged_loans
from tests.support.shuffles import count_shuffled_rows


def test_customer_key_lookup_does_not_shuffle_facts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 8_000)
    matched_loans = [
        *(database_loan(i, member_id=i) for i in range(1_000)),
        database_loan(1, emp_title="Nurse"),
    ]
    dimensions = build_dimensions(
        make_staged_loans(session, matched_loans), LOAD_TIMES[1]
    )
    unmatched_loans = [
        database_loan(-1, member_id=-1),
        database_loan(-2, member_id=None),
    ]
    base_df = base_facts(make_staged_loans(session, matched_loans + unmatched_loans))
    facts_df = loan_facts(base_df, dimensions)
    customers_df = dimensions["dim_customer"]
    expected_df = base_df.join(
        customers_df, base_df.member_id == customers_df.customer_id, "left"
    )
    assert_rows(
        facts_df.select("loan_id", "customer_sk"),
        expected_df.select("loan_id", "customer_sk").collect(),
    )
    assert count_shuffled_rows(facts_df) == 0


def test_customer_match_counts_use_one_shuffle_and_no_sort(
    spark_without_broadcasts, calls_of, capsys
):
    spark = spark_without_broadcasts
    matched_loans = [
        database_loan(1),
        database_loan(2, emp_title="Nurse"),
        database_loan(3, member_id=2),
    ]
    dimension_only_loans = [
        database_loan(4, member_id=3),
        database_loan(5, member_id=3, emp_title="Nurse"),
    ]
    dimensions = build_dimensions(
        make_staged_loans(spark, matched_loans + dimension_only_loans), LOAD_TIMES[1]
    )
    base_df = fact_tables.materialize(
        base_facts(
            make_staged_loans(spark, [*matched_loans, database_loan(6, member_id=9)])
        )
    )
    materialize_calls = calls_of(fact_tables, "materialized")
    assert_rows(loan_facts(base_df, dimensions).select("loan_id"), zip("112236"))
    ((counts_df,),) = materialize_calls
    counts_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort")) == (1, 0)
    assert_rows(counts_df, [("1", 2), ("9", 0)])
