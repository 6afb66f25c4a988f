"""Tests for detecting the few changed borrowers in a large dimension."""

from loanloom.operators import scd2
from tests.support.compare import assert_rows
from tests.support.shuffles import count_shuffled_rows


def test_changed_keys_are_found_without_sorting(spark, capsys):
    title_expr = "CASE id WHEN 3 THEN 'Nurse' WHEN 5 THEN NULL ELSE 'Cook' END AS title"
    combined_df = spark.range(7).selectExpr(
        "id div 2 AS k", "id % 2 = 1 AS _stored", title_expr
    )
    changed_keys_df = scd2._find_new_and_changed_keys(combined_df, "k", ["title"])
    changed_keys_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert_rows(changed_keys_df, [(1, True), (3, False)])


def test_rows_with_unchanged_keys_are_not_reshuffled(spark_without_broadcasts):
    df = spark_without_broadcasts.range(20_000)
    changed_keys_df = spark_without_broadcasts.range(0, 20_000, 40)
    affected_df = scd2._filter_by_keys(df, changed_keys_df, "id")
    assert_rows(affected_df, changed_keys_df.collect())
    assert count_shuffled_rows(affected_df) < 3_000
