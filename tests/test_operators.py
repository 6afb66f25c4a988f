"""Test the generic operators against brute-force implementations on skewed data with one hot key."""

import random
from collections import Counter
from datetime import datetime
from fractions import Fraction
from itertools import groupby, pairwise

import pytest

from loanloom.operators import markov, scd2
from loanloom.operators.components import connected_components
from loanloom.operators.diff import diff_by_key
from loanloom.operators.history import as_of_join, build_validity_periods
from loanloom.operators.incremental import (
    MIN_WATERMARK,
    get_high_watermark,
    filter_after_watermark,
    upsert,
    with_keys,
    without_keys,
)
from loanloom.operators.joins import many_to_many_join, spread_join
from loanloom.operators.ordering import with_row_number
from loanloom.operators.rows import (
    COPIES_PER_CHUNK,
    greatest_per_key,
    repeat_in_place,
    repeat_spread,
)
from loanloom.session import create_local_dataframe
from tests.support.compare import assert_rows
from tests.support.loans import day


def generate_skewed_keys(count, seed=0):
    rng = random.Random(seed)
    return [
        rng.choice([0, 0, None, rng.randrange(12), rng.randrange(12)])
        for _ in range(count)
    ]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_nested_loop_join(spark_at_scale, how, null_safe):
    left = [(key, index) for index, key in enumerate(generate_skewed_keys(60))]
    right = [(0, "a"), (0, "b"), (None, "c"), (3, "d"), (99, "e")]
    expected = []
    for row in left:
        labels = [
            label
            for key, label in right
            if key == row[0] and (null_safe or key is not None)
        ]
        expected += {
            "inner": [(*row, label) for label in labels],
            "left": [(*row, label) for label in labels or [None]],
            "left_semi": [row] if labels else [],
            "left_anti": [] if labels else [row],
        }[how]
    input_dfs = create_local_dataframe(
        spark_at_scale, left, "k int, n int"
    ), create_local_dataframe(spark_at_scale, right, "k int, label string")
    assert_rows(spread_join(*input_dfs, ["k"], how, null_safe=null_safe), expected)


def test_join_with_skew_on_both_sides_returns_each_pair_once(spark_at_scale):
    left, right = (
        [(key, index) for index, key in enumerate(generate_skewed_keys(40, seed))]
        for seed in (1, 2)
    )
    input_dfs = create_local_dataframe(
        spark_at_scale, left, "k int, a int"
    ), create_local_dataframe(spark_at_scale, right, "k int, b int")
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key and key is not None
    ]
    assert_rows(many_to_many_join(*input_dfs, ["k"]), expected)


@pytest.mark.parametrize("null_safe", [False, True])
def test_filtering_by_wider_key_type_does_not_drop_or_duplicate_rows(
    spark_at_scale, null_safe
):
    rows = [(key, index) for index, key in enumerate(generate_skewed_keys(80))]
    keys = [0, 3, 3, 99, None]
    input_dfs = create_local_dataframe(
        spark_at_scale, rows, "k int, n int"
    ), create_local_dataframe(spark_at_scale, zip(keys), "k long")
    matching_rows = [
        row for row in rows if row[0] in keys and (null_safe or row[0] is not None)
    ]
    assert_rows(with_keys(*input_dfs, ["k"], null_safe), matching_rows)
    assert_rows(
        without_keys(*input_dfs, ["k"], null_safe), set(rows) - set(matching_rows)
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full join"):
        spread_join(spark.range(1), spark.range(1), ["id"], "full")


def test_filter_keeps_only_rows_strictly_after_watermark(spark):
    df = create_local_dataframe(
        spark,
        [[day(1)], [day(2)], [None], [MIN_WATERMARK]],
        "last_updated timestamp_ntz",
    )
    assert get_high_watermark(df) == day(2)
    assert get_high_watermark(df.filter("last_updated IS NULL")) == MIN_WATERMARK
    assert_rows(filter_after_watermark(df, day(1)), [[day(2)]])
    assert_rows(filter_after_watermark(df, None), [[day(1)], [day(2)]])


def test_upsert_preserves_batch_duplicates_and_null_keys(spark):
    target_df = create_local_dataframe(
        spark, [(1, "old"), (1, "older"), (2, "old"), (None, "old")], "k int, v string"
    )
    batch_df = create_local_dataframe(
        spark, [(1, "new"), (1, "new"), (None, "new")], "k int, v string"
    )
    assert_rows(
        upsert(target_df, batch_df, ["k"]),
        [(1, "new"), (1, "new"), (2, "old"), (None, "old"), (None, "new")],
    )


def test_greatest_per_key_returns_whole_row_and_ranks_nulls_lowest(spark):
    df = create_local_dataframe(
        spark,
        [(1, None, "z"), (1, 5, None), (1, 4, "y"), (2, None, None)],
        "k int, a int, b string",
    )
    assert_rows(
        greatest_per_key(df, ["k"], ["a", "b"]), [(1, 5, None), (2, None, None)]
    )


@pytest.mark.parametrize("repeat", [repeat_in_place, repeat_spread])
def test_repeat_produces_exact_copy_counts(spark, repeat):
    copy_counts = [
        0,
        1,
        COPIES_PER_CHUNK - 1,
        COPIES_PER_CHUNK,
        COPIES_PER_CHUNK + 1,
        255,
        256,
        257,
        1000,
        20_011,
    ]
    repeated_df = repeat(
        create_local_dataframe(
            spark, zip(copy_counts, copy_counts), "label int, times long"
        ),
        "times",
    )
    assert Counter(label for (label,) in repeated_df.collect()) == {
        count: count for count in copy_counts if count
    }


def test_diff_counts_duplicates_only_when_enabled(spark):
    old_df = create_local_dataframe(
        spark, [(1, None), (2, "a"), (3, "a"), (None, "a")], "k int, v string"
    )
    new_df = create_local_dataframe(
        spark, [(1, None), (2, "a"), (2, "a"), (4, "a")], "k int, v string"
    )
    assert_rows(diff_by_key(old_df, new_df, ["k"]), [(2, 1, 2), (3, 1, 0), (4, 0, 1)])
    assert_rows(
        diff_by_key(old_df, new_df, ["k"], count_repeats=False), [(3, 1, 0), (4, 0, 1)]
    )


def test_row_numbers_have_no_gaps_across_blocks(spark_at_scale):
    values = random.Random(0).sample(range(10_000), 500)
    numbered_df = with_row_number(
        create_local_dataframe(spark_at_scale, zip(values), "v int"), ["v"], "n"
    )
    assert_rows(numbered_df, enumerate(sorted(values), start=1))


def test_validity_periods_span_blocks(spark_at_scale):
    rng = random.Random(0)
    # Key 0 has the same value across several blocks before it changes.
    observations = [(0, time, None if time < 150 else "a") for time in range(200)]
    observations += [
        (key, time, rng.choice([None, "a", "b"]))
        for key in range(1, 6)
        for time in range(10)
    ]
    expected = []
    for key, history in groupby(observations, lambda row: row[0]):
        starts = [next(run) for _, run in groupby(history, lambda row: row[2])]
        ends = [*(time for _, time, _ in starts[1:]), None]
        expected += [
            (key, value, start, end, end is None)
            for (_, start, value), end in zip(starts, ends)
        ]
    df = create_local_dataframe(spark_at_scale, observations, "k int, t int, v string")
    assert_rows(build_validity_periods(df, "k", "t", ["v"]), expected)


def test_as_of_join_returns_effective_and_next_versions(spark_at_scale):
    rng = random.Random(0)
    rows = [
        (key, rng.choice([None, 20, 20, rng.randrange(50)]))
        for key in generate_skewed_keys(300)
    ]
    versions = [(0, 10), (0, 20), (0, 45), (3, 25), (None, 5)]
    expected = []
    for key, time in rows:
        starts = [
            start
            for version_key, start in versions
            if version_key == key and None not in (key, time)
        ]
        before = [start for start in starts if start <= time]
        after = [start for start in starts if start > time]
        expected.append(
            (key, time, max(before, default=None), min(after, default=None))
        )
    input_dfs = create_local_dataframe(
        spark_at_scale, rows, "k int, t int"
    ), create_local_dataframe(spark_at_scale, versions, "k int, since int")
    joined_df = as_of_join(*input_dfs, "k", "t", "since")
    assert_rows(
        joined_df.selectExpr("k", "t", "in_force.since", "upcoming.since"), expected
    )


def test_scd2_change_set_matches_pairwise_comparison(either_spark):
    rng = random.Random(0)
    previous_load_time = datetime(2024, 1, 1)
    load_time = datetime(2024, 2, 1)

    def generate_variants():
        values = [None, "missing", "any", ""]
        return {
            (str(key), rng.choice(values), rng.choice(values))
            for key in [*generate_skewed_keys(40), *range(40)]
        }

    current = {row for row in generate_variants() if row[0] not in ("1", "2")}
    source = {row for row in generate_variants() if row[0] != "3"}
    closed = [
        old
        for old in current
        for new in source
        if old[0] == new[0]
        and any(None not in pair and pair[0] != pair[1] for pair in zip(old, new))
    ]
    expected = [
        (*row, previous_load_time, load_time, False, "closed") for row in closed
    ]
    expected += [
        (*row, load_time, None, True, "reopened")
        for row in source
        if row[0] in {old[0] for old in closed}
    ]
    expected += [
        (*row, load_time, None, True, "new") for row in source if row[0] in ("1", "2")
    ]

    def make_open_versions(rows, valid_from):
        return scd2.open_versions(
            create_local_dataframe(either_spark, rows, "k string, a string, b string"),
            valid_from,
        )

    target_df = make_open_versions(current, previous_load_time).union(
        scd2.close_versions(
            make_open_versions([("1", "x", "y")], previous_load_time),
            previous_load_time,
        )
    )
    assert_rows(
        scd2.build_change_set(
            target_df,
            make_open_versions([*source, *source], load_time),
            "k",
            ["a", "b"],
            load_time,
        ).rows,
        expected,
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((90, spoke) for spoke in range(10, 60)),
        (1, 1),
        (2, None),
        (3, 4),
        (4, 3),
    ]
    expected = [
        *((node, 100) for node in range(101, 160)),
        *((node, 10) for node in [*range(11, 60), 90]),
        (4, 3),
    ]
    assert_rows(
        connected_components(create_local_dataframe(spark, edges, "a long, b long")),
        expected,
    )


def test_hitting_probabilities_ignore_closed_cycles_and_self_loops(spark):
    transitions = [
        ("a", "a", 10**9),
        ("a", "b", 1),
        ("a", "paid", 99),
        ("b", "a", 1),
        ("b", "lost", 49),
        ("b", "trap", 50),
        ("trap", "loop", 1),
        ("loop", "trap", 1),
        ("lost", "paid", 5),
    ]
    prob_from_b = 0.49 / (1 - 0.01 * 0.01)
    transitions_df = create_local_dataframe(
        spark, transitions, "origin string, destination string, weight long"
    )
    probabilities_df = markov.compute_hitting_probabilities(transitions_df, "lost")
    assert_rows(
        probabilities_df, [("a", 0.01 * prob_from_b), ("b", prob_from_b), ("lost", 1.0)]
    )


@pytest.mark.parametrize("ring", ["ab", "abc"])
def test_slowly_absorbing_chain_converges_in_few_iterations(spark, calls_of, ring):
    weight = 1_000_000
    iterations = calls_of(markov, "measured")
    transitions = [
        *((*pair, weight) for pair in pairwise(ring + "a")),
        ("a", "lost", 1),
        ("b", "paid", 1),
    ]
    transitions_df = create_local_dataframe(
        spark, transitions, "origin string, destination string, weight long"
    )
    continue_prob = Fraction(weight, weight + 1)
    prob_from_a = float((1 - continue_prob) / (1 - continue_prob**2))
    expected = {
        "a": prob_from_a,
        "b": prob_from_a * continue_prob,
        "c": prob_from_a,
        "lost": 1.0,
    }
    assert_rows(
        markov.compute_hitting_probabilities(transitions_df, "lost"),
        [(state, expected[state]) for state in [*ring, "lost"]],
    )
    assert 0 < len(iterations) <= 30
