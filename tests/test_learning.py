"""Tests that the models beat simple baselines on held-out loans, avoid data leakage and handle edge cases."""

from itertools import product

import numpy as np
import pandas as pd
import pytest

from loanloom.jobs import learning as jobs
from loanloom.jobs.inputs import read_current_loans
from loanloom.learning import anomalies, chargeoff, pricing, segments
from loanloom.scratch import materialize
from tests.support.compare import assert_rows, query_records
from tests.support.loans import database_loan, make_staged_loans


def load_scored_loans(scores_df, exports_dir):
    loans_pdf = pd.DataFrame(
        query_records(
            exports_dir,
            "SELECT loan_id, int_rate AS rate, sub_grade, is_bad, is_open FROM book_3",
        )
    )
    scored_pdf = scores_df.toPandas().merge(
        loans_pdf, on="loan_id", how="outer", validate="one_to_one"
    )
    assert len(scored_pdf) == len(loans_pdf) and scored_pdf.split.notna().all()
    return scored_pdf.assign(held_out=scored_pdf.loan_id.astype("int64") % 5 == 0)


def auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def log_loss(labels, probabilities):
    return -np.mean(
        labels * np.log(probabilities) + (1 - labels) * np.log(1 - probabilities)
    )


@pytest.fixture(scope="module")
def planted_book(spark):
    """Return synthetic loans with known patterns, plus a few edge-case rows.

    All 60-month loans are charged off, and the interest rate depends on sub-grade and issue year.
    """
    loans = [
        database_loan(
            loan_id,
            term=f"{term} months",
            loan_status="Charged Off" if term == 60 else "Fully Paid",
            sub_grade=f"B{grade_level}",
            issue_date=f"{year}-15-01",
            int_rate=str(0.05 * grade_level + 0.02 * (year - 2020)),
        )
        for loan_id, (_, term, grade_level, year) in enumerate(
            product(range(100), (36, 60), (1, 2, 3), (2020, 2021))
        )
    ]
    edge_cases = [
        {"id": -1},
        database_loan(
            -2,
            int_rate="12",
            sub_grade="Z9",
            purpose="?",
            annual_income="1e300",
            dti="-5",
        ),
    ]
    return materialize(make_staged_loans(spark, loans + edge_cases))


@pytest.mark.parametrize(
    ("model", "metric", "limit"),
    [(chargeoff, "log_loss", 0.2), (pricing, "mean_absolute_error", 0.002)],
)
def test_models_learn_synthetic_patterns(planted_book, tmp_path, model, metric, limit):
    examples_df = model.examples(planted_book)
    model.train(examples_df, str(tmp_path / "model"))
    scores_df = model.score(examples_df, str(tmp_path / "model"))
    assert model.evaluate(scores_df)[metric] < limit
    assert [0 < row[-1] < 1 for row in scores_df.collect()] == [
        True
    ] * planted_book.count()


@pytest.mark.parametrize(
    ("model", "column", "altered"),
    [(chargeoff, "loan_status", "'Charged Off'"), (pricing, "int_rate", "0.9D")],
)
def test_held_out_targets_do_not_affect_predictions(
    spark, odd_exports, tmp_path, model, column, altered
):
    original_df = materialize(read_current_loans(spark, odd_exports))
    altered_df = original_df.selectExpr(
        f"* EXCEPT ({column})",
        f"if(bigint(loan_id) % 5 = 0, {altered}, {column}) AS {column}",
    )
    predictions = []
    for name, loans_df in (("one", original_df), ("other", altered_df)):
        examples_df = model.examples(loans_df)
        model.train(examples_df, str(tmp_path / name))
        predictions.append(
            [
                (row[0], row[-1])
                for row in model.score(examples_df, str(tmp_path / name)).collect()
            ]
        )
    assert_rows(*predictions)
    assert all(0 < prediction < 1 for _, prediction in predictions[0])


@pytest.mark.parametrize("model", [chargeoff, pricing])
@pytest.mark.parametrize(
    "training",
    [[], [database_loan(1, loan_status="Fully Paid")]],
    ids=["no loan", "one loan"],
)
def test_models_predict_with_empty_or_single_row_training_set(
    spark, tmp_path, model, training
):
    examples_df = model.examples(
        make_staged_loans(
            spark, [*training, database_loan(5, loan_status="Charged Off"), {"id": 6}]
        )
    )
    model.train(examples_df, str(tmp_path / "model"))
    scores_df = model.score(examples_df, str(tmp_path / "model"))
    assert [0 <= row[-1] <= 1 for row in scores_df.collect()] == [True] * (
        len(training) + 2
    )
    assert model.evaluate(scores_df)["test_loans"] == 1


@pytest.mark.parametrize("distinct_points", [0, 1, 5])
def test_small_inputs_get_one_segment_per_distinct_point(
    spark, tmp_path, distinct_points
):
    incomes = ["50000", "50001", "50002", "60000", "9000000"][:distinct_points]
    incomes += incomes[:1] * 200
    loans = [
        database_loan(i, member_id=i, annual_income=income)
        for i, income in enumerate(incomes)
    ]
    segments_df = segments.segment_borrowers(
        make_staged_loans(spark, loans), str(tmp_path / "model")
    )
    assert {row.segment for row in segments_df.collect()} == set(
        range(1, distinct_points + 1)
    )


def test_segmentation_recovers_synthetic_clusters_and_excludes_implausible_loans(
    spark, tmp_path
):
    loans = [
        database_loan(
            member_id,
            member_id=member_id,
            annual_income=str(10 ** (3 + member_id % 5) + member_id),
        )
        for member_id in range(50)
    ]
    loans += [
        database_loan(90, member_id=None),
        database_loan(91, member_id=91, dti="1.5"),
        {"member_id": 0},
    ]
    rows = segments.segment_borrowers(
        make_staged_loans(spark, loans), str(tmp_path / "model")
    ).collect()
    assert [row.loan_count for row in rows] == [1] * 50
    assert (
        len({(int(row.member_id) % 5, row.segment) for row in rows})
        == len({row.segment for row in rows})
        == 5
    )


def test_two_borrowers_differing_in_every_feature_get_separate_segments(
    spark, tmp_path
):
    overrides = {
        "annual_income": "90000",
        "dti": "0.3",
        "loan_amount": "500",
        "int_rate": "0.2",
    }
    loans_df = make_staged_loans(
        spark, [database_loan(1), database_loan(2, member_id=2, **overrides)]
    )
    assert_rows(
        segments.segment_borrowers(loans_df, str(tmp_path / "model")).select("segment"),
        [[1], [2]],
    )


def test_only_injected_anomalies_are_flagged(spark, sample_exports):
    # Deliberately corrupted fields, each paired with the anomaly signal it should trigger.
    cases = [
        ({"int_rate": "12"}, "int_rate"),
        ({"annual_income": "-1"}, "annual_income"),
        ({"installment": "3321.40"}, "installment_for_terms"),
        ({"total_payment": "100,000"}, "overpayment"),
        ({"last_payment_date": "1/15/2021"}, "paid_before_issue"),
    ]
    loans = [
        database_loan(loan_id, **fields) for loan_id, (fields, _) in enumerate(cases)
    ]
    profile = anomalies.fit_baseline_profile(read_current_loans(spark, sample_exports))
    scores_df = anomalies.score(
        make_staged_loans(spark, [*loans, database_loan(98), {"id": 99}]), profile
    )
    flagged_df = scores_df.where("is_anomaly").select("loan_id", "oddest_signal")
    assert_rows(
        flagged_df,
        [(str(loan_id), signal) for loan_id, (_, signal) in enumerate(cases)],
    )


def test_anomaly_rate_is_low_on_sample_data(spark, sample_exports):
    assert (
        0
        < jobs.loan_anomaly_scores(spark, sample_exports)
        .selectExpr("avg(int(is_anomaly))")
        .first()[0]
        < 0.05
    )
