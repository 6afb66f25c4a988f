from collections import Counter

import numpy as np
import pytest

from loanloom.llm.domains import fit_domain_model, with_posteriors
from loanloom.llm.jobs import MIX_WEIGHTS, mixing_rates
from loanloom.llm.mixing import MAX_RATE, fit_rates, mix_documents, plan_mix
from loanloom.session import create_local_dataframe
from tests.llm.corpora import (
    row_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

LANGUAGES = ["en"] * 7 + ["de", "de", "fr"]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        [
            (i, generate_text(i, 60, lang), lang)
            for i, lang in enumerate(LANGUAGES * 60)
        ],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_domain_model(
        corpus, corpus.filter("doc_id < 300").selectExpr("doc_id", "lang AS domain"), 50
    )


@pytest.fixture(scope="module")
def soft_members(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(1, 500, 400)
    posteriors = rng.dirichlet([0.9, 0.5, 0.3], 400)
    rows = [
        (count, dict(zip("abc", probs)), probs)
        for count, probs in zip(token_counts.tolist(), posteriors.tolist())
    ]
    schema = "n_tokens long, posteriors map<string, double>, shares array<double>"
    return (
        create_local_dataframe(spark, rows, schema).coalesce(2),
        token_counts[:, None] * posteriors,
    )


def test_classifier_is_accurate_on_held_out_documents(corpus, model):
    scored_rows = with_posteriors(corpus.filter("doc_id >= 300"), model).collect()
    assert (
        np.mean(
            [
                max(row.posteriors, key=row.posteriors.get) == row.lang
                for row in scored_rows
            ]
        )
        > 0.99
    )
    assert [sum(row.posteriors.values()) for row in scored_rows] == pytest.approx(
        [1] * 300
    )


def test_classifier_generalizes_to_unseen_word_forms(spark):
    # The insults are synthetic test data. Each word form appears in only one document.
    rows = [
        (i, generate_text(i, 60, "de") + f" dussel{i}" * (i % 5 == 0))
        for i in range(400)
    ]
    docs = documents(spark, rows).selectExpr(
        "*", "if(doc_id % 5 = 0, 'rude', 'polite') AS domain"
    )
    scored_df = with_posteriors(
        docs.filter("doc_id >= 200"),
        fit_domain_model(docs, docs.filter("doc_id < 200")),
    )
    assert row_multiset(scored_df, "posteriors[domain] > 0.9") == {(True,): 200}


@pytest.mark.parametrize(
    ("may_fall_short", "expected"), [((), [80, 10, 10]), (("b", "c"), [800, 10, 100])]
)
def test_scarce_domain_limits_mix_size_unless_shortfall_is_allowed(
    spark, may_fall_short, expected
):
    rows = [(800, {"a": 1.0}), (10, {"b": 1.0}), (500, {"c": 1.0})]
    scored_df = create_local_dataframe(
        spark, rows, "n_tokens long, posteriors map<string, double>"
    )
    fit = fit_rates(
        scored_df, {"a": 8, "b": 1, "c": 1}, max_rate=1.0, may_fall_short=may_fall_short
    )
    assert fit.expected == pytest.approx(expected)


def test_sampling_rates_meet_targets_with_soft_memberships(soft_members):
    scored_df, domain_tokens = soft_members
    fit = fit_rates(
        scored_df, {"a": 2, "b": 3, "c": 5, "absent": 5}, total_tokens=50_000
    )
    rates = np.array(
        [rate for (rate,) in scored_df.selectExpr(fit.expression).collect()]
    )
    assert rates @ domain_tokens == pytest.approx([10_000, 15_000, 25_000], rel=1e-3)
    assert 0 <= rates.min() < 1e-4 and rates.max() <= MAX_RATE


def test_infeasible_targets_yield_least_squares_optimum(soft_members):
    scored_df, domain_tokens = soft_members
    targets = np.array([0, 0, 60_000])
    available = domain_tokens.sum(axis=0)
    rates = np.zeros(len(domain_tokens))
    for _ in range(5000):
        rates = np.clip(
            rates
            - domain_tokens
            @ ((rates @ domain_tokens - targets) / available)
            / domain_tokens.sum(axis=1),
            0,
            2,
        )
    fit = fit_rates(
        scored_df, {"a": 0, "b": 0, "c": 1}, total_tokens=60_000, max_rate=2.0
    )
    assert fit.expected == pytest.approx(rates @ domain_tokens, rel=0.02)


def test_mix_replicates_rows_as_planned_and_preserves_columns(corpus, model):
    docs = with_conflicting_columns(corpus)
    weights = {"en": 1, "de": 1, "fr": 1}
    mixed_df = mix_documents(docs, model, weights)
    assert mixed_df.columns == docs.columns
    planned_copies = (
        plan_mix(docs.repartition(4), model, weights)
        .filter("copies > 0")
        .select("doc_id", "copies")
        .collect()
    )
    assert row_multiset(mixed_df, "doc_id", "copies") == {
        (doc_id, "copies"): copies for doc_id, copies in planned_copies
    }
    assert list(row_multiset(mixed_df, "lang").values()) == pytest.approx(
        [200] * 3, rel=0.15
    )


def test_job_assigns_valid_rates_and_zero_for_blank_texts(any_corpus):
    spark, folder, rows = any_corpus
    is_valid_expr = f"rate BETWEEN 0 AND {MAX_RATE} AND abs(copies - rate) < 1 AND (n_tokens > 0 OR rate = 0)"
    expected = Counter(
        (doc_id, bool((text or "").strip()), True) for doc_id, text in rows
    )
    assert (
        row_multiset(
            mixing_rates(spark, folder), "doc_id", "n_tokens > 0", is_valid_expr
        )
        == expected
    )


def test_job_token_shares_match_mix_weights(spark, sample_corpus):
    share_exprs = (
        f"sum(rate * n_tokens * p_{domain}) / sum(n_tokens)" for domain in MIX_WEIGHTS
    )
    actual = mixing_rates(spark, str(sample_corpus)).selectExpr(*share_exprs).first()
    assert list(actual) == pytest.approx(list(MIX_WEIGHTS.values()), abs=1e-3)


def test_rejects_negative_weights(soft_members):
    with pytest.raises(ValueError, match="not negative"):
        fit_rates(soft_members[0], {"a": -1})
