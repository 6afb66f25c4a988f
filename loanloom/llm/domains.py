"""A softmax classifier that predicts domain probabilities for a text, with inference in pure Spark SQL.

Features are a text's tokens, their stems, and coarse buckets for length and lexical diversity. Spark selects the
most informative ones from a bounded sample of labeled documents. Weights are fitted jointly, so correlated
features, such as a word and its stem, don't cause overconfident predictions.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import exprs, text, string_literal_list
from loanloom.llm.documents import (
    stratified_sample,
    doubles,
    pack_documents,
    unpack_documents,
)
from loanloom.operators.joins import spread_join
from loanloom.scratch import cached, materialize

TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
# Stemming by truncation groups inflected forms in any language, including forms unseen in training.
STEM_LENGTH = 5
DOCS_PER_DOMAIN = 3_000
MAX_FEATURES = 128
# G-test threshold for a p-value of about 1e-5. Without it, weights of spurious features would accumulate in long texts.
MIN_G_STATISTIC = 20
FIT_ITERATIONS = 300
L2_PENALTY = 0.05

_RESULT_COLUMNS = ("n_tokens", "posteriors")
_TOKENS = (
    f"regexp_extract_all(lower(coalesce(text, '')), {text(TOKEN_PATTERN)}, 0) AS tokens"
)
# Buckets are cumulative, so rare extremes share examples. Their names contain spaces, so can't collide with tokens.
_FEATURES = f"""concat(
    array_union(kinds, transform(kinds, kind -> left(kind, {STEM_LENGTH}))),
    transform(sequence(0, int(log2(1 + n_tokens))), grade -> concat('length from ', grade)),
    transform(sequence(int(20 * ln(1 + size(kinds)) / ln(2 + n_tokens)), 20), grade -> concat('variety to ', grade)))"""


class DomainModel(NamedTuple):
    """Softmax regression parameters: a bias per domain and, for each feature, a weight per domain."""

    domains: tuple[str, ...]
    biases: list[float]
    weights: dict[str, list[float]]


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_domain: int = DOCS_PER_DOMAIN,
    max_features: int = MAX_FEATURES,
) -> DomainModel:
    """Fit the classifier on documents whose ``doc_id`` has a non-null ``domain`` in ``labels``.

    Duplicate labels and documents count once, and a document with two domains is an example of both. If there are
    no training examples, the model has no domains.

    Args:
        docs_per_domain: number of labels to sample per domain. Only the selected features of the sampled
            documents are collected to the driver. Domain priors are based on all labels.
        max_features: maximum number of features in the model.
    """
    sampled_labels, label_counts = stratified_sample(
        labels.select("doc_id", "domain"), "domain", docs_per_domain
    )
    labeled_df = spread_join(
        docs.select("doc_id", "text"),
        materialize(sampled_labels.distinct().repartition(1)),
        ["doc_id"],
    )
    features_df = _with_features(labeled_df.selectExpr("doc_id", "domain", _TOKENS))
    with cached(
        features_df.groupBy("doc_id", "domain").agg(*exprs("max(features) AS features"))
    ) as examples:
        domain_counts = dict(sorted(examples.groupBy("domain").count().collect()))
        if not domain_counts:
            return DomainModel((), [], {})
        features = _select_top_features(examples, domain_counts, max_features)
        selected_features_expr = (
            f"array_intersect(features, array({string_literal_list(features)}))"
        )
        rows = sorted(examples.selectExpr("domain", selected_features_expr).collect())
    design_matrix = np.array(
        [
            [True, *map(set(doc_features).__contains__, features)]
            for _, doc_features in rows
        ],
        float,
    )
    one_hot_labels = np.array(
        [[label == domain for domain in domain_counts] for label, _ in rows]
    )
    biases, *weights = _fit_softmax_regression(design_matrix, one_hot_labels)
    biases += np.log(
        [
            label_counts[domain] / min(label_counts[domain], docs_per_domain)
            for domain in domain_counts
        ]
    )
    return DomainModel(
        tuple(domain_counts),
        biases.tolist(),
        {name: coefs.tolist() for name, coefs in zip(features, weights)},
    )


def with_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``n_tokens`` (words, numbers and runs of punctuation) and ``posteriors``, a map from domain to probability.

    Null text is treated as empty, duplicate rows are preserved, and columns that share an output name are overwritten.
    """
    features_df = _with_features(pack_documents(docs, F.expr(_TOKENS)))
    if not model.domains:
        return unpack_documents(
            features_df.selectExpr(
                "*", "cast(map() AS map<string, double>) AS posteriors"
            ),
            *_RESULT_COLUMNS,
        )
    map_entries = ", ".join(
        f"{text(feature)}, {doubles(coefs)}" for feature, coefs in model.weights.items()
    )
    weights = f"cast(map({map_entries}) AS map<string, array<double>>)"
    odds = f"""aggregate(
        array_intersect(features, array({string_literal_list(model.weights)})), {doubles(model.biases)},
        (sums, feature) -> zip_with(sums, {weights}[feature], (sum, weight) -> sum + weight),
        sums -> transform(sums, sum -> exp(sum - array_max(sums))))"""
    probabilities = "transform(odds, own -> own / aggregate(odds, 0D, (total, other) -> total + other))"
    scored_df = features_df.selectExpr("doc", "n_tokens", f"{odds} AS odds").selectExpr(
        "*",
        f"map_from_arrays(array({string_literal_list(model.domains)}), {probabilities}) AS posteriors",
    )
    return unpack_documents(scored_df, *_RESULT_COLUMNS)


def _with_features(df: DataFrame) -> DataFrame:
    token_stats_df = df.selectExpr(
        "*", "bigint(size(tokens)) AS n_tokens", "array_distinct(tokens) AS kinds"
    )
    return token_stats_df.selectExpr(
        "* EXCEPT (tokens, kinds)", f"{_FEATURES} AS features"
    )


def _select_top_features(
    examples: DataFrame, domain_counts: Mapping[str, int], max_features: int
) -> list[str]:
    """Return the top features by gain ratio among those that pass the G-test.

    Gain ratio favors a rare word exclusive to one domain over a common word that is only weakly associated with one.
    """
    num_examples = sum(domain_counts.values())
    doc_frequency, contingency_cells = f"count(*) / {num_examples}", []
    for domain, total in domain_counts.items():
        present_count = f"count_if(domain = {text(domain)})"
        contingency_cells += [
            (present_count, f"{total} * {doc_frequency}"),
            (f"({total} - {present_count})", f"{total} * (1 - {doc_frequency})"),
        ]
    entropy_cells = [
        ("count(*)", num_examples),
        (f"({num_examples} - count(*))", num_examples),
    ]
    g_statistic, negated_entropy = (
        " + ".join(
            f"if({observed} = 0, 0, 2 * {observed} * ln({observed} / ({expected})))"
            for observed, expected in cells
        )
        for cells in (contingency_cells, entropy_cells)
    )
    by_feature = examples.selectExpr("domain", "explode(features) AS feature").groupBy(
        "feature"
    )
    ranked_df = (
        by_feature.agg(
            *exprs(f"{g_statistic} AS g", f"-({negated_entropy}) AS entropy")
        )
        .filter(f"g >= {MIN_G_STATISTIC}")
        .orderBy(F.expr(f"g / (entropy + {MIN_G_STATISTIC})").desc(), "feature")
    )
    return [row.feature for row in ranked_df.take(max_features)]


def _fit_softmax_regression(
    inputs: np.ndarray, one_hot_labels: np.ndarray
) -> np.ndarray:
    """Fit one row of weights per input column, using Nesterov acceleration with Böhning's fixed Hessian bound."""
    inverse_hessian_bound = np.linalg.inv(
        inputs.T @ inputs / 2 + L2_PENALTY * np.eye(inputs.shape[1])
    )
    weights = lookahead = np.zeros((inputs.shape[1], one_hot_labels.shape[1]))
    for step in range(FIT_ITERATIONS):
        logits = inputs @ lookahead
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            inputs.T @ (odds / odds.sum(axis=1, keepdims=True) - one_hot_labels)
            + L2_PENALTY * lookahead
        )
        prev_weights = weights
        weights = lookahead - inverse_hessian_bound @ gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights
