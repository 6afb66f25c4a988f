"""Sample documents to match target token shares per domain, using only Spark SQL.

Domain membership is soft, so one domain's sampling rate cannot be set without affecting the others. Instead each
document gets its own rate, from the least-squares problem

    minimise    sum over domains of (sum of rate * n_tokens * posterior - target)^2 / available tokens
    subject to  0 <= rate <= max_rate.

It is solved by projected gradient descent, with one aggregation over the documents per step. A document's gradient is
its posteriors times the domains' relative residuals, so those few values per step determine all rates. Each task
replays them on its own rows, and no per-document state is shuffled, persisted between steps or lost with an executor.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import product
from math import inf
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import exprs, text
from loanloom.llm.documents import (
    doubles,
    pack_documents,
    uniform_hash,
    unpack_documents,
)
from loanloom.llm.domains import DomainModel, with_posteriors
from loanloom.operators.rows import repeat_in_place
from loanloom.scratch import materialize

# Up to four epochs on the same text are nearly as good as new text (Muennighoff et al., 2023).
MAX_RATE = 4.0
MAX_ITERATIONS = 50
# Stop once the error, relative to the mix size, is within TOLERANCE or falls by less than LEAST_GAIN in PATIENCE steps.
TOLERANCE = 1e-5
LEAST_GAIN, PATIENCE = 5e-4, 10
# (step size, momentum) pairs tried in each iteration; momentum multiplies the previous update. The first is a plain
# gradient step, which never overshoots because documents are weighted by token count.
TRIAL_STEPS = ((1.0, 0.0), *product((1.0, 3.0), (0.5, 1.0, 1.5, 2.5)))


class SamplingRates(NamedTuple):
    """Fitted rates, stored as gradient descent updates, with ``expected`` and target (``wanted``) tokens per domain."""

    domains: tuple[str, ...]
    max_rate: float
    start: float
    moves: tuple[Sequence[float], ...]
    expected: Sequence[float]
    wanted: Sequence[float]

    @property
    def expression(self) -> str:
        """SQL expression for a document's rate, computed from ``shares`` (its posteriors in domain order)."""
        updates_expr = f"cast(array({', '.join(map(doubles, self.moves))}) AS array<array<double>>)"
        return f"aggregate({updates_expr}, {self.start!r}D, (rate, move) -> {self.moved('rate', 'move')})"

    def moved(self, rate: str, update: str) -> str:
        """Return the SQL expression for the rate after one gradient step, clipped to [0, ``max_rate``]."""
        delta_expr = "".join(
            f" - shares[{i}] * {update}[{i}]" for i in range(len(self.domains))
        )
        return f"least(greatest({rate}{delta_expr}, 0D), {self.max_rate!r}D)"


def plan_mix(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    seed: int = 0,
    may_fall_short: Collection[str] = (),
) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``posteriors``, the fitted ``rate`` and the number of ``copies``.

    ``copies`` is the rate, stochastically rounded using a hash of the seed, id and text, so reruns and duplicate rows
    get the same result. Null and empty texts have no tokens and get rate 0. Input columns with the same name as an
    output column are overwritten. See ``fit_rates`` for the other arguments.
    """
    scored = _score_documents(
        _with_random_draws(docs, seed).withColumn(
            "doc", F.col("doc").dropFields("text")
        ),
        model,
    )
    mix_plan = _with_copies(
        scored, fit_rates(scored, weights, total_tokens, max_rate, may_fall_short)
    )
    return unpack_documents(mix_plan, "n_tokens", "posteriors", "rate", "copies")


def mix_documents(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    seed: int = 0,
    may_fall_short: Collection[str] = (),
) -> DataFrame:
    """Return each row unchanged, repeated according to the ``copies`` that ``plan_mix`` assigns to it."""
    scored = _score_documents(_with_random_draws(docs, seed), model)
    mix_plan = _with_copies(
        scored, fit_rates(scored, weights, total_tokens, max_rate, may_fall_short)
    )
    return unpack_documents(repeat_in_place(mix_plan.select("doc", "copies"), "copies"))


def fit_rates(
    scored: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    may_fall_short: Collection[str] = (),
) -> SamplingRates:
    """Fit rates to rows with ``n_tokens`` and ``posteriors``. Infeasible targets are matched as closely as possible.

    Args:
        weights: the domains' relative shares of the mix. Domains without a weight are unconstrained. Domains with no
            tokens are ignored, and if no weight remains, all documents get the same rate.
        total_tokens: the size of the mix. Defaults to the corpus size, or less if a domain runs out at ``max_rate``.
        may_fall_short: best-effort domains. If one has too few tokens, it misses its target without shrinking the mix.
    """
    if (
        not all(
            0 <= value < inf
            for value in (*weights.values(), total_tokens or 0, max_rate)
        )
        or not max_rate
    ):
        raise ValueError(
            "weights and the total must be finite and not negative, and the highest rate positive"
        )
    sum_exprs = (
        f"nvl(sum(n_tokens * posteriors[{text(domain)}]), 0D)" for domain in weights
    )
    corpus_tokens, *domain_tokens = scored.selectExpr(
        "greatest(sum(n_tokens), 1)", *sum_exprs
    ).first()
    available = {
        domain: tokens for domain, tokens in zip(weights, domain_tokens) if tokens > 0
    }
    total_weight = sum(weights[domain] for domain in available)
    if not total_weight:
        return SamplingRates(
            (),
            max_rate,
            min(
                max_rate, 1.0 if total_tokens is None else total_tokens / corpus_tokens
            ),
            (),
            (),
            (),
        )
    if total_tokens is None:
        required_domains = (
            domain
            for domain in available
            if weights[domain] and domain not in may_fall_short
        )
        limits = (
            max_rate * available[domain] * total_weight / weights[domain]
            for domain in required_domains
        )
        total_tokens = min([sum(available.values()), *limits])
    initial_rate = min(max_rate, total_tokens / sum(available.values()))
    targets = [total_tokens * weights[domain] / total_weight for domain in available]
    uniform_rates = SamplingRates(
        tuple(available),
        max_rate,
        initial_rate,
        (),
        [initial_rate * tokens for tokens in available.values()],
        targets,
    )
    return _run_descent(
        _with_shares(scored, uniform_rates.domains),
        uniform_rates,
        list(available.values()),
    )


def _with_random_draws(docs: DataFrame, seed: int) -> DataFrame:
    return pack_documents(
        docs, *exprs("text", f"{uniform_hash(f'{seed}, doc_id, text')} AS lot")
    )


def _score_documents(df: DataFrame, model: DomainModel) -> DataFrame:
    return materialize(with_posteriors(df, model).drop("text"))


def _with_copies(scored: DataFrame, rates: SamplingRates) -> DataFrame:
    with_rates = _with_shares(scored, rates.domains).selectExpr(
        "*", f"if(n_tokens = 0, 0D, {rates.expression}) AS rate"
    )
    return with_rates.selectExpr("*", "int(ceil(rate - lot)) AS copies")


def _with_shares(scored: DataFrame, domains: Sequence[str]) -> DataFrame:
    shares = ", ".join(f"nvl(posteriors[{text(domain)}], 0D)" for domain in domains)
    return scored.withColumn("shares", F.expr(f"array({shares})"))


def _run_descent(
    df: DataFrame, rates: SamplingRates, available: Sequence[float]
) -> SamplingRates:
    """Run projected gradient descent, taking the best of the ``TRIAL_STEPS`` in each iteration."""

    def compute_error(candidate: SamplingRates) -> float:
        return (
            sum(
                (expected - target) ** 2 / tokens
                for expected, target, tokens in zip(
                    candidate.expected, candidate.wanted, available
                )
            )
            ** 0.5
        )

    error_scale = sum(rates.wanted) / sum(available) ** 0.5
    errors = [*[inf] * PATIENCE, compute_error(rates)]
    for _ in range(MAX_ITERATIONS):
        if (
            errors[-1] <= TOLERANCE * error_scale
            or errors[-1 - PATIENCE] - errors[-1] < LEAST_GAIN * error_scale
        ):
            break
        residuals = [
            (expected - target) / tokens
            for expected, target, tokens in zip(rates.expected, rates.wanted, available)
        ]
        rates = min(_evaluate_trial_steps(df, rates, residuals), key=compute_error)
        errors.append(compute_error(rates))
    return rates


def _evaluate_trial_steps(
    df: DataFrame, rates: SamplingRates, residuals: Sequence[float]
) -> list[SamplingRates]:
    """Return the candidate rates for each trial step, computing their token totals in a single pass over ``df``."""
    directions = list(zip(residuals, rates.moves[-1] if rates.moves else residuals))
    updates = [
        [
            step_size * residual + momentum * previous
            for residual, previous in directions
        ]
        for step_size, momentum in TRIAL_STEPS
    ]
    trials = df.selectExpr(
        "n_tokens", "shares", f"{rates.expression} AS rate"
    ).selectExpr(
        "*", f"posexplode(array({', '.join(map(doubles, updates))})) AS (trial, move)"
    )
    sum_exprs = (
        f"sum({rates.moved('rate', 'move')} * n_tokens * shares[{i}])"
        for i in range(len(residuals))
    )
    return [
        rates._replace(moves=(*rates.moves, updates[trial]), expected=expected)
        for trial, *expected in sorted(
            trials.groupBy("trial").agg(*exprs(*sum_exprs)).collect()
        )
    ]
