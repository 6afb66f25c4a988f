"""Markov chain hitting probabilities, computed by repeatedly squaring the transition matrix.

Each iteration self-joins the matrix, so one transition covers two from the previous iteration. The number of
iterations is logarithmic in the number of steps the chain takes to converge.
"""

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs, text
from loanloom.operators.joins import spread_join
from loanloom.scratch import materialize, measured
from loanloom.session import create_local_dataframe

# Once no probability grows by more than this fraction in an iteration, all later ones combined add at most as much.
TOLERANCE = 1e-12


def compute_hitting_probabilities(transitions: DataFrame, target: str) -> DataFrame:
    """Return each ``state`` that can reach the target, including the target, with its hitting probability (``chance``).

    ``transitions`` has one row per ``origin`` and ``destination``, with a positive ``weight``. The target and any
    state without outgoing transitions are absorbing.
    """
    matrix = materialize(
        _with_transition_probabilities(transitions.filter(f"origin <> {text(target)}"))
    )
    is_growing = True
    while is_growing:
        matrix, is_growing = measured(
            _with_transition_probabilities(_square_transition_matrix(matrix, target)),
            f"any(gain > weight * {TOLERANCE})",
        )
    probabilities = matrix.filter(f"destination = {text(target)}").select(
        "origin", "share"
    )
    return create_local_dataframe(
        transitions.sparkSession, [(target, 1.0)], "state string, chance double"
    ).union(probabilities)


def _with_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Drop self-loops, which only delay the outcome, and normalize the remaining weights without subtraction."""
    outgoing = transitions.filter("origin IS DISTINCT FROM destination AND weight > 0")
    return outgoing.selectExpr(
        "*", "weight / sum(weight) OVER (PARTITION BY origin) AS share"
    )


def _square_transition_matrix(matrix: DataFrame, target: str) -> DataFrame:
    """Compute two-step transitions, where ``gain`` is the probability of reaching the target on the second step.

    All other absorbing states collapse into a null destination.
    """
    first_step = matrix.selectExpr("origin", "destination AS via", "share")
    second_step = matrix.selectExpr("origin AS via", "destination", "share AS onward")
    return (
        spread_join(first_step, second_step, ["via"], "left")
        .groupBy(
            "origin", *exprs(f"if(via = {text(target)}, via, destination) AS reached")
        )
        .agg(
            *exprs(
                "sum(share * coalesce(onward, 1)) AS weight",
                f"sum(share * onward) FILTER (WHERE destination = {text(target)}) AS gain",
            )
        )
        .withColumnRenamed("reached", "destination")
    )
