"""Connected components by alternating star steps (Kiveris et al., "Connected Components in MapReduce and Beyond").

A step never increases the edge count or collects a node's neighbours in a single task, and a long chain converges in
a number of steps that is logarithmic in its length.
"""

from itertools import cycle

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs
from loanloom.operators.joins import spread_join
from loanloom.operators.sizing import estimate_size_bytes, compact_small_output
from loanloom.scratch import materialize, measured


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row of their own.

    ``input_edges`` has two columns of the same orderable type. Self-loops and edges with a null endpoint are ignored.
    """
    valid_edges = input_edges.toDF("one", "other").filter("one <> other")
    distinct_edges = valid_edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    ).distinct()
    edges = materialize(
        compact_small_output(distinct_edges, estimate_size_bytes(distinct_edges))
    )
    steps = cycle((_small_star, _large_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_edges = (
            next(steps)(edges.select("high", "low"))
            .groupBy("high", "low")
            .agg(*exprs("any(moved) AS moved"))
        )
        edges, has_changed = measured(
            compact_small_output(updated_edges, estimate_size_bytes(edges)),
            "any(moved)",
        )
        unchanged_steps = 0 if has_changed else unchanged_steps + 1
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(*exprs("min(low)")).toDF(node_column, "lowest")


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its other smaller neighbours to its minimum neighbour."""
    return spread_join(edges, _min_neighbours(edges, "high"), ["high"]).selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: connect each node's larger neighbours to the minimum of itself and its neighbours."""
    return spread_join(
        edges, _min_neighbours(edges, "low"), ["low"], "left"
    ).selectExpr("high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved")
