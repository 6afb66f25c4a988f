"""Aggregation into sketches and other mergeable summaries of bounded size."""

from collections.abc import Mapping, Sequence
from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs
from loanloom.operators.sizing import get_shuffle_partitions


class MergeableAggregate(NamedTuple):
    """A pair of SQL aggregates: ``builds`` computes a partial summary, and ``merges`` combines those in column ``{}``."""

    builds: str
    merges: str


def row_count() -> MergeableAggregate:
    """Define an exact row count."""
    return MergeableAggregate("count(*)", "sum({})")


def distinct_sketch(value_expr: str) -> MergeableAggregate:
    """Define a HyperLogLog sketch (at most 32 KB, 0.6% standard error). Read it with ``hll_sketch_estimate``."""
    return MergeableAggregate(f"hll_sketch_agg({value_expr}, 15)", "hll_union_agg({})")


def set_sketch(value_expr: str) -> MergeableAggregate:
    """Define a theta sketch (at most 512 KB, 0.4% standard error). Unlike HyperLogLog, it supports intersection."""
    return MergeableAggregate(
        f"theta_sketch_agg({value_expr}, 16)", "theta_union_agg({}, 16)"
    )


def quantile_sketch(value_expr: str) -> MergeableAggregate:
    """Define a KLL sketch (about 50 KB, rank error up to about 0.15%). Its quantiles are actual input values."""
    return MergeableAggregate(
        f"kll_sketch_agg_double({value_expr}, 2048)", "kll_merge_agg_double({}, 2048)"
    )


def frequency_sketch(value_expr: str) -> MergeableAggregate:
    """Define a top-k sketch of the most frequent values, with a count error below 0.05% of the row count."""
    return MergeableAggregate(
        f"approx_top_k_accumulate({value_expr}, 6000)", "approx_top_k_combine({}, 6000)"
    )


def aggregate_summaries(
    df: DataFrame, key: Sequence[str], aggregates: Mapping[str, MergeableAggregate]
) -> DataFrame:
    """Return one row per key, with a column per aggregate.

    Every input partition produces a partial summary per key. A two-level tree aggregation merges them, so that no
    single task receives all of a key's summaries when there are hundreds of thousands of partitions.
    """
    branch_expr = f"pmod(spark_partition_id(), {isqrt(get_shuffle_partitions(df.sparkSession))}) AS _branch"
    partial_aggs = exprs(
        *(f"{aggregate.builds} AS {name}" for name, aggregate in aggregates.items())
    )
    final_aggs = exprs(
        *(
            f"{aggregate.merges.format(name)} AS {name}"
            for name, aggregate in aggregates.items()
        )
    )
    return (
        df.selectExpr("*", branch_expr)
        .groupBy(*key, "_branch")
        .agg(*partial_aggs)
        .groupBy(*key)
        .agg(*final_aggs)
    )
