"""Build the star schema from a single extract, for checks and previews that shouldn't access a warehouse."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from loanloom.models.dimensions import DIMENSIONS, Dimension
from loanloom.models.facts import FACT_LOAN, Dimensions, base_facts, loan_facts
from loanloom.scratch import materialize
from loanloom.session import in_parallel


def build_dimensions(staged: DataFrame, load_time: datetime) -> Dimensions:
    """Build the dimensions for a full load, materialized as scratch tables so that join planning uses actual sizes."""

    def build_dimension(dimension: Dimension) -> tuple[str, DataFrame]:
        return dimension.table, materialize(dimension.rows(staged, load_time))

    return dict(
        in_parallel(
            staged.sparkSession,
            (partial(build_dimension, dimension) for dimension in DIMENSIONS),
        )
    )


def build_star(staged: DataFrame, load_time: datetime) -> Mapping[str, DataFrame]:
    """Build the dimensions and loan facts for a full load, keyed by table name."""
    dimensions = build_dimensions(staged, load_time)
    return {**dimensions, FACT_LOAN: loan_facts(base_facts(staged), dimensions)}
