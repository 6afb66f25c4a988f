"""Identity resolution: link member ids that share a loan and may belong to the same borrower."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs
from loanloom.operators.components import connected_components
from loanloom.operators.joins import spread_join
from loanloom.operators.rows import union_all
from loanloom.scratch import materialize


def find_linked_members(raw_tables: Iterable[DataFrame]) -> DataFrame:
    """Return each member with the minimum id and size of its connected component, using shared loans as edges.

    Members are linked only to the loan's minimum member id, avoiding a pairwise explosion on loans with many members.
    """
    combined = union_all(raw.selectExpr("id", "member_id") for raw in raw_tables)
    pairs = materialize(combined.filter("member_id IS NOT NULL").distinct())
    loans = pairs.groupBy("id").agg(
        *exprs("min(member_id) AS smallest", "count(*) AS members")
    )
    roots = connected_components(
        spread_join(pairs, loans.filter("members > 1"), ["id"]).select(
            "member_id", "smallest"
        )
    )

    sizes = roots.groupBy("root").agg(*exprs("count(*) + 1 AS size"))
    components = spread_join(roots, sizes, ["root"]).unionByName(
        sizes.selectExpr("*", "root AS node")
    )
    return (
        pairs.select("member_id")
        .unionByName(
            components.withColumnRenamed("node", "member_id"), allowMissingColumns=True
        )
        .groupBy("member_id")
        .agg(
            *exprs(
                "coalesce(max(root), member_id) AS group_id",
                "coalesce(max(size), 1) AS group_size",
            )
        )
    )
