"""Dashboard-style queries over the star schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs, column_list, stack, text
from loanloom.models.dimensions import LABEL_DIMENSIONS
from loanloom.models.facts import FACT_LOAN
from loanloom.operators.rows import union_all


def totals_by_label(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return fact row counts and amounts per label of each non-customer dimension. Null keys get a null label.

    Totals are over fact rows, not loans. A loan whose borrower has several current rows is counted once for each,
    so amounts are overstated exactly as they would be in a dashboard on this schema.

    The fact table is scanned once and pre-aggregated by key, so only the totals are joined to the dimensions.
    """
    unpivot_keys = stack(
        ((text(dim.table), dim.key) for dim in LABEL_DIMENSIONS), "dimension", "key"
    )
    totals = (
        tables[FACT_LOAN]
        .selectExpr("*", unpivot_keys)
        .groupBy("dimension", "key")
        .agg(
            *exprs(
                "count(*) AS fact_rows",
                "sum(loan_amount) AS funded_amount",
                "sum(total_payment) AS received_amount",
            )
        )
    )
    labels = union_all(
        tables[dim.table]
        .filter("is_current")
        .selectExpr(
            text(dim.table), dim.key, f"concat_ws('-', {column_list(dim.natural_key)})"
        )
        .toDF("dimension", "key", "label")
        for dim in LABEL_DIMENSIONS
    )
    deduplicated_labels = labels.groupBy("dimension", "key").agg(
        *exprs("max(label) AS label")
    )
    return totals.join(deduplicated_labels, ["dimension", "key"], "left").select(
        "dimension", "label", "fact_rows", "funded_amount", "received_amount"
    )
