"""Detect dimension labels that differ only in case or leading and trailing spaces."""

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs, stack, text
from loanloom.models.dimensions import LABEL_DIMENSIONS
from loanloom.models.staging import filter_active

LABEL_COLUMNS = tuple(
    column for dimension in LABEL_DIMENSIONS for column in dimension.natural_key
)


def find_spelling_variants(staged: DataFrame) -> DataFrame:
    """Return each label variant with its most frequent spelling and the active row counts of both.

    Each variant gets its own dimension row, so a dashboard filter on the most frequent spelling misses these rows.
    """
    counts = (
        filter_active(staged)
        .selectExpr(
            stack(
                ((text(column), column) for column in LABEL_COLUMNS),
                "column_name",
                "label",
            )
        )
        .filter("label IS NOT NULL")
        .groupBy("column_name", "label")
        .agg(*exprs("count(*) AS row_count"))
    )
    window = (
        "(PARTITION BY column_name, lower(trim(label)) ORDER BY row_count DESC, label)"
    )
    return counts.selectExpr(
        "*",
        f"first(label) OVER {window} AS usual_label",
        f"first(row_count) OVER {window} AS usual_row_count",
    ).filter("label <> usual_label")
