"""Compare two tables by key, where a key may have any number of rows on either side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.functions.keys import FINGERPRINT_COLUMNS, row_fingerprint
from loanloom.functions.sql import exprs, all_not_null


def diff_by_key(
    old: DataFrame,
    new: DataFrame,
    key: Sequence[str],
    carried: Sequence[str] = (),
    measures: Sequence[str] = (),
    count_repeats: bool = True,
) -> DataFrame:
    """Return one row per non-null key whose rows differ between two tables with the same schema.

    The result contains the key, ``old_rows``, ``new_rows`` and the ``measures``. Measures aggregate the ``carried``
    columns over the key's distinct rows, and can use ``old_copies`` and ``new_copies``, each row's count on either
    side. The comparison is null-safe. If ``count_repeats`` is false, the sides are compared as sets.

    Uses two aggregations instead of a join: duplicate rows are combined map-side, a key's distinct rows are
    distributed across partitions, and a fingerprint is shuffled instead of the full row.
    """
    combined = old.selectExpr("*", "true AS _old").unionByName(
        new.selectExpr("*", "false AS _old")
    )
    distinct_rows = (
        combined.filter(all_not_null(key))
        .selectExpr("*", *row_fingerprint(old.columns))
        .groupBy(*key, *FINGERPRINT_COLUMNS, *carried)
        .agg(*exprs("count_if(_old) AS old_copies", "count_if(NOT _old) AS new_copies"))
    )
    is_mismatch = (
        "old_copies <> new_copies"
        if count_repeats
        else "old_copies = 0 OR new_copies = 0"
    )
    key_summary = distinct_rows.groupBy(*key).agg(
        *exprs(
            "sum(old_copies) AS old_rows",
            "sum(new_copies) AS new_rows",
            f"any({is_mismatch}) AS _differs",
            *measures,
        )
    )
    return key_summary.filter("_differs").drop("_differs")
