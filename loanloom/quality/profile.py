"""Column profiling for the raw feeds, using one scan per feed and a single value-count aggregation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.functions.sql import exprs, quoted, stack, text, string_literal_list
from loanloom.operators.rows import union_all
from loanloom.session import create_local_dataframe
from loanloom.sources.feeds import Sources

_VALUE_KEY = ("source_system", "column_name", "value")


def value_counts(
    sources: Sources, column_exprs: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Count occurrences (``copies``) per ``source_system``, ``column_name`` and ``value``, cast to string.

    ``column_exprs`` maps each source and column name to the expression to count. Every column gets a null-value
    row, with a zero count if necessary, so that empty feeds still appear in the result.
    """
    unpivoted = union_all(
        sources[source].selectExpr(
            f"{text(source)} AS source_system",
            stack(
                ((text(name), f"string({expr})") for name, expr in columns.items()),
                "column_name",
                "value",
            ),
            "1L AS copies",
        )
        for source, columns in column_exprs.items()
    )
    placeholders = [
        (source, name, None, 0)
        for source, columns in column_exprs.items()
        for name in columns
    ]
    return (
        unpivoted.union(
            create_local_dataframe(
                unpivoted.sparkSession, placeholders, unpivoted.schema
            ).coalesce(1)
        )
        .groupBy(*_VALUE_KEY)
        .agg(*exprs("sum(copies) AS copies"))
    )


def profile_columns(sources: Sources) -> DataFrame:
    """Return row, null and distinct counts per feed and column, plus blanks, max length and mode for strings."""
    column_exprs = {
        source: {name: quoted(name) for name in raw.columns}
        for source, raw in sources.items()
    }
    str_cols = (
        f"{source}.{name}"
        for source, raw in sources.items()
        for name, dtype in raw.dtypes
        if dtype == "string"
    )
    is_string = f"array_contains(cast(array({string_literal_list(str_cols)}) AS array<string>), source_system || '.' || column_name)"
    profile = (
        value_counts(sources, column_exprs)
        .groupBy("source_system", "column_name")
        .agg(
            *exprs(
                "sum(copies) AS row_count",
                "sum(if(value IS NULL, copies, 0)) AS null_count",
                "count(value) AS distinct_count",
                "sum(if(trim(value) = '', copies, 0)) AS blanks",
                "max(length(value)) AS longest",
                "min(struct(-copies AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS commonest",
            )
        )
    )
    return profile.selectExpr(
        "* EXCEPT (blanks, longest, commonest)",
        f"if({is_string}, blanks, NULL) AS blank_count",
        f"if({is_string}, longest, NULL) AS max_length",
        f"if({is_string}, commonest.value, NULL) AS top_value",
        f"if({is_string}, -commonest.rarity, NULL) AS top_count",
    )


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return one row per ``column_name`` with the table's ``row_count`` and the column's ``non_null_count``."""
    map_entries = ", ".join(
        f"{text(name)}, count({quoted(name)})" for name in df.columns
    )
    return (
        df.selectExpr("count(*) AS row_count", f"map({map_entries}) AS counts")
        .selectExpr("row_count", "explode(counts) AS (column_name, non_null_count)")
        .select("column_name", "row_count", "non_null_count")
    )
