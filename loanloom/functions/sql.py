"""Helpers for quoting identifiers and escaping literals in SQL expressions."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(columns: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(quoted, columns))


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_literal_list(values: Iterable[str]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(map(text, values))


def timestamp_literal(value: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal, which is independent of the session time zone."""
    if value.tzinfo is not None:
        raise ValueError(f"warehouse times carry no time zone, got {value.isoformat()}")
    return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"


def stack(rows: Iterable[Sequence[str]], *aliases: str) -> str:
    """Build a select expression that unpivots each input row into ``rows``, with columns named by ``aliases``."""
    row_exprs = [", ".join(row) for row in rows]
    return (
        f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS ({column_list(aliases)})"
    )


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns, for methods such as ``agg`` that do not accept strings."""
    return [F.expr(expression) for expression in expressions]
