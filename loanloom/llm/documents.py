"""Shared helpers for document DataFrames, which have an integer ``doc_id`` and a ``text`` column.

Ids may be null or duplicated, and extra columns are allowed. Operators that pass their input columns through
temporarily pack them into a struct to avoid name collisions with intermediate columns.
"""

from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import column_list, quoted, text
from loanloom.llm.arrays import slices

TEXT_BYTES = "cast(coalesce(text, '') AS binary)"
VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"
# Join key that distinguishes rows with null or duplicate ids. Struct equality is null-safe on its fields.
DOCUMENT_KEY = (
    "cast(struct(doc_id, xxhash64(text)) AS struct<doc_id: bigint, text_hash: bigint>)"
)

SLICE_BYTES = 2**20
# Limits the size of the per-class tables that classifiers collect and broadcast.
MAX_CLASSES = 500


def ascii_lower(expr: str) -> str:
    """Return SQL that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def doubles(values: Iterable[float]) -> str:
    """Return a full-precision SQL ``array<double>`` literal."""
    return (
        f"cast(array({', '.join(f'{value!r}D' for value in values)}) AS array<double>)"
    )


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of about ``slice_bytes``, without splitting any text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, slices(batches, slice_bytes))

    return F.arrow_udf(apply, return_type)


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns. Unlike ``.*``, this stops Spark recomputing it for downstream filters."""
    return F.inline(F.array(struct))


def pack_documents(docs: DataFrame, *columns: Column) -> DataFrame:
    """Pack all input columns into a ``doc`` struct and select it alongside the given intermediate columns."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def unpack_documents(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the fields of ``doc``, then the result columns. A result column replaces a field with the same name."""
    field_exprs = {
        name.lower(): f"doc.{quoted(name)}" for name in df.schema["doc"].dataType.names
    }
    return df.selectExpr(
        *(field_exprs | {name: name for name in result_columns}).values()
    )


def stratified_sample(
    df: DataFrame, label_col: str, rows_per_class: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return a deterministic sample of about ``rows_per_class`` rows per non-null label, and the full class counts."""
    labeled_df = df.filter(f"{label_col} IS NOT NULL")
    class_counts = dict(
        sorted(labeled_df.groupBy(label_col).count().take(MAX_CLASSES + 1))
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"column {label_col} has more than {MAX_CLASSES} different values"
        )
    if not class_counts:
        return labeled_df, class_counts
    fractions = ", ".join(
        f"{text(label)}, {rows_per_class / count!r}D"
        for label, count in class_counts.items()
    )
    return (
        labeled_df.filter(
            f"{uniform_hash(column_list(df.columns))} < map({fractions})[{label_col}]"
        ),
        class_counts,
    )


def uniform_hash(values: str) -> str:
    """Return SQL that hashes the values to a uniform number in [0, 1), deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({values}), 11) / {2**53}D)"
