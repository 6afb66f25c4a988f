"""Parquet dataset inspection: find columns that are missing from some files, and detect file changes."""

from collections.abc import Collection
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructField, StructType

from loanloom.functions.sql import quoted
from loanloom.session import in_parallel

# A missing-value sentinel for each type that the feeds use. The string sentinel sorts after every other character.
_SENTINEL_VALUES = {
    "string": "'\U0010ffff'",
    "long": "-1L",
    "boolean": "true",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-31 00:00:00'",
}


def read_common_columns(
    spark: SparkSession, path: str, columns: Collection[str]
) -> DataFrame:
    """Read Parquet files with their inferred schema, dropping any of ``columns`` that at least one file lacks.

    String columns are checked separately, because Parquet statistics let that check skip reading their values.
    """
    df = spark.read.parquet(path)
    if len(df.inputFiles()) < 2:
        return df
    fields = [
        field
        for field in df.schema
        if field.name in columns and field.dataType.typeName() in _SENTINEL_VALUES
    ]
    string_fields = [field for field in fields if field.dataType.typeName() == "string"]
    groups = filter(
        None, (string_fields, [field for field in fields if field not in string_fields])
    )
    return df.drop(
        *chain(
            *in_parallel(
                spark,
                (
                    partial(_columns_missing_from_files, spark, path, group)
                    for group in groups
                ),
            )
        )
    )


def _columns_missing_from_files(
    spark: SparkSession, path: str, fields: list[StructField]
) -> list[str]:
    """Return the names of the fields that are missing from at least one file.

    A file that lacks a column yields the column's default, so using a sentinel as the default increases its count.
    """
    sentinels = {
        field.name: _SENTINEL_VALUES[field.dataType.typeName()] for field in fields
    }
    predicates = [f"{quoted(name)} = {value}" for name, value in sentinels.items()]

    def count_sentinels(read_fields: list[StructField]) -> Row:
        matched_df = (
            spark.read.schema(StructType(read_fields))
            .parquet(path)
            .filter(" OR ".join(predicates))
        )
        return matched_df.selectExpr(
            *(f"count_if({predicate})" for predicate in predicates)
        ).first()

    fields_with_defaults = [
        StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": sentinels[f.name]})
        for f in fields
    ]
    counts = zip(
        sentinels, count_sentinels(fields_with_defaults), count_sentinels(fields)
    )
    return [
        name
        for name, count_with_default, stored_count in counts
        if count_with_default > stored_count
    ]


def files_signature(df: DataFrame) -> str | None:
    """Return a fingerprint of the DataFrame's schema and each input file's path, size and modification time.

    Returns None unless it is a plain Parquet scan, as other DataFrames can change without any input file changing.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().toString() != "parquet"
        or "_metadata" in df.columns
    ):
        return None
    file_hash = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
    file_count, checksum = (
        df.filter("_metadata.row_index = 0")
        .selectExpr("count(*)", f"bit_xor({file_hash})")
        .first()
    )
    return f"{file_count} {checksum} {df.schema.simpleString()}"
