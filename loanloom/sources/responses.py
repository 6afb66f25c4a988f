"""Parsing and profiling of JSON API responses: rows of ``response_id``, ``fetched_at`` and ``body``.

A response is accepted if its entire body is a single JSON array. The array's object elements are the loan records.
"""

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions import json_text
from loanloom.functions.sql import exprs, text, string_literal_list
from loanloom.operators.sizing import repartition_if_unsplittable
from loanloom.schemas import RAW_COLUMNS

EXTRA_FIELDS = "extra_fields"
_RESPONSE_COLUMNS = ("response_id", "record_no", "fetched_at", "is_rejected", "body")
_ELEMENTS = json_text.array_elements("body")
# JSON compresses so well that even a split this small justifies its own task.
_BYTES_PER_TASK = 2**17


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one response per file, with the path's hash as its id and the UTC modification time as ``fetched_at``."""
    mtime_expr = "TIMESTAMP_NTZ '1970-01-01' + unix_micros(_metadata.file_modification_time) * INTERVAL 1 MICROSECOND"
    return spark.read.text(str(path), wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        f"{mtime_expr} AS fetched_at",
        "value AS body",
    )


def _explode_record_fields(responses_df: DataFrame) -> DataFrame:
    """Explode responses into one row per record, with arrays of its tagged ``names`` and ``values``.

    The arrays are reversed so that the last occurrence of a duplicate key takes precedence. A rejected response
    also yields one row, flagged ``is_rejected``, and only those rows keep the ``body``.
    """
    return (
        repartition_if_unsplittable(responses_df, _BYTES_PER_TASK)
        .selectExpr("response_id", "fetched_at", "body", f"{_ELEMENTS} AS elements")
        .selectExpr(
            "* EXCEPT (body)",
            "elements IS NULL AS is_rejected",
            "if(elements IS NULL, body, NULL) AS body",
        )
        .selectExpr(
            "* EXCEPT (elements)", "posexplode_outer(elements) AS (position, element)"
        )
        .filter(f"is_rejected OR {json_text.is_object('element')}")
        .selectExpr(
            "*",
            "position + 1 AS record_no",
            f"{json_text.object_members('element')} AS members",
        )
        .selectExpr(
            *_RESPONSE_COLUMNS,
            "reverse(map_keys(members)) AS names",
            "reverse(map_values(members)) AS values",
        )
    )


def _field_value_expr(tagged_name: str) -> str:
    return f"get(values, int(array_position(names, {tagged_name})) - 1)"


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each body once, producing the input for both ``loan_records`` and ``rejected_responses``."""
    known_names = [json_text.tagged_name(column) for column in RAW_COLUMNS]
    extra_names = (
        f"array_except(reverse(names), array({string_literal_list(known_names)}))"
    )
    extra_fields_expr = f"map_from_entries(transform({extra_names}, name -> struct(substr(name, 2), {_field_value_expr('name')})))"
    extracted_df = _explode_record_fields(responses_df).selectExpr(
        "* EXCEPT (names, values)",
        *(
            f"{_field_value_expr(text(name))} AS {column}"
            for name, column in zip(known_names, RAW_COLUMNS)
        ),
        f"{extra_fields_expr} AS {EXTRA_FIELDS}",
    )
    return extracted_df.selectExpr(
        *_RESPONSE_COLUMNS,
        *(f"{json_text.scalar_text(column)} AS {column}" for column in RAW_COLUMNS),
        f"transform_values({EXTRA_FIELDS}, (name, value) -> {json_text.value_text('value')}) AS {EXTRA_FIELDS}",
    )


def loan_records(parsed_df: DataFrame) -> DataFrame:
    """Return one raw loan row per record, numbered by its position in the response.

    Known fields become string columns, null where a value is missing, null or nested. All other fields are kept
    in the ``extra_fields`` map, so a new field is never lost and never changes the table's schema.
    """
    return parsed_df.filter("NOT is_rejected").drop("is_rejected", "body")


def rejected_responses(parsed_df: DataFrame) -> DataFrame:
    """Return the original responses whose body is null, truncated, or otherwise not a single JSON array."""
    return parsed_df.filter("is_rejected").select("response_id", "fetched_at", "body")


def observed_fields(responses_df: DataFrame) -> DataFrame:
    """Return the record count and the first and last seen times for each observed field name and JSON type."""
    entry_expr = (
        f"struct(substr(name, 2) AS field_name, {_field_value_expr('name')} AS value)"
    )
    return (
        _explode_record_fields(responses_df)
        .selectExpr(
            "fetched_at",
            f"inline(transform(array_distinct(names), name -> {entry_expr}))",
        )
        .selectExpr(
            "fetched_at", "field_name", f"{json_text.json_type('value')} AS json_type"
        )
        .groupBy("field_name", "json_type")
        .agg(
            *exprs(
                "count(*) AS record_count",
                "min(fetched_at) AS first_seen",
                "max(fetched_at) AS last_seen",
            )
        )
    )


def response_outcomes(responses_df: DataFrame) -> DataFrame:
    """Count responses and their records by fetch date and ``outcome``.

    The outcome is 'accepted', 'missing' (a null or blank body), 'broken' (a malformed JSON array, such as a
    truncated one), 'error_object' or 'other'.
    """
    outcome = """CASE WHEN elements IS NOT NULL THEN 'accepted'
                      WHEN opening IS NULL THEN 'missing'
                      WHEN opening = '[' THEN 'broken'
                      WHEN opening = '{' THEN 'error_object'
                      ELSE 'other' END"""
    record_count = (
        f"array_size(filter(elements, element -> {json_text.is_object('element')}))"
    )
    return (
        repartition_if_unsplittable(responses_df, _BYTES_PER_TASK)
        .selectExpr(
            "fetched_at",
            r"regexp_substr(body, r'\S') AS opening",
            f"{_ELEMENTS} AS elements",
        )
        .selectExpr(
            "date(fetched_at) AS fetch_day",
            f"{outcome} AS outcome",
            f"coalesce({record_count}, 0) AS records",
        )
        .groupBy("fetch_day", "outcome")
        .agg(*exprs("count(*) AS response_count", "sum(records) AS record_count"))
    )
