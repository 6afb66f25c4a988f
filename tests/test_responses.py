"""Test API response parsing against Python's JSON parser."""

import json
from datetime import datetime

import pyarrow as pa
import pytest

from loanloom.jobs import loads
from loanloom.plans.landing import REJECTED_RESPONSES, accept_responses, land_responses
from loanloom.quality.readability import UnparseableValueError
from loanloom.schemas import RAW_COLUMNS, RESPONSES_SCHEMA
from loanloom.session import create_local_dataframe
from loanloom.sources.responses import (
    loan_records,
    parse_responses,
    read_response_files,
    rejected_responses,
)
from loanloom.sources.service import fetch_responses
from tests.support.compare import assert_rows, connect_duckdb, query_records
from tests.support.odd_exports import generate_corrupted_variants


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


JSON_TYPES = {
    RawJsonNumber: "number",
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def parse_json_array(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            body or "",
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) else None


def read_response_records(exports_dir):
    return [
        (response, position, element)
        for response in query_records(exports_dir, "FROM api_responses")
        for position, element in enumerate(
            parse_json_array(response["body"]) or [], start=1
        )
        if isinstance(element, dict)
    ]


def extract_known_fields(record):
    values = (record.get(name) for name in RAW_COLUMNS)
    normalized_values = (
        json.dumps(value) if isinstance(value, bool) else value for value in values
    )
    return [str(text) if isinstance(text, str) else None for text in normalized_values]


def duckdb_with_parsed_feed(exports_dir):
    """Return a DuckDB connection that uses the parsed API records and latest database table as the first extract."""
    connection = connect_duckdb(exports_dir)
    rows = [
        dict(zip(RAW_COLUMNS, extract_known_fields(record)))
        for _, _, record in read_response_records(exports_dir)
    ]
    feed_table = pa.Table.from_pylist(
        rows, pa.schema(dict.fromkeys(RAW_COLUMNS, pa.string()))
    )
    connection.from_arrow(feed_table).create_view("api_loans_1")
    connection.sql("FROM sqlsrv_loans_3").create_view("sqlsrv_loans_1")
    return connection


def test_landing_preserves_unknown_fields_and_quarantines_malformed_responses(
    warehouse,
):
    # The second body is intentionally truncated.
    bodies = [
        '[{"id": 1, "fee": 1.50, "tags": ["a:", {"b": 2}], "note": null}]',
        '[{"id": 2',
    ]
    responses = [
        (response_id, datetime(2024, 3, 1), body)
        for response_id, body in enumerate(bodies)
    ]
    (record,) = land_responses(
        warehouse, create_local_dataframe(warehouse.spark, responses, RESPONSES_SCHEMA)
    ).collect()
    assert (record.extra_fields["fee"], record.extra_fields["note"]) == ("1.50", None)
    assert json.loads(record.extra_fields["tags"]) == ["a:", {"b": 2}]
    assert_rows(warehouse.raw(REJECTED_RESPONSES).read(), responses[1:])
    with pytest.raises(UnparseableValueError, match="1 responses"):
        accept_responses(
            warehouse,
            create_local_dataframe(warehouse.spark, responses, RESPONSES_SCHEMA),
            refuse_unreadable=True,
        )


def test_parsing_fuzzed_bodies_matches_python_json_parser(spark):
    valid_body = '[{"id": -1.5e3, "grade": "A\\"1", "dti": [0, {"a": null}], "term": true}, 10, {"id": "0"}]'
    bodies = list(
        enumerate(
            generate_corrupted_variants(valid_body, '[]{}",:\\ \n0-.eEtx/', count=5_000)
        )
    )
    responses_df = create_local_dataframe(
        spark,
        ((response_id, None, body) for response_id, body in bodies),
        RESPONSES_SCHEMA,
    )
    expected = [
        (response_id, position, *extract_known_fields(element))
        for response_id, body in bodies
        for position, element in enumerate(parse_json_array(body) or [], start=1)
        if isinstance(element, dict)
    ]
    parsed_df = parse_responses(responses_df)
    assert_rows(
        loan_records(parsed_df).select("response_id", "record_no", *RAW_COLUMNS),
        expected,
    )
    expected_rejected = [[body] for _, body in bodies if parse_json_array(body) is None]
    assert_rows(rejected_responses(parsed_df).select("body"), expected_rejected)


def test_long_values_are_not_truncated(spark):
    title = 'a "quoted" \\ 1.5 \n' * 50_000
    responses_df = create_local_dataframe(
        spark, [(1, None, json.dumps([{"emp_title": title}]))], RESPONSES_SCHEMA
    )
    assert loan_records(parse_responses(responses_df)).first().emp_title == title


def test_reads_responses_from_files_and_urls(spark, tmp_path):
    pages = {
        tmp_path / "1.json": '[\n{"id": 1, "purpose": "café"}\n]',
        tmp_path / "2.json": '[{"id": 2}]',
    }
    for page, body in pages.items():
        page.write_text(body, encoding="utf-8")
    for responses_df in (
        read_response_files(spark, tmp_path),
        fetch_responses(spark, [page.as_uri() for page in pages]),
    ):
        assert (
            responses_df.dtypes
            == create_local_dataframe(spark, [], RESPONSES_SCHEMA).dtypes
        )
        assert_rows(
            loan_records(parse_responses(responses_df)).select("id", "purpose"),
            [("1", "café"), ("2", None)],
        )


def test_extract_fails_when_page_cannot_be_fetched(spark, tmp_path):
    with pytest.raises(Exception, match="URLError"):
        fetch_responses(spark, [(tmp_path / "absent.json").as_uri()])
