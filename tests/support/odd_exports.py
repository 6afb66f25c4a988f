"""Small synthetic exports covering edge cases: nulls, ties, duplicates, hot keys and unparseable strings."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.schemas import (
    API_SCHEMA,
    CHANGES_SCHEMA,
    DATE_COLUMNS,
    RESPONSES_SCHEMA,
    SQLSERVER_SCHEMA,
)

HOT_LOAN, HOT_MEMBER = 7, 500

_AUDIT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "model_name": pa.string(),
        "load_type": pa.string(),
        "row_count": pa.int32(),
    }
).append(pa.field("load_time", pa.timestamp("us")))
_ARRIVALS_SCHEMA = pa.schema(
    {"received_at": pa.timestamp("us"), "last_updated": pa.timestamp("us")}
)

_LABELS = {
    "address_state": ["CA", "CA", "CA", "ca", "CA ", "NY", ""],
    "application_type": ["INDIVIDUAL", "JOINT"],
    "emp_length": ["1 year", "10+ years"],
    "emp_title": [
        "Cook",
        "Cook",
        "",
        "  ",
        "café",
        "café",
        "～",
        "\U0001f600",
        'a "b"\n\\c\t',
        "missing",
    ],
    # The (grade, sub_grade) pairs ('A-', 'B') and ('A', '-B') hash to the same key.
    "grade": ["A", "A-", "B", ""],
    "sub_grade": ["A1", "B", "-B"],
    "home_ownership": ["RENT", "OWN", "any"],
    "loan_status": [
        "Current",
        "Current",
        "Fully Paid",
        "Charged Off",
        "Late 30",
        "Late 60",
        "current",
        "",
    ],
    "purpose": ["car", "Car", "rénovation", ""],
    "term": [
        " 36 months",
        "36 months",
        " 60 months",
        "1",
        "0",
        "601 months",
        "99999999999",
        "three years",
        "0012x7",
    ],
    "verification_status": ["Verified", "Not Verified", ""],
    "servicer": ["North", "South"],
}
_NUMBERS = {
    "annual_income": ["46,000.00", "46000", "1.2e5", " 80000 ", "-1"],
    "dti": [".2", "0.20", "0", "-0", "1.5"],
    "installment": ["480.69", "100", "+5000.", "0", "0.01"],
    "int_rate": ["0.1704", "0", "1", "0.05", "12"],
    "loan_amount": ["13,475.00", "3600", "1,2,00", "0", "-1", "1E6"],
    "total_acc": ["14", "3"],
    "total_payment": ["17,304.84", "0", "-0.0", "5"],
}
_BAD_NUMBERS = [
    "",
    " ",
    "n/a",
    "NaN",
    "Infinity",
    "$1,200",
    "12.5%",
    "1d",
    "0x1p3",
    "1e999",
    "\t5",
    "1 2",
    ".",
    "٣",
]
_BAD_DATES = [
    "",
    "n/a",
    "02/30/2021",
    "30-02-2021",
    "2021-30-02",
    "1/1/21",
    "01-01-0000",
    "2021",
    "1/2/2021\n",
    "13/13/2021",
]
_DAYS = [
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(2020, 2, 29),
    datetime(2022, 12, 31),
    datetime(2023, 1, 5),
    datetime(2023, 3, 12),
    datetime(2023, 12, 29),
    datetime(2024, 1, 30),
    datetime(2024, 1, 31),
    datetime(2024, 3, 1),
]
_FLAGS = ["1", "true", "True", "t", "T", "TRUE", "yes", " true", *["0", "false"] * 8]


def _random_choice_or_null(rng: random.Random, values: list) -> object:
    return None if rng.random() < 0.1 else rng.choice(values)


def _random_date_string(
    rng: random.Random, day: datetime, date_format: str
) -> str | None:
    part_format = (
        rng.choice(["{:02d}", "{:d}"])
        if not date_format.startswith("{y}")
        else "{:02d}"
    )
    formatted = date_format.format(
        y=f"{day.year:04d}",
        m=part_format.format(day.month),
        d=part_format.format(day.day),
    )
    return _random_choice_or_null(
        rng,
        [
            *[formatted] * 12,
            f" {formatted} ",
            f"{formatted} 10:30:00",
            rng.choice(_BAD_DATES),
        ],
    )


def _record(rng: random.Random, month: int, from_api: bool) -> dict:
    updated = datetime(2024, month, 1) - timedelta(
        days=rng.choice([0, 1, 2, 3, 4, 7, 30, 31, 400])
    )
    updated += rng.choice(
        [timedelta(0), timedelta(0), timedelta(microseconds=1), timedelta(hours=-2.5)]
    )
    record = {
        "id": _random_choice_or_null(
            rng, [HOT_LOAN, *(rng.randrange(60 + 10 * month) for _ in range(4))]
        ),
        "member_id": _random_choice_or_null(
            rng, [HOT_MEMBER, rng.randrange(15), rng.randrange(200)]
        ),
        **{
            name: _random_choice_or_null(rng, values)
            for name, values in _LABELS.items()
        },
        **{
            name: _random_choice_or_null(rng, [*values * 3, rng.choice(_BAD_NUMBERS)])
            for name, values in _NUMBERS.items()
        },
        "hardship_flag": _random_choice_or_null(rng, [True, False]),
    }
    if rng.random() < 0.03:
        record |= {
            "id": rng.choice([-5, 2**63 - 1, -(2**63)]),
            "purpose": f"new in month {month}",
        }
    if from_api:
        dates = {
            **{name: rng.choice(_DAYS) for name in DATE_COLUMNS},
            "last_updated": updated,
        }
        date_strings = {
            name: _random_date_string(rng, day, "{d}-{m}-{y}")
            for name, day in dates.items()
        }
        return {
            **record,
            **date_strings,
            "is_deleted": _random_choice_or_null(rng, _FLAGS),
        }
    return {
        **record,
        **{
            name: _random_date_string(rng, rng.choice(_DAYS), "{m}/{d}/{y}")
            for name in DATE_COLUMNS
        },
        "issue_date": _random_date_string(rng, rng.choice(_DAYS), "{y}-{d}-{m}"),
        "last_updated": _random_choice_or_null(
            rng, [*[updated] * 15, datetime(1900, 1, 1)]
        ),
        "is_deleted": _random_choice_or_null(rng, [True, *[False] * 4]),
    }


def _generate_records(
    rng: random.Random,
    count: int,
    month: int,
    from_api: bool,
    previous_rows: list[dict],
) -> list[dict]:
    """Return new records, a sample of previous ones, and duplicates of both that differ in at most one field."""
    rows = [_record(rng, month, from_api) for _ in range(count)] + rng.sample(
        previous_rows, len(previous_rows) // 2
    )
    for original in rng.sample(rows, len(rows) // 3):
        name, value = rng.choice(list(_record(rng, month, from_api).items()))
        rows += [{**original, name: value}] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_response_bodies(rng: random.Random, count: int) -> list[str | None]:
    """Return valid API response bodies with varied JSON formatting, plus deliberately malformed ones."""
    pages = [_generate_records(rng, count // 10, 4, True, []) for _ in range(4)]
    valid_body = json.dumps(pages[0])
    return [
        valid_body,
        valid_body,
        json.dumps(pages[1], indent=2),
        json.dumps([None, *pages[2], 5, "x", [{}]], ensure_ascii=False),
        json.dumps(
            [
                {name: value for name, value in record.items() if value is not None}
                for record in pages[3]
            ]
        ),
        '[{"id": 1.50, "member_id": "7", "dti": 1E+2, "loan_amount": -0.0,'
        ' "is_deleted": true, "grade": {"a": [1]}}, {}]',
        '[{"id": 1, "id": 2, "ID": 3, "\\u0067rade": "\\u0041",'
        ' "term": "x", "term": null, "": 1, "a.b": [], "purpose": ":1:"}]',
        ' \n[{"id": 123456789012345678901234567890, "emp_title": "{\\"a\\": 1}", "purpose": "[1]", "term": "true"}]\t',
        '["{\\"id\\": 1}"]',
        "[]",
        None,
        "",
        "null",
        "7",
        '"[]"',
        '{"error": "try later"}',
        "<html></html>",
        valid_body[: len(valid_body) // 2],
        valid_body + "]",
        valid_body + " []",
        valid_body + ',["end"]',
        '[{"id": 1},]',
        "[{'id': 1}]",
        '[{"id": NaN}]',
        '[{"id": 01}]',
        "[{id: 1}]",
        "[{1: 1}]",
        '[{"id": "a\nb"}]',
        '[{"id": "\\x"}]',
        '[{"id": 1.}]',
    ]


def _generate_audit_rows(rng: random.Random, count: int) -> list[dict]:
    return [
        {
            "id": row_id,
            "model_name": _random_choice_or_null(
                rng, ["fact_loan", "fact_loan", "Fact_Loan", "dim_term"]
            ),
            "load_type": _random_choice_or_null(rng, ["Full", "Incremental"]),
            "row_count": _random_choice_or_null(
                rng, [0, 100, 120, 121, 80, -100, 2**31 - 1, -(2**31)]
            ),
            "load_time": _random_choice_or_null(rng, _DAYS),
        }
        for row_id in rng.sample(range(-10, 10 * count), count)
    ]


def generate_corrupted_variants(text: str, alphabet: str, count: int) -> set[str]:
    """Return up to ``count`` variants of ``text``, each with a few random deletions or insertions from ``alphabet``."""
    rng, variants = random.Random(0), set()
    for _ in range(count):
        characters = list(text)
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(characters) + 1)
            characters[start : start + rng.randrange(3)] = rng.choices(
                alphabet, k=rng.randrange(3)
            )
        variants.add("".join(characters))
    return variants


def write_table(
    folder: Path, name: str, rows: list[dict], schema: StructType | pa.Schema
) -> None:
    """Write records as a Parquet export, filling missing fields with null."""
    arrow_schema = to_arrow_schema(schema) if isinstance(schema, StructType) else schema
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), folder / f"{name}.parquet")


def write_edge_case_exports(folder: Path, seed: int = 1, count: int = 90) -> None:
    """Write all export tables with about ``count`` new rows each; ``count=0`` writes empty tables."""
    rng = random.Random(seed)
    for prefix, schema in (("sqlsrv", SQLSERVER_SCHEMA), ("api", API_SCHEMA)):
        rows: list[dict] = []
        for month in (1, 2, 3):
            rows = _generate_records(rng, count, month, schema is API_SCHEMA, rows)
            write_table(folder, f"{prefix}_loans_{month}", rows, schema)
    write_table(
        folder,
        "sqlsrv_changes",
        _generate_records(rng, 2 * count, 4, False, []),
        CHANGES_SCHEMA,
    )
    responses = [
        {
            "response_id": i,
            "fetched_at": datetime(2024, 3, 1) + timedelta(hours=7 * i),
            "body": body,
        }
        for i, body in enumerate(_generate_response_bodies(rng, count) if count else [])
    ]
    write_table(folder, "api_responses", responses, RESPONSES_SCHEMA)
    write_table(folder, "audit_log", _generate_audit_rows(rng, count), _AUDIT_SCHEMA)
    arrival_times = [
        datetime(2024, 3, 1) + timedelta(hours=rng.randrange(0, 400, 8))
        for _ in range(count)
    ]
    delays = [
        _random_choice_or_null(
            rng, [timedelta(hours=hours) for hours in (-72, -24, 8, 8, 16, 96)]
        )
        for _ in arrival_times
    ]
    arrivals = [
        {"received_at": received_at, "last_updated": delay and received_at - delay}
        for received_at, delay in zip(arrival_times, delays)
    ]
    write_table(folder, "sqlsrv_arrivals", arrivals, _ARRIVALS_SCHEMA)
