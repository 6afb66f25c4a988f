"""Reference implementations of the jobs in DuckDB SQL over the exported tables, used to verify results in tests.

``sql/<job>.sql`` holds one query per job. The queries favour clarity over performance and share no code with the jobs.
Shared CTEs are rendered from the templates in ``sql/shared``.
"""

import re
from collections.abc import Iterator
from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"
_CUSTOMER_PARAMS = {
    "key": "customer_sk",
    "compared": "emp_title, emp_length, home_ownership",
}
_GRADE_PARAMS = {"key": "creditgrade_sk", "compared": "grade, sub_grade"}


def _render_shared_template(template_name: str, **params: object) -> str:
    return Template(
        (_SQL_DIR / "shared" / f"{template_name}.sql").read_text()
    ).substitute(params)


def _extract_ctes(n: int) -> Iterator[tuple[str, str]]:
    """Yield ``(name, sql)`` for the CTEs that depend only on extract ``n``."""
    load_time = f"TIMESTAMP '2024-0{n}-01'"
    yield f"database_{n}", _render_shared_template(
        "database_rows", table=f"sqlsrv_loans_{n}", new_columns=""
    )
    yield f"service_{n}", _render_shared_template(
        "service_rows", table=f"api_loans_{n}"
    )
    yield f"staged_{n}", _render_shared_template("both_feeds", n=n)
    yield f"newest_{n}", _render_shared_template("newest_rows", rows=f"staged_{n}")
    yield f"book_{n}", _render_shared_template("loan_book", rows=f"newest_{n}")
    yield f"latest_customers_{n}", _render_shared_template(
        "latest_customers", rows=f"staged_{n}", time=load_time
    )
    yield f"rebuilt_customers_{n}", _render_shared_template(
        "customers", rows=f"staged_{n}", time=load_time
    )
    yield f"rebuilt_grades_{n}", _render_shared_template(
        "grades", rows=f"staged_{n}", time=load_time
    )
    yield f"rebuilt_base_{n}", _render_shared_template("base_facts", rows=f"staged_{n}")
    yield f"rebuilt_facts_{n}", _render_shared_template(
        "loan_facts", prefix="rebuilt", n=n
    )


def _load_ctes(n: int) -> Iterator[tuple[str, str]]:
    """Yield the CTEs for each table's incoming rows and its state after load ``n``."""
    if n == 1:
        yield "stored_staging_1", _render_shared_template(
            "first_load", offered="staged_1"
        )
        for name in ("customers", "grades", "base", "facts"):
            yield f"stored_{name}_1", _render_shared_template(
                "first_load", offered=f"rebuilt_{name}_1"
            )
        return
    load_time = f"TIMESTAMP '2024-0{n}-01'"
    staging = f"stored_staging_{n}"
    yield staging, _render_shared_template(
        "loaded_by_mark", stored=f"stored_staging_{n - 1}", offered=f"staged_{n}"
    )
    for name, params in (("customers", _CUSTOMER_PARAMS), ("grades", _GRADE_PARAMS)):
        target = f"stored_{name}_{n - 1}"
        source = f"offered_{name}_{n}"
        changes = f"changed_{name}_{n}"
        yield source, _render_shared_template(name, rows=staging, time=load_time)
        yield changes, _render_shared_template(
            "dimension_changes", stored=target, offered=source, time=load_time, **params
        )
        yield f"stored_{name}_{n}", _render_shared_template(
            "loaded_by_key", stored=target, changes=changes, **params
        )
    yield f"offered_base_{n}", _render_shared_template("base_facts", rows=staging)
    yield f"stored_base_{n}", _render_shared_template(
        "loaded_by_mark", stored=f"stored_base_{n - 1}", offered=f"offered_base_{n}"
    )
    yield f"offered_facts_{n}", _render_shared_template(
        "loan_facts", prefix="stored", n=n
    )
    yield f"stored_facts_{n}", _render_shared_template(
        "loaded_by_mark", stored=f"stored_facts_{n - 1}", offered=f"offered_facts_{n}"
    )


def _shared_ctes() -> Iterator[tuple[str, str]]:
    """Yield all shared CTEs in dependency order."""
    for n in (1, 2, 3):
        yield from _extract_ctes(n)
        yield from _load_ctes(n)
    yield "staged_changes", _render_shared_template(
        "database_rows", table="sqlsrv_changes", new_columns=", servicer, hardship_flag"
    )
    yield "changes_in_old_layout", _render_shared_template("changes_in_old_layout")
    yield "newest_changes", _render_shared_template(
        "newest_rows", rows="changes_in_old_layout"
    )
    yield "newest_in_database", _render_shared_template(
        "newest_rows", rows="database_3"
    )
    yield "newest_in_service", _render_shared_template("newest_rows", rows="service_3")
    for name in (
        "staged_extracts",
        "stored_labels",
        "primary_keys",
        "fact_keys",
        "table_loads",
        "status_moves",
    ):
        yield name, _render_shared_template(name)
    for name in ("customer_periods", "stored_keys"):
        yield name, _render_shared_template(name)
    for name, params in (("customers", _CUSTOMER_PARAMS), ("grades", _GRADE_PARAMS)):
        rerun_params = {
            "stored": f"stored_{name}_2",
            "offered": f"offered_{name}_2",
            "time": "TIMESTAMP '2024-02-02'",
        }
        yield f"rerun_{name}", _render_shared_template(
            "dimension_changes", **rerun_params, **params
        )


def has_sql(job_name: str) -> bool:
    """Return whether the job has a reference SQL query."""
    return (_SQL_DIR / f"{job_name}.sql").is_file()


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on, directly or transitively."""
    ctes: list[str] = []
    for name, cte_sql in reversed(list(_shared_ctes())):
        if re.search(rf"\b{name}\b", "\n".join([query, *ctes])):
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{cte_sql.strip()}\n)")
    preamble = ",\n".join(ctes)
    return f"WITH {preamble}\nSELECT * FROM (\n{query.strip()}\n)" if ctes else query


def build_job_sql(job_name: str) -> str:
    """Build a self-contained reference query that reproduces the job's result."""
    return with_shared_ctes((_SQL_DIR / f"{job_name}.sql").read_text())
