"""Workforce tests. All employee and salary data is synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from opsgauge.sources.archive import Archive
from opsgauge.workforce import changes, directory, queries, reports, sql
from opsgauge.workforce.model import EMPLOYEE_COLUMNS, REQUEST_TYPES
from opsgauge.workforce.store import StaffStore, apply_requests
from opsgauge.workforce.validation import normalize_employees, build_validation_report
from tests.builders import SETTINGS, table, write_archive
from tests.support import assert_matches_sql, collect_column, collect_single_row, values

PERSON = {
    "first_name": "Ada",
    "last_name": "Quill",
    "department": "D1",
    "job_title": "Clerk",
    "salary": Decimal(60_000),
    "hire_date": date(2020, 1, 1),
    "location": "North",
}
TRANSFERRED_PERSON = PERSON | {
    "department": "D2",
    "location": "South",
    "job_title": "Lead",
    "hire_date": date(2023, 1, 1),
}


def make_employee(employee_id, **fields):
    return {
        **PERSON,
        "employee_id": employee_id,
        "status": "ACTIVE",
        "processed_at": datetime(2023, 1, 1),
        **fields,
    }


def make_request(request_type, employee_id, **fields):
    return {"request_type": request_type, "employee_id": employee_id, **fields}


def apply(spark, warehouse, employees, requests):
    employees_df = table(spark, "employees", employees)
    requests_df = table(spark, "employee_requests", requests)
    return apply_requests(employees_df, requests_df, warehouse, SETTINGS)


def test_validation_report_has_message_for_each_invalid_field(spark):
    requests = [
        make_request(
            "CREATE", None, **PERSON | {"salary": Decimal(0), "first_name": "\xa0"}
        ),
        make_request(
            "UPDATE",
            "e",
            **PERSON | {"salary": Decimal(-1), "location": " \t", "hire_date": None},
        ),
        make_request("TRANSFER", "", to_dept="D2"),
        make_request("DEACTIVATE", None),
    ]
    report_df = build_validation_report(table(spark, "employee_requests", requests))
    assert collect_column(report_df, "failed_fields") == [
        "",
        "hire_date,location,salary",
        "employee_id,from_dept",
    ]
    assert (
        collect_column(report_df, "messages")[2]
        == "employee_id: must not be blank; from_dept: must not be blank"
    )


def test_salary_band_lower_bounds_are_inclusive(spark):
    salaries = (
        None,
        Decimal("49999.99"),
        Decimal(50_000),
        Decimal(80_000),
        Decimal(120_000),
        Decimal(180_000),
    )
    normalized_df = normalize_employees(
        table(spark, "employees", [{"salary": salary} for salary in salaries]), SETTINGS
    )
    assert [band[5] for band in collect_column(normalized_df, "salary_band")] == list(
        "112345"
    )


def test_each_request_type_updates_only_its_target_columns(spark, warehouse):
    requests = [
        make_request("UPDATE", "updated", **TRANSFERRED_PERSON),
        make_request("BATCH", "uploaded", **TRANSFERRED_PERSON | {"job_title": None}),
        make_request(
            "TRANSFER", "wrong", from_dept="D9", to_dept="D2", reason="private"
        ),
        make_request("DEACTIVATE", "gone"),
        make_request("DEACTIVATE", "gone"),
        make_request("UPDATE", "nobody", **TRANSFERRED_PERSON),
        make_request("BATCH", "nameless", salary=Decimal(1)),
        make_request("PROMOTE", "updated"),
    ]
    store = apply(
        spark,
        warehouse,
        [
            make_employee(employee_id)
            for employee_id in ("updated", "uploaded", "wrong", "gone")
        ],
        requests,
    )
    original_processed_at = datetime(2023, 1, 1)
    as_of = SETTINGS.as_of.replace(tzinfo=None)
    assert values(
        store.employees.read(),
        "employee_id",
        "location",
        "job_title",
        "status",
        "processed_at",
    ) == [
        ("gone", "North", "Clerk", "INACTIVE", as_of),
        ("updated", "South", "Lead", "ACTIVE", as_of),
        ("uploaded", "North", None, "ACTIVE", as_of),
        ("wrong", "North", "Clerk", "ACTIVE", original_processed_at),
    ]
    assert set(values(store.employees.read(), "department", "hire_date")) == {
        ("D1", date(2020, 1, 1))
    }
    assert values(store.transfers.read(), "employee_id", "applied") == [
        ("wrong", False)
    ]
    assert (
        "reason" not in store.transfers.read().columns + store.outcomes.read().columns
    )
    assert values(store.errors.read(), "request_no", "outcome", "message") == [
        (3, "NOT_APPLIED", "employee_id: is no active member of from_dept"),
        (5, "NOT_FOUND", "employee_id: is no active employee"),
        (6, "NOT_FOUND", "employee_id: is not known"),
        (7, "REJECTED", "first_name: is required"),
        (8, "INVALID", "request_type: is not known"),
    ]


@pytest.mark.parametrize(
    "cuts", [(6000,), (40, 41, 6000)], ids=["at-once", "in-three-runs"]
)
def test_random_requests_with_key_skew_match_sequential_replay(
    spark, tmp_path, warehouse, many_slices, cuts
):
    rng = random.Random(11)
    employee_ids = ["hot"] * 14 + ["e1", "e2", "e3", "new1", "new2", None]
    departments = ("D1", "D2", "D3")
    requests = [
        make_request(
            rng.choices(REQUEST_TYPES, [1, 3, 2, 9, 2])[0],
            rng.choice(employee_ids),
            **PERSON,
        )
        | {
            "first_name": rng.choice([f"First{n}"] * 8 + ["", None]),
            "salary": Decimal(n * 700),
            "status": rng.choice([None, None, "ACTIVE", "active"]),
            "department": rng.choice([*departments, None]),
            "from_dept": rng.choice(departments),
            "to_dept": rng.choice(departments),
        }
        for n in range(300)
    ]
    employees = [
        make_employee("hot"),
        make_employee("e1", status=None),
        make_employee("e2", department=None),
        make_employee("idle"),
    ]
    archive = write_archive(tmp_path, employees=employees, employee_requests=requests)
    employees_df = Archive(spark, archive).table("employees")
    requests_df = Archive(spark, archive).table("employee_requests")
    for max_request_no in cuts:
        store = apply_requests(
            employees_df,
            requests_df.filter(requests_df.request_no <= max_request_no),
            warehouse,
            SETTINGS,
        )

    columns = ", ".join([*EMPLOYEE_COLUMNS, *changes.PROVENANCE])
    assert_matches_sql(
        store.employees.read().drop("processed_at"),
        sql.replay(f"SELECT {columns} FROM staff"),
        archive,
    )
    outcomes_df = store.outcomes.read().select("request_no", "outcome")
    assert_matches_sql(
        outcomes_df, sql.replay("SELECT request_no, outcome FROM answers"), archive
    )


def test_error_table_contains_exactly_the_unapplied_requests(spark, sample_archive):
    errors_df = queries.refused_employee_requests(spark, sample_archive)
    expected_sql = """
        SELECT request_no, request_type, batch_reference, employee_id, outcome FROM answers
        WHERE outcome IN ('INVALID', 'REJECTED', 'NOT_FOUND', 'NOT_APPLIED')"""
    assert_matches_sql(
        errors_df.drop("message"), sql.replay(expected_sql), sample_archive
    )
    assert all(values(errors_df, "message"))


def test_retry_after_failure_is_idempotent(spark, warehouse, monkeypatch):
    # The first transfer would succeed if the requests were applied twice.
    requests = [
        make_request("TRANSFER", "e", from_dept="D2", to_dept="D3"),
        make_request("TRANSFER", "e", from_dept="D1", to_dept="D2"),
        make_request("CREATE", "ignored", **PERSON, status="INACTIVE"),
    ]

    def simulate_failure(*_args):
        raise OSError("stopped before the employee table was written")

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(changes, "apply_resolved", simulate_failure)
        apply(spark, warehouse, [make_employee("e")], requests)
    assert values(StaffStore(warehouse, SETTINGS).employees.read(), "department") == [
        "D1"
    ]

    store = apply(spark, warehouse, [make_employee("e")], requests)
    stored_rows = values(store.employees.read(), "created_by", "department", "status")
    assert stored_rows == [(None, "D2", "ACTIVE"), (3, "D1", "ACTIVE")]
    assert values(store.transfers.read(), "request_no", "applied") == [
        (1, False),
        (2, True),
    ]


def test_employee_page_includes_pagination_metadata(spark):
    employees_df = table(
        spark,
        "employees",
        [make_employee(f"e{n:02d}", salary=Decimal(n)) for n in range(51)],
    )
    last_page = collect_single_row(directory.employee_page(employees_df, "D1", page=2))
    assert [row.employee_id for row in last_page["content"]] == ["e00"]
    assert (
        last_page["total_elements"],
        last_page["total_pages"],
        last_page["is_last"],
    ) == (51, 3, True)
    empty_page = collect_single_row(directory.employee_page(employees_df, None))
    assert (
        empty_page["content"],
        empty_page["total_pages"],
        empty_page["is_last"],
    ) == ([], 0, True)


def test_search_ignores_case_but_not_accents_and_lookup_ignores_status(spark):
    names_by_id = {"a": "ÉLORA Vane", "b": "Elora Vane", "c": "Back\\slash"}
    rows = [
        make_employee(employee_id, full_name=name)
        for employee_id, name in names_by_id.items()
    ]
    employees_df = table(
        spark,
        "employees",
        [*rows, make_employee("d", full_name="Élora Left", status="INACTIVE")],
    )
    assert values(
        directory.search_employees(employees_df, "él_ra%ne"), "employee_id"
    ) == ["a"]
    assert values(directory.search_employees(employees_df, "k\\s"), "employee_id") == [
        "c"
    ]
    assert values(directory.lookup_employee(employees_df, "d"), "status") == [
        "INACTIVE"
    ]


def test_salary_stats_round_half_up_and_headcount_includes_unpaid_employees(
    spark, warehouse
):
    department_salaries = (
        ("D1", Decimal("0.01")),
        ("D1", Decimal("0.02")),
        ("D1", None),
        (None, Decimal(0)),
    )
    employees_df = table(
        spark,
        "employees",
        [
            make_employee("e", department=dept, salary=salary)
            for dept, salary in department_salaries
        ],
    )
    summary = collect_single_row(
        reports.refresh_reports(
            warehouse, employees_df, table(spark, "departments", [])
        )
    )
    paid_dept, unpaid_dept = summary["departments"]
    assert (
        paid_dept.avg_salary,
        paid_dept.median_salary,
        unpaid_dept.avg_salary_pct_of_max,
    ) == (Decimal("0.02"),) * 2 + (None,)
    assert tuple(summary["totals"]) == (4, Decimal("0.03"), Decimal("0.01"), 2, 1)
