"""DuckDB SQL for the workforce jobs and reports. Each employee's requests are replayed sequentially."""

from opsgauge.functions.sql import count_where, with_rank, ratio, union

_EMPLOYEE_COLUMNS = """employee_id, first_name, last_name, full_name, department, job_title, salary, salary_band, hire_date,
    location, status"""


def _field_name_if_blank(field: str) -> str:
    return rf"if(regexp_full_match(coalesce({field}, ''), '[\x00-\x20]*'), '{field}', NULL)"


_FAILED_FIELDS = f"""CASE
    WHEN request_type IN ('CREATE', 'UPDATE') THEN concat_ws(',',
        {_field_name_if_blank("department")}, {_field_name_if_blank("first_name")}, if(hire_date IS NULL, 'hire_date', NULL), {_field_name_if_blank("job_title")},
        {_field_name_if_blank("last_name")}, {_field_name_if_blank("location")}, if(salary >= 0, NULL, 'salary'))
    WHEN request_type = 'TRANSFER' THEN concat_ws(',',
        {_field_name_if_blank("employee_id")}, {_field_name_if_blank("from_dept")}, {_field_name_if_blank("to_dept")})
    END"""

VALIDATE_EMPLOYEE_REQUESTS = f"""
SELECT request_no, request_type, {_FAILED_FIELDS} AS failed_fields, failed_fields = '' AS is_valid,
    if(is_valid, 0, len(string_split(failed_fields, ',')))::INTEGER AS error_count
FROM employee_requests WHERE request_type IN ('CREATE', 'UPDATE', 'TRANSFER')"""


def replay(
    result_query: str,
    request_type: str | None = None,
    inserting: str = "'CREATE', 'BATCH'",
) -> str:
    """Build SQL to replay requests (all or one type), then query ``staff`` (final state) and ``answers`` (outcomes)."""
    return f"""
    WITH RECURSIVE checked AS (
        SELECT * REPLACE (coalesce(full_name, concat_ws(' ', first_name, last_name)) AS full_name),
            CASE WHEN request_type NOT IN ('CREATE', 'UPDATE', 'DEACTIVATE', 'TRANSFER', 'BATCH') THEN 'INVALID'
                WHEN {_FAILED_FIELDS} <> '' THEN 'INVALID'
                WHEN request_type = 'BATCH' AND (first_name IS NULL OR salary IS NULL) THEN 'REJECTED'
                WHEN request_type NOT IN ('CREATE', 'BATCH') AND employee_id IS NULL THEN 'NOT_FOUND' END AS refusal,
            request_type = 'CREATE' OR employee_id IS NULL AS is_new,
            if(is_new, 'N' || left(sha256(request_no || '/' || received_at), 32), employee_id) AS target,
            if(is_new, 'ACTIVE', coalesce(status, 'ACTIVE')) AS new_status,
            CASE WHEN salary < 50000 THEN 'BAND_1_ENTRY' WHEN salary < 80000 THEN 'BAND_2_MID'
                WHEN salary < 120000 THEN 'BAND_3_SENIOR' WHEN salary < 180000 THEN 'BAND_4_LEAD'
                ELSE 'BAND_5_EXEC' END AS salary_band
        FROM employee_requests {f"WHERE request_type = '{request_type}'" if request_type else ""}),
    queued AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY target ORDER BY request_no) AS turn
        FROM checked WHERE refusal IS NULL),
    states AS (
        SELECT 0::BIGINT AS turn, NULL::BIGINT AS request_no, NULL::VARCHAR AS outcome,
            stored.employee_id IS NOT NULL AS known, NULL::BIGINT AS created_by, NULL::BIGINT AS last_request,
            {_EMPLOYEE_COLUMNS}
        FROM employees AS stored FULL JOIN (SELECT DISTINCT target AS employee_id FROM queued) USING (employee_id)
        UNION ALL
        SELECT r.turn, r.request_no, did, s.known OR inserts, if(inserts AND r.is_new, r.request_no, s.created_by),
            if(did LIKE 'NOT%', s.last_request, r.request_no), s.employee_id,
            if(renames, r.first_name, s.first_name), if(renames, r.last_name, s.last_name),
            if(renames, r.full_name, s.full_name),
            CASE did WHEN 'INSERTED' THEN r.department WHEN 'TRANSFERRED' THEN r.to_dept ELSE s.department END,
            if(writes, r.job_title, s.job_title), if(writes, r.salary, s.salary),
            if(writes, r.salary_band, s.salary_band), if(inserts, r.hire_date, s.hire_date),
            if(renames, r.location, s.location),
            CASE WHEN writes THEN r.new_status WHEN did = 'DEACTIVATED' THEN 'INACTIVE' ELSE s.status END
        FROM (
            SELECT s, r,
                CASE WHEN r.request_type = 'TRANSFER'
                        THEN if(s.status = 'ACTIVE' AND s.department = r.from_dept, 'TRANSFERRED', 'NOT_APPLIED')
                    WHEN r.request_type = 'DEACTIVATE' THEN if(s.status = 'ACTIVE', 'DEACTIVATED', 'NOT_FOUND')
                    WHEN s.known THEN 'UPDATED'
                    ELSE if(r.request_type IN ({inserting}), 'INSERTED', 'NOT_FOUND') END AS did,
                did = 'INSERTED' AS inserts, did IN ('INSERTED', 'UPDATED') AS writes,
                inserts OR (writes AND r.request_type = 'UPDATE') AS renames
            FROM states AS s JOIN queued AS r ON r.target = s.employee_id AND r.turn = s.turn + 1)),
    staff AS (SELECT * FROM states WHERE known QUALIFY turn = max(turn) OVER (PARTITION BY employee_id)),
    answers AS (
        SELECT checked.*, coalesce(refusal, outcome) AS outcome FROM checked LEFT JOIN states USING (request_no))
    {result_query}"""


_EMPLOYEES_BY_ORIGIN = f"""
SELECT if(created_by IS NULL, employee_id, NULL) AS given_id, created_by, {_EMPLOYEE_COLUMNS}, last_request FROM staff"""
_EMPLOYEES_BY_ID = f"SELECT {_EMPLOYEE_COLUMNS}, last_request FROM staff"

CREATE_EMPLOYEES = replay(
    f"SELECT * EXCLUDE (last_request) FROM ({_EMPLOYEES_BY_ORIGIN})", "CREATE"
)
UPDATE_EMPLOYEES = replay(_EMPLOYEES_BY_ID, "UPDATE")
MERGE_EMPLOYEES = replay(_EMPLOYEES_BY_ID, "UPDATE", inserting="'UPDATE'")
UPLOAD_EMPLOYEE_BATCHES = replay(_EMPLOYEES_BY_ORIGIN, "BATCH")
APPLY_EMPLOYEE_REQUESTS = replay(_EMPLOYEES_BY_ORIGIN)

DEACTIVATE_EMPLOYEES = replay(
    """
    SELECT employee_id, full_name, department, salary, status, last_request AS deactivated_by,
        turn - if(last_request IS NULL, 0, 1) AS refused_requests
    FROM staff""",
    "DEACTIVATE",
)

TRANSFER_EMPLOYEES = replay(
    """
    SELECT a.request_no, employee_id, from_dept, to_dept, received_at::DATE AS transfer_date,
        a.outcome = 'TRANSFERRED' AS applied, staff.department AS final_department
    FROM answers AS a LEFT JOIN staff USING (employee_id) WHERE a.outcome <> 'INVALID'""",
    "TRANSFER",
)

BATCH_UPLOAD_REPORT = replay(
    f"""
    SELECT batch_reference, count(*) AS submitted, {count_where("outcome = 'INSERTED'")} AS inserted,
        {count_where("outcome = 'UPDATED'")} AS updated, {count_where("outcome = 'REJECTED'")} AS rejected
    FROM answers GROUP BY batch_reference""",
    "BATCH",
)

_ACTIVE_EMPLOYEES = f"SELECT {_EMPLOYEE_COLUMNS} FROM employees WHERE status = 'ACTIVE'"
_TOTAL_PAYROLL = "coalesce(sum(salary), 0)::DECIMAL(28, 2) AS total_payroll"


def _divide_money(amount: str, divisor: str) -> str:
    return f"({ratio(f'100 * ({amount})', f'100 * {divisor}', 2)})::DECIMAL(18, 2)"


_AVG_SALARY = _divide_money("sum(salary)", "count(salary)") + " AS avg_salary"

DEPT_SALARY_SUMMARY = with_rank(
    f"""
    SELECT *, 100 * avg_salary::DOUBLE / nullif(max_salary, 0) AS avg_salary_pct_of_max,
        {_divide_money("total_payroll", "1000000")} AS payroll_millions
    FROM (
        SELECT department, count(*) AS headcount, {_AVG_SALARY}, {_TOTAL_PAYROLL}, max(salary) AS max_salary,
            min(salary) AS min_salary,
            {_divide_money("quantile_disc(salary, 0.5) - quantile_disc(-salary, 0.5)", "2")} AS median_salary
        FROM ({_ACTIVE_EMPLOYEES}) GROUP BY department)
    LEFT JOIN departments USING (department)""",
    "total_payroll DESC, department",
)

LOCATION_HEADCOUNT = with_rank(
    f"""
    SELECT location, count(*) AS headcount, {_AVG_SALARY}, count(DISTINCT department) AS dept_count
    FROM ({_ACTIVE_EMPLOYEES}) GROUP BY location""",
    "headcount DESC, location",
)

SALARY_BAND_DISTRIBUTION = with_rank(
    f"SELECT salary_band, count(*) AS employee_count, {_AVG_SALARY}, {_TOTAL_PAYROLL} FROM ({_ACTIVE_EMPLOYEES}) GROUP BY salary_band",
    "salary_band",
)


def _build_section_query(
    section: str, label_col: str, order_by: str, extra_columns: str = ""
) -> str:
    query = f"""
    SELECT '{section}' AS section, {label_col} AS label, count(*) AS headcount, {_TOTAL_PAYROLL}, {_AVG_SALARY}, {extra_columns}
    FROM staff WHERE status = 'ACTIVE' GROUP BY {label_col}"""
    return with_rank(query, order_by)


REFRESH_STAFF_REPORTS = replay(
    union(
        _build_section_query("department", "department", "total_payroll DESC, label"),
        _build_section_query("location", "location", "headcount DESC, label"),
        _build_section_query("band", "salary_band", "label"),
        f"""
        SELECT 'total' AS section, 1::BIGINT AS rank_no, count(*) AS headcount, {_TOTAL_PAYROLL},
            coalesce({_divide_money("sum(salary)", "count(*)")}, 0) AS avg_salary,
            count(DISTINCT [department]) AS department_count, count(DISTINCT [location]) AS location_count
        FROM staff WHERE status = 'ACTIVE'""",
    )
)

_MEDIAN_SALARY = (
    _divide_money("quantile_disc(salary, 0.5) - quantile_disc(-salary, 0.5)", "2")
    + " AS median_salary"
)

STAFF_SUMMARY_ENTRIES = replay(
    f"""
    SELECT entries.* REPLACE (if(section = 'location', NULL, total_payroll) AS total_payroll), dept_name, division,
        (SELECT count(*) FROM employee_requests) AS requests_seen,
        (SELECT max(request_no) FROM employee_requests) AS last_request
    FROM ({union(
        _build_section_query("department", "department", "total_payroll DESC, label", _MEDIAN_SALARY),
        _build_section_query("location", "location", "headcount DESC, label", "count(DISTINCT department) AS dept_count"),
        _build_section_query("band", "salary_band", "label"),
    )}) AS entries LEFT JOIN departments ON section = 'department' AND label = department"""
)

LOOKUP_EMPLOYEES = f"SELECT {_EMPLOYEE_COLUMNS} FROM employees WHERE employee_id IN (SELECT employee_id FROM employee_requests)"


def _keyword_predicate(keyword: str) -> str:
    return f"(full_name ILIKE '%{keyword}%' OR job_title ILIKE '%{keyword}%')"


_SEARCH_PREDICATES = (
    _keyword_predicate("engineer"),
    _keyword_predicate("an_l%st") + " AND department = 'D01'",
    _keyword_predicate("élor"),
    "location = 'Vantermoor' AND salary_band = 'BAND_3_SENIOR'",
    "true",
)

SEARCH_EMPLOYEES = with_rank(
    union(
        *(
            f"SELECT {search_no} AS search_no, * FROM ({_ACTIVE_EMPLOYEES}) WHERE {predicate}"
            for search_no, predicate in enumerate(_SEARCH_PREDICATES, start=1)
        )
    ),
    "full_name, employee_id",
    "search_no",
    500,
)

EMPLOYEE_PAGES = f"""
SELECT *, (rank_no - 1) // 25 AS page_no, count(*) OVER (PARTITION BY department) AS total_elements,
    (total_elements + 24) // 25 AS total_pages, page_no = total_pages - 1 AS is_last
FROM ({with_rank(_ACTIVE_EMPLOYEES, "salary DESC, employee_id", "department")}) WHERE department IS NOT NULL"""
