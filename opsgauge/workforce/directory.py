"""Employee directory queries: lookup by id, keyword search and pagination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.operators.documents import build_document
from opsgauge.operators.ordered import RANK, with_row_number_per_key, top_n
from opsgauge.operators.paging import get_page, page_number, where_equal
from opsgauge.workforce.model import EMPLOYEE_COLUMNS, filter_active_employees

PAGE_SIZE = 25


def lookup_employee(employees: DataFrame, employee_id: str) -> DataFrame:
    """Return the employee with the given id regardless of status, or no rows if the id is unknown."""
    return employees.filter(F.col("employee_id") == employee_id).select(
        *EMPLOYEE_COLUMNS
    )


def lookup_employees(employees: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the employees whose ``employee_id`` appears in ``ids``, ignoring duplicates in ``ids``."""
    return employees.join(
        ids.select("employee_id").distinct(), "employee_id", "left_semi"
    ).select(*EMPLOYEE_COLUMNS)


def search_employees(
    employees: DataFrame,
    keyword: str | None = None,
    department: str | None = None,
    location: str | None = None,
    salary_band: str | None = None,
    limit: int = 500,
) -> DataFrame:
    """Return the first ``limit`` active employees, ordered by name, that match all given filters.

    The keyword is a case-insensitive substring match on name or job title, with ``_`` and ``%`` as LIKE wildcards.
    """
    matches = where_equal(
        filter_active_employees(employees),
        department=department,
        location=location,
        salary_band=salary_band,
    )
    if keyword is not None:
        pattern = "%" + keyword.replace("\\", "\\\\") + "%"
        matches = matches.filter(
            F.col("full_name").ilike(pattern) | F.col("job_title").ilike(pattern)
        )
    return top_n(matches, ["full_name", "employee_id"], limit)


def employee_page(
    employees: DataFrame,
    department: str | None,
    page: int = 0,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of a department's active employees, highest salary first, as a row of ``content`` and totals.

    A page past the end has no content. A null department matches no employees.
    """
    active_employees = filter_active_employees(employees).filter(
        F.col("department") == F.lit(department)
    )
    total_count = active_employees.agg(F.count("*").alias("total_elements"))
    document = build_document(
        {
            "content": get_page(
                active_employees, _salary_desc_order(), page, page_size
            ),
            "count": total_count,
        }
    )
    page_metadata = (
        F.lit(page).cast("long").alias("page_no"),
        F.lit(page_size).alias("page_size"),
        "count.total_elements",
    )
    return _with_page_totals(document.select("content", *page_metadata), page_size)


def employee_pages(employees: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate every department's active employees for export, returning one row per employee."""
    active_employees = filter_active_employees(employees).dropna(subset="department")
    ranked = with_row_number_per_key(
        active_employees, "department", _salary_desc_order(), "total_elements"
    )
    return _with_page_totals(
        ranked.select(
            *EMPLOYEE_COLUMNS, RANK, page_number(page_size), "total_elements"
        ),
        page_size,
    )


def _salary_desc_order() -> list[Column]:
    return [F.desc("salary"), F.col("employee_id")]


def _with_page_totals(df: DataFrame, page_size: int) -> DataFrame:
    total_pages = F.ceil(F.col("total_elements") / page_size)
    return df.withColumns(
        {"total_pages": total_pages, "is_last": F.col("page_no") >= total_pages - 1}
    )
