"""Constants and schemas for employees and employee change requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE, INACTIVE = "ACTIVE", "INACTIVE"

# Request types. A BATCH request is one row of a bulk upload.
CREATE, UPDATE, DEACTIVATE, TRANSFER, BATCH = REQUEST_TYPES = (
    "CREATE",
    "UPDATE",
    "DEACTIVATE",
    "TRANSFER",
    "BATCH",
)

# Outcomes of applied requests, followed by outcomes of requests that were not applied.
INSERTED, UPDATED, DEACTIVATED, TRANSFERRED = EFFECTIVE = (
    "INSERTED",
    "UPDATED",
    "DEACTIVATED",
    "TRANSFERRED",
)
INVALID = "INVALID"
REJECTED = "REJECTED"
NOT_FOUND = "NOT_FOUND"
NOT_APPLIED = "NOT_APPLIED"

EMPLOYEE_COLUMNS = (
    "employee_id",
    "first_name",
    "last_name",
    "full_name",
    "department",
    "job_title",
    "salary",
    "salary_band",
    "hire_date",
    "location",
    "status",
)

# ``request_no`` is unique and defines the order in which requests are applied.
REQUEST_SCHEMA = """request_no bigint, received_at timestamp_ntz, request_type string, batch_reference string,
    employee_id string, first_name string, last_name string, full_name string, department string, job_title string,
    salary decimal(18,2), hire_date date, location string, status string, from_dept string, to_dept string,
    reason string"""


def filter_active_employees(employees: DataFrame) -> DataFrame:
    """Return the active employees, which are the input to reports and searches."""
    return employees.filter(F.col("status") == ACTIVE).select(*EMPLOYEE_COLUMNS)
