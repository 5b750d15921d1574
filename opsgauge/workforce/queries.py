"""Workforce jobs and reports over an archive's employees, departments and full request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsgauge.operators.documents import union_all
from opsgauge.operators.paging import where_equal
from opsgauge.sources.archive import ARCHIVE_SETTINGS, Archive
from opsgauge.sources.warehouse import Warehouse
from opsgauge.workforce import changes, directory, model, reports
from opsgauge.workforce.store import LOGGED_ON, StaffStore, apply_requests
from opsgauge.workforce.validation import build_validation_report

SAVED_SEARCHES = (
    {"keyword": "engineer"},
    {"keyword": "an_l%st", "department": "D01"},
    {"keyword": "élor"},
    {"location": "Vantermoor", "salary_band": "BAND_3_SENIOR"},
    {},
)


def validate_employee_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Validate create, update and transfer requests. Only the published report includes the error messages."""
    report = build_validation_report(Archive(spark, archive).table("employee_requests"))
    return (
        Warehouse.scratch(spark).publish("request_validation", report).drop("messages")
    )


def create_employees(spark: SparkSession, archive: str) -> DataFrame:
    """Apply the create requests and return the stored employee table."""
    return _key_by_origin(
        _apply_requests_of_type(spark, archive, model.CREATE).employees.read()
    ).drop("last_request")


def update_employees(spark: SparkSession, archive: str) -> DataFrame:
    """Apply the update requests and return the stored employee table. Department and hire date never change."""
    return (
        _apply_requests_of_type(spark, archive, model.UPDATE)
        .employees.read()
        .select(*model.EMPLOYEE_COLUMNS, "last_request")
    )


def merge_employees(spark: SparkSession, archive: str) -> DataFrame:
    """Apply the update requests as upserts and return the resulting employee table."""
    employees = Archive(spark, archive).table("employees")
    updates = _read_requests(spark, archive, model.UPDATE)
    merged = changes.merge_employees(employees, updates, ARCHIVE_SETTINGS)
    return merged.select(*model.EMPLOYEE_COLUMNS, "last_request")


def deactivate_employees(spark: SparkSession, archive: str) -> DataFrame:
    """Apply deactivations and return each employee with any successful request and the count of refused requests."""
    store = _apply_requests_of_type(spark, archive, model.DEACTIVATE)
    succeeded = F.col("outcome") == model.DEACTIVATED
    refused_counts = (
        store.outcomes.read()
        .groupBy("employee_id")
        .agg(F.count_if(~succeeded).alias("refused"))
    )
    return (
        store.employees.read()
        .join(refused_counts, "employee_id", "left")
        .select(
            "employee_id",
            "full_name",
            "department",
            "salary",
            "status",
            F.col("last_request").alias("deactivated_by"),
            F.zeroifnull("refused").alias("refused_requests"),
        )
    )


def transfer_employees(spark: SparkSession, archive: str) -> DataFrame:
    """Apply the transfer requests and return the stored audit log with each employee's final department."""
    store = _apply_requests_of_type(spark, archive, model.TRANSFER)
    audit = store.transfers.read().drop("processed_at", LOGGED_ON)
    final_departments = store.employees.read().select(
        "employee_id", F.col("department").alias("final_department")
    )
    return audit.join(final_departments, "employee_id", "left").select(
        *audit.columns, "final_department"
    )


def upload_employee_batches(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert the bulk uploads and return the stored employee table. Updates change only title, salary and status."""
    return _key_by_origin(
        _apply_requests_of_type(spark, archive, model.BATCH).employees.read()
    )


def batch_upload_report(spark: SparkSession, archive: str) -> DataFrame:
    """Count the submitted, inserted, updated and rejected rows for each bulk upload."""
    return changes.batch_report(
        _apply_requests_of_type(spark, archive, model.BATCH).outcomes.read()
    )


def apply_employee_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Apply the full request log and return the stored employee table."""
    return _key_by_origin(_apply_requests_of_type(spark, archive).employees.read())


def refused_employee_requests(spark: SparkSession, archive: str) -> DataFrame:
    """Apply the full request log and return the stored error table of refused requests and their reasons."""
    return _apply_requests_of_type(spark, archive).errors.read().drop(LOGGED_ON)


def refresh_staff_reports(spark: SparkSession, archive: str) -> DataFrame:
    """Commit the full request log, rebuild the reports and summary document, and return the summary outline."""
    store = _apply_requests_of_type(spark, archive)
    summary = store.refresh_reports(Archive(spark, archive).table("departments"))
    return reports.build_summary_outline(summary, store.employees.read())


def dept_salary_summary(spark: SparkSession, archive: str) -> DataFrame:
    """Publish and return the headcount and salary report by department."""
    tables = Archive(spark, archive)
    report = reports.dept_salary_summary(
        tables.table("employees"), tables.table("departments")
    )
    return Warehouse.scratch(spark).publish(reports.DEPARTMENTS, report)


def location_headcount(spark: SparkSession, archive: str) -> DataFrame:
    """Publish and return the headcount and salary report by location."""
    report = reports.location_headcount(Archive(spark, archive).table("employees"))
    return Warehouse.scratch(spark).publish(reports.LOCATIONS, report)


def salary_band_distribution(spark: SparkSession, archive: str) -> DataFrame:
    """Publish and return the headcount and salary report by salary band."""
    report = reports.salary_band_distribution(
        Archive(spark, archive).table("employees")
    )
    return Warehouse.scratch(spark).publish(reports.BANDS, report)


def lookup_employees(spark: SparkSession, archive: str) -> DataFrame:
    """Return every employee referenced by a request."""
    return directory.lookup_employees(
        Archive(spark, archive).table("employees"), _read_requests(spark, archive)
    )


def search_employees(spark: SparkSession, archive: str) -> DataFrame:
    """Return the results of the saved directory searches, tagged with a 1-based ``search_no``."""
    employees = Archive(spark, archive).table("employees")
    return union_all(
        directory.search_employees(employees, **filters).select(
            F.lit(search_no).alias("search_no"), "*"
        )
        for search_no, filters in enumerate(SAVED_SEARCHES, start=1)
    )


def employee_pages(spark: SparkSession, archive: str) -> DataFrame:
    """Paginate every department's active employees, highest salary first."""
    return directory.employee_pages(Archive(spark, archive).table("employees"))


def _read_requests(
    spark: SparkSession, archive: str, request_type: str | None = None
) -> DataFrame:
    return where_equal(
        Archive(spark, archive).table("employee_requests"), request_type=request_type
    )


def _apply_requests_of_type(
    spark: SparkSession, archive: str, request_type: str | None = None
) -> StaffStore:
    employees = Archive(spark, archive).table("employees")
    requests = _read_requests(spark, archive, request_type)
    return apply_requests(
        employees, requests, Warehouse.scratch(spark), ARCHIVE_SETTINGS
    )


def _key_by_origin(employees: DataFrame) -> DataFrame:
    """Key employees by their externally supplied id or, for generated ids, by the request that created them."""
    given_id = F.when(F.isnull("created_by"), F.col("employee_id")).alias("given_id")
    return employees.select(
        given_id, "created_by", *model.EMPLOYEE_COLUMNS, "last_request"
    )
