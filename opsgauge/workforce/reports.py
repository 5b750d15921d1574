"""Headcount and payroll reports for active employees. Monetary values use decimal types throughout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.numbers import total
from opsgauge.operators.documents import build_document, union_all
from opsgauge.operators.groups import join_group_aggregates
from opsgauge.operators.medians import exact_medians
from opsgauge.operators.ordered import RANK, with_row_number
from opsgauge.session import run_concurrently
from opsgauge.sources.warehouse import GOLD, Warehouse
from opsgauge.workforce.model import filter_active_employees

DEPARTMENTS = "dept_salary_summary"
LOCATIONS = "location_headcount"
BANDS = "salary_band_distribution"
SUMMARY_DOCUMENT = "workforce_summary"

_MONEY = "decimal(18,2)"
_PAYROLL = "decimal(28,2)"


def dept_salary_summary(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Aggregate headcount and salary by department, with its name and division, ranked by descending payroll."""
    active_employees = filter_active_employees(employees)
    salary_stats = active_employees.groupBy("department").agg(
        F.count("*").alias("headcount"),
        _average_salary(),
        _total_payroll(),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )
    with_median = join_group_aggregates(
        salary_stats,
        exact_medians(active_employees, "department", "salary"),
        "department",
    )
    summary = with_median.join(departments, "department", "left").select(
        "department",
        "dept_name",
        "division",
        *salary_stats.drop("department").columns,
        F.col("median").cast(_MONEY).alias("median_salary"),
        F.try_divide(F.col("avg_salary") * 100, "max_salary")
        .cast("double")
        .alias("avg_salary_pct_of_max"),
        (F.col("total_payroll") / 1_000_000).cast(_MONEY).alias("payroll_millions"),
    )
    return with_row_number(summary, [F.desc("total_payroll"), "department"])


def location_headcount(employees: DataFrame) -> DataFrame:
    """Compute headcount, average salary and department count by location, ranked by descending headcount."""
    measures = (
        F.count("*").alias("headcount"),
        _average_salary(),
        F.count_distinct("department").alias("dept_count"),
    )
    return with_row_number(
        filter_active_employees(employees).groupBy("location").agg(*measures),
        [F.desc("headcount"), "location"],
    )


def salary_band_distribution(employees: DataFrame) -> DataFrame:
    """Aggregate headcount and salary by stored salary band, ranked in band order."""
    measures = F.count("*").alias("employee_count"), _average_salary(), _total_payroll()
    return with_row_number(
        filter_active_employees(employees).groupBy("salary_band").agg(*measures),
        ["salary_band"],
    )


def compute_workforce_totals(
    by_department: DataFrame, by_location: DataFrame
) -> DataFrame:
    """Compute one row of totals from both reports. The average divides by full headcount, including null salaries."""
    headcount = total("headcount")
    payroll = total("total_payroll").cast(_PAYROLL)
    totals = by_department.agg(
        headcount.alias("headcount"),
        payroll.alias("total_payroll"),
        F.zeroifnull(F.try_divide(payroll, headcount)).cast(_MONEY).alias("avg_salary"),
        F.count("*").alias("department_count"),
    )
    return totals.withColumn("location_count", by_location.agg(F.count("*")).scalar())


def workforce_summary(
    by_department: DataFrame,
    by_location: DataFrame,
    by_band: DataFrame,
    processed_requests: DataFrame,
) -> DataFrame:
    """Build a single-row document with the three reports as ordered arrays, their totals and request progress."""
    sections = {
        "departments": by_department,
        "locations": by_location,
        "bands": by_band,
    }
    progress = processed_requests.agg(
        F.count("*").alias("requests_seen"), F.max("request_no").alias("last_request")
    )
    return build_document(
        sections
        | {
            "totals": compute_workforce_totals(by_department, by_location),
            "progress": progress,
        }
    )


def publish_report_tables(
    warehouse: Warehouse, employees: DataFrame, departments: DataFrame
) -> list[DataFrame]:
    """Overwrite the department, location and band tables, and return them in that order."""
    report_builders = {
        DEPARTMENTS: lambda: dept_salary_summary(employees, departments),
        LOCATIONS: lambda: location_headcount(employees),
        BANDS: lambda: salary_band_distribution(employees),
    }
    return run_concurrently(
        warehouse.spark,
        lambda name: warehouse.publish(name, report_builders[name]()),
        report_builders,
    )


def refresh_reports(
    warehouse: Warehouse,
    employees: DataFrame,
    departments: DataFrame,
    processed_requests: DataFrame | None = None,
    progress: int | None = None,
) -> DataFrame:
    """Overwrite the three report tables and then the summary document, which also counts ``processed_requests``."""
    processed_requests = (
        warehouse.spark.range(0).toDF("request_no")
        if processed_requests is None
        else processed_requests
    )
    report_tables = publish_report_tables(warehouse, employees, departments)
    summary_table = warehouse.table(GOLD, SUMMARY_DOCUMENT)
    summary_table.overwrite(
        workforce_summary(*report_tables, processed_requests), progress=progress
    )
    return summary_table.read()


def flatten_summary_entries(summary: DataFrame) -> DataFrame:
    """Explode the summary's three report arrays into rows with a common schema, including the progress fields."""

    def explode_section(section: str, label_col: str) -> DataFrame:
        exploded = summary.select(
            F.lit(section).alias("section"), "progress", F.inline(f"{section}s")
        )
        return exploded.withColumnsRenamed(
            {label_col: "label", "employee_count": "headcount"}
        )

    sections = (
        explode_section("department", "department"),
        explode_section("location", "location"),
        explode_section("band", "salary_band"),
    )
    measures = "headcount", "avg_salary", "median_salary", "total_payroll", "dept_count"
    entries = union_all(sections, allow_missing_columns=True)
    return entries.select(
        "section", RANK, "label", "dept_name", "division", *measures, "progress.*"
    )


def build_summary_outline(summary: DataFrame, employees: DataFrame) -> DataFrame:
    """Flatten the summary into headcount and salary rows, joining in the payroll that the location report lacks."""

    def project_section(
        df: DataFrame, section: str, label: Column, *extra_columns: str
    ) -> DataFrame:
        key_columns = F.lit(section).alias("section"), RANK, label.alias("label")
        return df.select(
            *key_columns, "headcount", "total_payroll", "avg_salary", *extra_columns
        )

    payroll_by_location = (
        filter_active_employees(employees).groupBy("location").agg(_total_payroll())
    )
    locations = join_group_aggregates(
        summary.select(F.inline("locations")), payroll_by_location, "location"
    )
    bands = summary.select(F.inline("bands")).withColumnRenamed(
        "employee_count", "headcount"
    )
    totals = summary.select("totals.*", F.lit(1).cast("long").alias(RANK))
    sections = (
        project_section(
            summary.select(F.inline("departments")), "department", F.col("department")
        ),
        project_section(locations, "location", F.col("location")),
        project_section(bands, "band", F.col("salary_band")),
        project_section(
            totals, "total", F.lit(None), "department_count", "location_count"
        ),
    )
    return union_all(sections, allow_missing_columns=True)


def _average_salary() -> Column:
    return (
        F.try_divide(F.sum("salary"), F.count("salary"))
        .cast(_MONEY)
        .alias("avg_salary")
    )


def _total_payroll() -> Column:
    return total("salary").cast(_PAYROLL).alias("total_payroll")
