"""Storage for the employee table and its outcome, transfer and error logs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.session import run_concurrently, temporary_scratch
from opsgauge.settings import Settings
from opsgauge.sources.increments import (
    REVISION,
    KeyedTable,
    append_by_day,
    with_revision,
)
from opsgauge.sources.tables import Table
from opsgauge.sources.warehouse import GOLD, SILVER, Warehouse
from opsgauge.workforce import changes, reports

# The logs are partitioned by the date of the run that wrote them.
LOGGED_ON = "logged_on"


class StaffStore:
    """Employee store that applies each request exactly once, even if a run is interrupted.

    A run first commits its requests and their outcomes to ``request_outcomes``. The employee table, transfer
    audit, error table and reports are then updated from that log, and each tracks its own checkpoint.
    """

    def __init__(self, warehouse: Warehouse, settings: Settings):
        self.warehouse = warehouse
        self.settings = settings
        self.employees = KeyedTable(warehouse.table(SILVER, "employees"), "employee_id")
        self.outcomes = warehouse.table(SILVER, "request_outcomes")
        self.transfers = warehouse.table(SILVER, "department_transfers")
        self.errors = warehouse.table(SILVER, "request_errors")

    def start_from(self, employees: DataFrame) -> None:
        """Initialize the employee table if it does not exist."""
        if not self.employees.table.exists():
            self.employees.upsert(changes.with_provenance(employees))

    def apply(self, requests: DataFrame) -> None:
        """Apply requests in ``request_no`` order, skipping those processed by an earlier run."""
        with temporary_scratch(self.warehouse.spark):
            if self.outcomes.exists():
                self._follow_outcomes()
                # Request numbers mostly increase, so this lower bound lets the scan skip nearly all of the log.
                min_request_no = requests.agg(F.min("request_no")).scalar()
                processed_requests = self.outcomes.read().filter(
                    F.col("request_no") >= min_request_no
                )
                requests = requests.join(
                    processed_requests.select("request_no"), "request_no", "left_anti"
                )
            resolved = changes.resolve_requests(
                self.employees.read(), requests, self.settings
            )
            self._log(self.outcomes, with_revision(resolved, self.outcomes))
            self._follow_outcomes()

    def refresh_reports(self, departments: DataFrame) -> DataFrame:
        """Refresh the three report tables and the summary document to the latest commit, and return the document."""
        spark = self.warehouse.spark
        summary_table = self.warehouse.table(GOLD, reports.SUMMARY_DOCUMENT)
        latest_commit = self.outcomes.version().number
        if not summary_table.has_reached(latest_commit):
            with temporary_scratch(spark):
                if latest_commit:
                    self._follow_outcomes()
                processed_requests = self.outcomes.read() if latest_commit else None
                reports.refresh_reports(
                    self.warehouse,
                    self.employees.read(),
                    departments,
                    processed_requests,
                    latest_commit,
                )
        return summary_table.read()

    def _log(self, table: Table, df: DataFrame, progress: int | None = None) -> None:
        append_by_day(
            table,
            df.withColumn(LOGGED_ON, F.lit(self.settings.today)),
            LOGGED_ON,
            progress,
        )

    def _follow_outcomes(self) -> None:
        log_version = self.outcomes.version()

        def upsert_employees(resolved: DataFrame) -> None:
            self.employees.upsert(
                changes.changed_employees(
                    self.employees.read(), resolved, self.settings
                ),
                log_version.number,
            )

        def append_transfers(resolved: DataFrame) -> None:
            self._log(
                self.transfers,
                changes.transfer_audit(resolved, self.settings),
                log_version.number,
            )

        def append_errors(resolved: DataFrame) -> None:
            self._log(
                self.errors, changes.refused_requests(resolved), log_version.number
            )

        def sync_sink(sink: tuple[Table, Callable[[DataFrame], None]]) -> None:
            table, write = sink
            checkpoint = table.version().progress
            if checkpoint < log_version.number:
                write(
                    self.outcomes.read(log_version.days_after(checkpoint)).filter(
                        F.col(REVISION) > checkpoint
                    )
                )

        log_sinks = (self.transfers, append_transfers), (self.errors, append_errors)
        run_concurrently(
            self.warehouse.spark,
            sync_sink,
            [(self.employees.table, upsert_employees), *log_sinks],
        )


def apply_requests(
    employees: DataFrame, requests: DataFrame, warehouse: Warehouse, settings: Settings
) -> StaffStore:
    """Apply a request log to the warehouse's employee table, initializing it from ``employees`` if needed."""
    store = StaffStore(warehouse, settings)
    store.start_from(employees)
    store.apply(requests)
    return store
