"""Apply employee requests as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from opsgauge.session import materialize
from opsgauge.streaming.runner import FileStream
from opsgauge.workforce.model import REQUEST_SCHEMA
from opsgauge.workforce.store import StaffStore


def start_employee_request_stream(
    stream: FileStream, employees: DataFrame, departments: DataFrame
) -> StreamingQuery:
    """Commit each micro-batch to the employee table, record each request's outcome and refresh the staff reports.

    ``employees`` is the initial snapshot. Batches are applied sequentially, each in ``request_no`` order, and
    replayed or redelivered requests are processed only once. The summary document is also refreshed at startup,
    so it is up to date before the first request arrives.
    """
    initial_store = StaffStore(stream.warehouse, stream.settings)
    initial_store.start_from(employees)
    initial_store.refresh_reports(departments)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        store = StaffStore(stream.warehouse, stream.batch_settings())
        store.apply(
            materialize(batch_df.dropDuplicates(["request_no"]), stream.warehouse.spark)
        )
        store.refresh_reports(departments)

    return stream.start("employee_requests", stream.read(REQUEST_SCHEMA), process_batch)
