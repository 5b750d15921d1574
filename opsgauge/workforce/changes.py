"""Apply an ordered request log to the employee table, using set-based operations with sequential semantics.

A request's outcome depends on the employee's prior state: whether they exist, whether they are active, and
their department. The first two come from running aggregates over earlier requests, the third from the chain of
transfers. Once all outcomes are resolved, each column takes its value from the last request that wrote it. No step
collects all of an employee's requests into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.operators.chains import find_applied_moves
from opsgauge.operators.ordered import running_max, running_min, with_running
from opsgauge.settings import Settings
from opsgauge.workforce import model
from opsgauge.workforce.model import BATCH, CREATE, DEACTIVATE, TRANSFER, UPDATE
from opsgauge.workforce.validation import (
    format_error_messages,
    normalize_employees,
    validate_changes,
)

# The request that generated the employee's id, and the last request that wrote their row.
PROVENANCE = ("created_by", "last_request")


def resolve_requests(
    employees: DataFrame,
    requests: DataFrame,
    settings: Settings,
    updates_insert: bool = False,
) -> DataFrame:
    """Return every request with its validation ``errors``, ``target_id`` and ``outcome``.

    With ``updates_insert``, updates are upserts: an unknown id is inserted instead of resolving to NOT_FOUND.
    """
    request_type = F.col("request_type")
    insert_types = (CREATE, BATCH, UPDATE) if updates_insert else (CREATE, BATCH)
    can_insert = request_type.isin(*insert_types) & F.isnotnull("target_id")
    history = _with_prior_state(
        employees, _with_target_id(requests, settings), can_insert
    )

    transfers = history.filter((request_type == TRANSFER) & F.col("was_active"))
    moves = transfers.select(
        "target_id", "first_department", "from_dept", "to_dept", "request_no"
    )
    applied_moves = find_applied_moves(
        moves.toDF("key", "start", "source", "target", "move_no")
    )

    outcome = (
        F.when(
            F.size("errors") > 0,
            F.when(request_type == BATCH, model.REJECTED).otherwise(model.INVALID),
        )
        .when(
            request_type == TRANSFER,
            F.when(F.isnotnull("move_no"), model.TRANSFERRED).otherwise(
                model.NOT_APPLIED
            ),
        )
        .when(
            request_type == DEACTIVATE,
            F.when(F.col("was_active"), model.DEACTIVATED).otherwise(model.NOT_FOUND),
        )
        .when(F.col("existed"), model.UPDATED)
        .when(can_insert, model.INSERTED)
        .otherwise(model.NOT_FOUND)
    )
    resolved = history.join(
        applied_moves, F.col("request_no") == F.col("move_no"), "left"
    ).withColumn("outcome", outcome)
    return resolved.drop("existed", "was_active", "first_department", "move_no")


def apply_resolved(
    employees: DataFrame, resolved: DataFrame, settings: Settings
) -> DataFrame:
    """Apply resolved requests to the employee table, setting audit columns on changed rows. No row is deleted."""
    outcome = F.col("outcome")
    request_no = F.col("request_no")
    is_insert = outcome == model.INSERTED
    write_conditions = {
        ("hire_date", "created_by"): is_insert,
        ("first_name", "last_name", "full_name", "location"): is_insert
        | (F.col("request_type") == UPDATE),
        ("job_title", "salary", "salary_band"): outcome.isin(
            model.INSERTED, model.UPDATED
        ),
        ("department",): outcome.isin(model.INSERTED, model.TRANSFERRED),
        ("status",): outcome != model.TRANSFERRED,
        ("processed_at", "last_request"): F.lit(True),
    }
    employees = with_provenance(employees)
    writes = resolved.filter(outcome.isin(*model.EFFECTIVE)).withColumns(
        {
            "department": F.when(is_insert, F.col("department")).otherwise(
                F.col("to_dept")
            ),
            "status": F.when(outcome == model.DEACTIVATED, model.INACTIVE).otherwise(
                F.col("status")
            ),
            "created_by": F.when(_needs_new_id(), request_no),
            "last_request": request_no,
            "processed_at": F.lit(settings.as_of.isoformat()).cast(
                employees.schema["processed_at"].dataType
            ),
        }
    )
    last_write_aggs, merged_columns = [], {}
    for columns, condition in write_conditions.items():
        last_write_col = f"last_{columns[0]}_write"
        last_write_aggs.append(
            F.max_by(F.struct(*columns), F.when(condition, request_no)).alias(
                last_write_col
            )
        )
        merged_columns |= {
            name: F.when(F.isnull(last_write_col), F.col(name)).otherwise(
                F.col(last_write_col)[name]
            )
            for name in columns
        }
    changes = writes.groupBy(F.col("target_id").alias("employee_id")).agg(
        *last_write_aggs
    )
    # Add placeholder rows for inserts to allow a left join. A full join would shuffle the table even for a few changes.
    inserted_ids = writes.filter(is_insert).select(
        F.col("target_id").alias("employee_id")
    )
    all_employees = employees.unionByName(inserted_ids, allowMissingColumns=True)
    return (
        all_employees.join(changes, "employee_id", "left")
        .withColumns(merged_columns)
        .select(*employees.columns)
    )


def changed_employees(
    employees: DataFrame, resolved: DataFrame, settings: Settings
) -> DataFrame:
    """Return only the rows of ``apply_resolved`` that a request inserted or updated."""
    changed_ids = resolved.filter(F.col("outcome").isin(*model.EFFECTIVE)).select(
        F.col("target_id").alias("employee_id")
    )
    return apply_resolved(
        employees.join(changed_ids.distinct(), "employee_id", "left_semi"),
        resolved,
        settings,
    )


def merge_employees(
    employees: DataFrame, requests: DataFrame, settings: Settings
) -> DataFrame:
    """Apply requests to the employee table, treating updates as upserts, as in a sync from another system."""
    return apply_resolved(
        employees,
        resolve_requests(employees, requests, settings, updates_insert=True),
        settings,
    )


def with_provenance(employees: DataFrame) -> DataFrame:
    """Add any missing provenance columns as nulls."""
    missing_columns = [name for name in PROVENANCE if name not in employees.columns]
    return employees.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("long"))
    )


def transfer_audit(resolved: DataFrame, settings: Settings) -> DataFrame:
    """Return an audit row for every valid transfer request, whether or not it was applied."""
    return resolved.filter(
        F.col("outcome").isin(model.TRANSFERRED, model.NOT_APPLIED)
    ).select(
        "request_no",
        "employee_id",
        "from_dept",
        "to_dept",
        F.to_date("received_at").alias("transfer_date"),
        (F.col("outcome") == model.TRANSFERRED).alias("applied"),
        F.lit(settings.as_of).alias("processed_at"),
    )


def refused_requests(resolved: DataFrame) -> DataFrame:
    """Return every request that was not applied, with an error message for the requester."""
    outcome = F.col("outcome")
    message = (
        F.when(F.size("errors") > 0, format_error_messages())
        .when(
            outcome == model.NOT_APPLIED,
            "employee_id: is no active member of from_dept",
        )
        .when(F.col("request_type") == DEACTIVATE, "employee_id: is no active employee")
        .otherwise("employee_id: is not known")
    )
    refused = resolved.filter(~outcome.isin(*model.EFFECTIVE))
    return refused.select(
        "request_no",
        "request_type",
        "batch_reference",
        "employee_id",
        "outcome",
        message.alias("message"),
    )


def batch_report(resolved: DataFrame) -> DataFrame:
    """Count the submitted, inserted, updated and rejected rows for each bulk upload."""
    outcomes = (model.INSERTED, model.UPDATED, model.REJECTED)
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome.lower())
        for outcome in outcomes
    ]
    uploads = resolved.filter(F.col("request_type") == BATCH).groupBy("batch_reference")
    return uploads.agg(F.count("*").alias("submitted"), *counts)


def _needs_new_id() -> Column:
    request_type = F.col("request_type")
    return (request_type == CREATE) | (
        (request_type == BATCH) & F.isnull("employee_id")
    )


def _with_target_id(requests: DataFrame, settings: Settings) -> DataFrame:
    """Validate and normalize requests and add ``target_id``. New ids are hashes, so they are stable across retries."""
    new_id = F.concat(
        F.lit("N"),
        F.sha2(F.concat_ws("/", "request_no", "received_at"), 256).substr(1, 32),
    )
    target_id = F.when(
        F.size("errors") == 0,
        F.when(_needs_new_id(), new_id).otherwise(F.col("employee_id")),
    )
    validated = validate_changes(requests.drop("reason"))
    supplied_status = F.when(~_needs_new_id(), F.col("status"))
    return normalize_employees(
        validated.withColumns({"target_id": target_id, "status": supplied_status}),
        settings,
    )


def _with_prior_state(
    employees: DataFrame, requests: DataFrame, can_insert: Column
) -> DataFrame:
    """Add ``existed``, ``was_active`` and ``first_department``, derived from the stored row and earlier requests.

    An update that precedes the employee's insert does not affect the result, because the insert supersedes it.
    """
    stored = employees.select(
        F.col("employee_id").alias("target_id"), "department", "status"
    )
    stored = stored.join(
        requests.select("target_id").distinct(), "target_id", "left_semi"
    )
    request_type = F.col("request_type")
    is_stored = F.isnull("request_no")
    is_active_after = (
        F.col("status").eqNullSafe(model.ACTIVE) & ~request_type.eqNullSafe(DEACTIVATE)
    ).alias("active")
    prior_state_aggs = {
        "origin": running_min(
            F.when(is_stored | can_insert, F.struct("request_no", "department"))
        ),
        "latest": running_max(
            F.when(
                ~request_type.eqNullSafe(TRANSFER),
                F.struct("request_no", is_active_after),
            )
        ),
    }
    timeline = requests.unionByName(stored, allowMissingColumns=True)
    timeline = with_running(
        timeline, ["target_id"], ["request_no"], prior_state_aggs, include_current=False
    )
    existed = F.isnotnull("origin")
    return timeline.filter(~is_stored).select(
        *requests.columns,
        existed.alias("existed"),
        (existed & F.col("latest.active")).alias("was_active"),
        F.col("origin.department").alias("first_department"),
    )
