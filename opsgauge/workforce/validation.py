"""Request validation and normalization that do not depend on the employee table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.settings import Settings
from opsgauge.workforce.model import (
    ACTIVE,
    BATCH,
    CREATE,
    REQUEST_TYPES,
    TRANSFER,
    UPDATE,
)

VALIDATED_TYPES = (CREATE, UPDATE, TRANSFER)

_BLANK = "must not be blank"
_MISSING = "is required"
_NEGATIVE = "must not be negative"
_UNKNOWN = "is not known"

# Each rule is (field, message, applicable request types), sorted by field. Bulk uploads have looser validation.
_RULES = (
    ("department", _BLANK, (CREATE, UPDATE)),
    ("employee_id", _BLANK, (TRANSFER,)),
    ("first_name", _BLANK, (CREATE, UPDATE)),
    ("first_name", _MISSING, (BATCH,)),
    ("from_dept", _BLANK, (TRANSFER,)),
    ("hire_date", _MISSING, (CREATE, UPDATE)),
    ("job_title", _BLANK, (CREATE, UPDATE)),
    ("last_name", _BLANK, (CREATE, UPDATE)),
    ("location", _BLANK, (CREATE, UPDATE)),
    ("salary", _MISSING, (CREATE, UPDATE, BATCH)),
    ("salary", _NEGATIVE, (CREATE, UPDATE)),
    ("to_dept", _BLANK, (TRANSFER,)),
)

_FAILURE_PREDICATES = {
    _BLANK: lambda value: value.isNull() | ~value.rlike(r"[^\x00-\x20]"),
    _MISSING: lambda value: value.isNull(),
    _NEGATIVE: lambda value: value < 0,
}


def validate_changes(requests: DataFrame) -> DataFrame:
    """Add an ``errors`` array with one (field, message) struct per failed rule, empty for valid requests."""
    request_type = F.col("request_type")
    errors = [
        _error_when(
            request_type.isin(*types) & _FAILURE_PREDICATES[message](F.col(field)),
            field,
            message,
        )
        for field, message, types in _RULES
    ]
    unknown_type_error = _error_when(
        request_type.isNull() | ~request_type.isin(*REQUEST_TYPES),
        "request_type",
        _UNKNOWN,
    )
    return requests.withColumn(
        "errors", F.array_compact(F.array(*errors, unknown_type_error))
    )


def format_error_messages() -> Column:
    """Format a validated request's errors as a string, such as ``salary: is required``."""
    return F.array_join(
        F.transform(
            "errors", lambda error: F.concat_ws(": ", error["field"], error["message"])
        ),
        "; ",
    )


def build_validation_report(requests: DataFrame) -> DataFrame:
    """Report the validity, failed fields and error messages of each create, update and transfer request."""
    return validate_changes(
        requests.filter(F.col("request_type").isin(*VALIDATED_TYPES))
    ).select(
        "request_no",
        "request_type",
        (F.size("errors") == 0).alias("is_valid"),
        F.size("errors").alias("error_count"),
        F.array_join("errors.field", ",").alias("failed_fields"),
        format_error_messages().alias("messages"),
    )


def normalize_employees(df: DataFrame, settings: Settings) -> DataFrame:
    """Fill in a missing full name and status, and derive the salary band."""
    return df.withColumns(
        {
            "full_name": F.coalesce(
                "full_name", F.concat_ws(" ", "first_name", "last_name")
            ),
            "status": F.coalesce("status", F.lit(ACTIVE)),
            "salary_band": settings.salary_band("salary"),
        }
    )


def _error_when(condition: Column, field: str, message: str) -> Column:
    return F.when(
        condition,
        F.struct(F.lit(field).alias("field"), F.lit(message).alias("message")),
    )
