"""Dashboard queries for issues. Any issue with a status other than RESOLVED counts as open in this module."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.dashboard.scope import filter_current_snapshot
from opsgauge.functions.numbers import percent, safe_divide
from opsgauge.functions.times import utc_date
from opsgauge.gold.issues import recent_issues
from opsgauge.operators.ordered import RANK, with_row_number, top_n
from opsgauge.settings import Settings

PRIORITIES = ("P1", "P2", "P3", "P4")
TOP_PATTERNS = 5


def issue_kpis(
    issues: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate recent issues into open counts by priority, today's resolved count, MTTR and SLA breach rate."""
    is_open = ~_is_resolved()
    return (
        recent_issues(issues, settings)
        .groupBy(*by)
        .agg(
            *(
                F.count_if(is_open & (F.col("severity") == p)).alias(
                    f"{p.lower()}_open"
                )
                for p in PRIORITIES
            ),
            F.count_if(is_open).alias("total_open"),
            F.count_if(
                _is_resolved() & (utc_date("resolved_at") == settings.today)
            ).alias("resolved_today"),
            _mean_repair_hours().alias("avg_mttr_hours"),
            percent(F.count_if("sla_breached"), F.count("*"), 1).alias(
                "sla_breach_rate"
            ),
        )
    )


def issues_by_category(issues: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate recent issues by category, ranked by descending open count."""
    aggs = (
        F.count_if(~_is_resolved()).alias("open_count"),
        F.count_if(_is_resolved()).alias("resolved_count"),
        _mean_repair_hours().alias("avg_mttr"),
    )
    categories = recent_issues(issues, settings).groupBy("category").agg(*aggs)
    return with_row_number(categories, [F.desc("open_count"), "category"])


def recurring_issue_trends(
    issues: DataFrame, settings: Settings, limit: int = TOP_PATTERNS
) -> DataFrame:
    """Return the top categories by count of recent recurring issues. The trend label reflects volume, not slope."""
    recurring = recent_issues(issues, settings).filter("is_recurring")
    categories = recurring.groupBy("category").agg(F.count("*").alias("occurrences"))
    return top_n(categories, [F.desc("occurrences"), "category"], limit).select(
        RANK,
        F.col("category").alias("pattern"),
        "occurrences",
        F.col("category").alias("affected_component"),
        settings.issue_trend("occurrences").alias("trend"),
    )


def critical_open_issues(
    issues: DataFrame, settings: Settings, limit: int = 10
) -> DataFrame:
    """Return the most urgent open issues regardless of age, oldest first within each priority."""
    urgent = issues.filter(
        F.col("severity").isin(*settings.urgent_priorities) & ~_is_resolved()
    )
    projected = urgent.drop(
        "source", "assigned_team", "sla_breached", "snapshot_date", "last_updated"
    )
    return top_n(projected, ["severity", "opened_at", "issue_id"], limit)


def list_issue_patterns(patterns: DataFrame, settings: Settings) -> DataFrame:
    """Return all recurring patterns in the current snapshot, ranked by descending occurrence count."""
    return with_row_number(
        filter_current_snapshot(patterns, settings, "analysis_date"),
        _pattern_sort_order(),
    )


def top_issue_patterns(
    patterns: DataFrame, settings: Settings, limit: int = TOP_PATTERNS
) -> DataFrame:
    """Return the most frequent recurring patterns in the current snapshot."""
    top_patterns = top_n(
        filter_current_snapshot(patterns, settings, "analysis_date"),
        _pattern_sort_order(),
        limit,
    )
    occurrences = F.col("occurrence_count").alias("occurrences")
    return top_patterns.select(
        RANK, "pattern", occurrences, "affected_component", "trend"
    )


def _is_resolved() -> Column:
    return F.col("status") == "RESOLVED"


def _mean_repair_hours() -> Column:
    repair_minutes = F.when(_is_resolved(), F.col("mttr_minutes"))
    return safe_divide(F.sum(repair_minutes), F.count(repair_minutes) * 60, 1)


def _pattern_sort_order() -> list[Column]:
    return [F.desc("occurrence_count"), F.col("pattern"), F.col("affected_component")]
