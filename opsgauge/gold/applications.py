"""Application health metrics derived from user sessions or probe transaction counters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.numbers import (
    mean,
    mean_of_ratios,
    percent,
    percentiles,
    safe_divide,
    total,
)
from opsgauge.functions.times import HOUR, time_bucket_start
from opsgauge.gold.stamps import as_of_date_column, as_of_timestamp_column
from opsgauge.settings import Settings


def app_health_from_sessions(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Compute the score, response times, crash and error rates, user count and likely cause per application."""
    session_count = F.count("*")
    # The FILTER clause makes Spark compute the distinct count separately from the other aggregates. Without it,
    # Spark builds a percentile sketch per user and merges them all, which takes ten times as long.
    user_count = F.expr(
        "count(DISTINCT user_email) FILTER (WHERE user_email IS NOT NULL)"
    )
    metrics = sessions.groupBy("app_name").agg(
        mean("experience_score", 1).alias("experience_score"),
        safe_divide(F.sum("response_time_ms"), session_count, 0).alias(
            "avg_response_time_ms"
        ),
        percentiles("response_time_ms", 0.95, 0.99).alias("tail_times"),
        percent(F.count_if("is_crash"), session_count, 2).alias("crash_rate"),
        percent(F.count_if("has_error"), session_count, 2).alias("error_rate"),
        user_count.alias("active_user_count"),
        session_count.alias("total_session_count"),
    )
    categorised = metrics.withColumn("app_category", settings.app_category("app_name"))
    return _app_health(categorised, settings.score_cause("experience_score"), settings)


def app_health_from_transactions(
    transactions: DataFrame, settings: Settings
) -> DataFrame:
    """Compute health metrics per application and group from probe transaction counters.

    Probes do not report users or crashes, so successful transactions are a proxy for users and timeouts for crashes.
    """
    apps = transactions.withColumnsRenamed(
        {"application_name": "app_name", "application_group": "app_category"}
    )
    metrics = apps.groupBy("app_name", "app_category").agg(
        mean_of_ratios("experience_score", 1).alias("experience_score"),
        mean_of_ratios("avg_response_time_ms", 0).alias("avg_response_time_ms"),
        percentiles("avg_response_time_ms", 0.95, 0.99).alias("tail_times"),
        mean_of_ratios("timeout_rate", 2).alias("crash_rate"),
        mean_of_ratios("error_rate", 2).alias("error_rate"),
        total("successful_transactions").alias("active_user_count"),
        F.count("*").alias("total_session_count"),
    )
    primary_cause = (
        F.when(F.col("crash_rate") > settings.high_timeout_rate, "High timeout rate")
        .when(
            F.col("error_rate") > settings.high_failure_rate,
            "Elevated transaction failures",
        )
        .when(
            F.col("avg_response_time_ms") > settings.high_response_ms,
            "High response time",
        )
    )
    return _app_health(metrics, primary_cause, settings)


def app_health_hourly(sessions: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate score, response time and errors per application and UTC hour for the trend chart.

    Hours with no sessions are omitted.
    """
    bucketed = sessions.withColumn(
        "hour_start", time_bucket_start("event_timestamp", HOUR)
    ).dropna(subset="hour_start")
    metrics = bucketed.groupBy("app_name", "hour_start").agg(
        mean("experience_score", 1).alias("experience_score"),
        safe_divide(F.sum("response_time_ms"), F.count("*"), 0).alias(
            "avg_response_time_ms"
        ),
        F.count_if("has_error").alias("error_count"),
        F.count("*").alias("session_count"),
    )
    return metrics.select("*", as_of_timestamp_column(settings))


def _app_health(
    metrics: DataFrame, primary_cause: Column, settings: Settings
) -> DataFrame:
    score_deficit = F.greatest(
        settings.healthy_score - F.col("experience_score").cast("decimal(4,1)"),
        F.lit(0),
    )
    return metrics.select(
        "app_name",
        "app_category",
        "experience_score",
        "avg_response_time_ms",
        F.round(F.col("tail_times")[0]).cast("double").alias("p95_response_time_ms"),
        F.round(F.col("tail_times")[1]).cast("double").alias("p99_response_time_ms"),
        "crash_rate",
        "error_rate",
        "active_user_count",
        "total_session_count",
        settings.score_health("experience_score").alias("health_status"),
        F.lit("STABLE").alias("trend"),
        primary_cause.alias("primary_cause"),
        percent(score_deficit, F.lit(settings.healthy_score), 1).alias(
            "degradation_pct"
        ),
        as_of_date_column(settings),
        as_of_timestamp_column(settings),
    )
