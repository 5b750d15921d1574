"""Rank the likely causes of each drop in an application's experience score.

Five cause types are normalized to *signals*: at most one row per cause, hour and join key value (``place``), with a
severity. A session is exposed to signals that match its hour and one of its join keys. A cause's impact is estimated
per application and severity by comparing exposed and unexposed sessions whose other exposures are the same. Its
contribution to a drop is that impact times the hour's excess exposure rate. The residual is ranked as UNEXPLAINED.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsgauge.functions.columns import ColumnOrName, column
from opsgauge.functions.numbers import exact_sum, safe_divide
from opsgauge.functions.times import HOUR, parse_syslog_time, time_bucket_index
from opsgauge.insights.devices import state_sequence
from opsgauge.insights.experience import hourly_segment_loss
from opsgauge.operators.ordered import RANK
from opsgauge.session import materialize
from opsgauge.settings import Settings
from opsgauge.sources.files import BATCH_DATE

UNEXPLAINED = "UNEXPLAINED"

# Session columns that a signal's ``place`` is joined on. Only traced sessions have the last two.
_SIGNAL_JOIN_KEYS = (
    "network_segment",
    "location",
    "device_id",
    "client_ip",
    "gateway_ip",
)
SEGMENT, SITE, DEVICE, CLIENT, GATEWAY = _SIGNAL_JOIN_KEYS

DEGRADED_LOOKUP_THRESHOLD = 0.25
SERIOUS_ALERT_RANK = 2
HOURS_AFTER_DEVICE_CHANGE = 24

_DROP_KEYS = ["app_name", "hour"]
_CAUSE_KEYS = ["app_name", "cause", "severity"]


def segment_loss_signals(flows: DataFrame, settings: Settings) -> DataFrame:
    """Return a signal for each segment and hour with unhealthy packet loss."""
    health = settings.loss_health("loss")
    unhealthy = hourly_segment_loss(flows).filter(
        health != settings.loss_health.otherwise
    )
    return _to_signals(
        unhealthy, "SEGMENT_LOSS", SEGMENT, health, F.concat("loss", F.lit("% loss"))
    )


def dns_signals(
    queries: DataFrame, settings: Settings, flows: DataFrame | None = None
) -> DataFrame:
    """Return a signal for each client and hour with a high rate of failed or slow DNS lookups.

    For sessions without a client IP, pass ``flows`` to attribute each client's lookups to its busiest segment instead.
    """
    failed = F.col("is_failure")
    degraded = failed | (F.col("server_health") != settings.dns_health.otherwise)
    lookups = queries.groupBy(
        CLIENT,
        "dns_server",
        _hour_bucket(parse_syslog_time("syslog_timestamp", BATCH_DATE)),
    ).agg(
        F.count("*").alias("lookups"),
        F.count_if(degraded).alias("troubled"),
        F.count_if(failed).alias("failed"),
    )
    join_key = CLIENT if flows is None else SEGMENT
    if flows is not None:
        flow_counts = (
            flows.dropna(subset=["src_ip", "segment_id"])
            .groupBy("src_ip", "segment_id")
            .count()
        )
        busiest_segment = F.max(F.struct("count", "segment_id"))["segment_id"].alias(
            SEGMENT
        )
        lookups = lookups.join(
            flow_counts.groupBy(F.col("src_ip").alias(CLIENT)).agg(busiest_segment),
            CLIENT,
        )
    hourly = lookups.groupBy(join_key, "hour").agg(
        (F.sum("troubled") / F.sum("lookups")).alias("share"),
        F.when(2 * F.sum("failed") >= F.sum("troubled"), "FAILING")
        .otherwise("SLOW")
        .alias("kind"),
        F.max(F.struct("troubled", "dns_server"))["dns_server"].alias("server"),
    )
    return _to_signals(
        hourly.filter(F.col("share") >= DEGRADED_LOOKUP_THRESHOLD),
        "DNS",
        join_key,
        "kind",
        "server",
    )


def alarm_signals(
    alarm_history: DataFrame, settings: Settings, join_key: str = SITE
) -> DataFrame:
    """Return a signal for each site (or gateway) and hour with a severe, active network alarm."""
    severe_alarms = alarm_history.filter(
        F.col("is_active") & (F.col("severity_num") >= settings.incident_severity)
    )
    worst = F.max(
        F.struct(
            "severity_num",
            "severity_label",
            F.concat_ws(" on ", "event_id", "node").alias("what"),
        )
    )
    key_col = F.trim("location" if join_key == SITE else "node_ip").alias(join_key)
    hourly = severe_alarms.groupBy(key_col, _hour_bucket("event_timestamp")).agg(
        worst.alias("worst")
    )
    return _to_signals(
        hourly, "NETWORK_ALARM", join_key, "worst.severity_label", "worst.what"
    )


def alert_signals(alert_history: DataFrame, join_key: str = SITE) -> DataFrame:
    """Return a signal for each site (or gateway) and hour with a critical or high-severity infrastructure alert."""
    severe_alerts = alert_history.filter(F.col("severity_rank") <= SERIOUS_ALERT_RANK)
    detail = F.concat_ws(" on ", "metric_name", "device_name").alias("what")
    worst = F.min(F.struct("severity_rank", "severity", detail))
    key_col = F.trim("location" if join_key == SITE else "device_ip").alias(join_key)
    hourly = severe_alerts.groupBy(key_col, _hour_bucket("event_timestamp")).agg(
        worst.alias("worst")
    )
    return _to_signals(hourly, "INFRA_ALERT", join_key, "worst.severity", "worst.what")


def device_change_signals(snapshot_history: DataFrame) -> DataFrame:
    """Return signals for the hour of a device's OS version or compliance change and the following 24 hours."""
    changes = state_sequence(snapshot_history).filter("is_new AND position > 0")
    new_state = F.concat_ws(
        " ", F.lit("now"), "state.os_version", "state.compliance_state"
    ).alias("what")
    hourly = changes.groupBy(DEVICE, _hour_bucket("event_timestamp")).agg(
        F.max(F.struct("event_timestamp", new_state)).alias("change")
    )
    exploded = hourly.withColumn(
        "hour", F.explode(F.sequence("hour", F.col("hour") + HOURS_AFTER_DEVICE_CHANGE))
    )
    latest = exploded.groupBy(DEVICE, "hour").agg(F.max("change").alias("latest"))
    recency = F.when(
        _hour_bucket("latest.event_timestamp") == F.col("hour"), "THIS_HOUR"
    ).otherwise("EARLIER")
    return _to_signals(latest, "DEVICE_CHANGE", DEVICE, recency, "latest.what")


def rank_incident_causes(
    sessions: DataFrame, signals: DataFrame, min_drop: float = 5, min_z_score: float = 3
) -> DataFrame:
    """For each score drop, rank the causes its sessions were exposed to, plus UNEXPLAINED, by descending contribution.

    A drop is an hour whose mean score is at least ``min_drop`` points and ``min_z_score`` standard errors below
    the application's baseline. A ``usual_cost`` below the same z-score threshold is treated as 0. A drop's
    ``explained_points`` sum to its size. ``suspect`` identifies the join key value with the largest score loss.
    """
    join_keys = [key for key in _SIGNAL_JOIN_KEYS if key in sessions.columns]
    scores = sessions.select(
        "app_name",
        _hour_bucket("event_timestamp"),
        *join_keys,
        F.col("experience_score").alias("score"),
    )
    scores = materialize(
        scores.dropna(subset=_DROP_KEYS).withColumn(
            "session", F.monotonically_increasing_id()
        )
    )
    hourly = materialize(_hours_with_baseline(scores))
    drop_size = F.col("baseline_score") - F.col("experience_score")
    drops = hourly.filter(
        (drop_size >= min_drop)
        & (drop_size * F.sqrt("session_count") >= min_z_score * F.col("deviation"))
    )

    unpivoted = scores.unpivot(
        [*_DROP_KEYS, "session", "score"], join_keys, "place_kind", "place"
    )
    exposures = materialize(unpivoted.join(signals, ["place_kind", "place", "hour"]))
    causes = _attribute_drops(
        drops, exposures, _estimate_cause_impact(scores, exposures, hourly, min_z_score)
    )
    unexplained = drops.select(
        *_DROP_KEYS,
        F.lit(UNEXPLAINED).alias("cause"),
        F.lit(0).alias("exposed_sessions"),
    )
    causes = drops.join(
        causes.unionByName(unexplained, allowMissingColumns=True), _DROP_KEYS
    )

    # These window partitions stay small: one row per cause for each drop.
    attributed = F.zeroifnull(F.sum("claim").over(Window.partitionBy(*_DROP_KEYS)))
    contribution = F.coalesce(
        F.col("claim") * drop_size / F.greatest(attributed, drop_size),
        F.greatest(drop_size - attributed, F.lit(0.0)),
    )
    order_by = (
        F.desc("explained_points"),
        F.col("cause") != UNEXPLAINED,
        F.desc("exposed_sessions"),
        "cause",
    )
    return causes.withColumn("explained_points", F.round(contribution, 2)).select(
        "app_name",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "session_count",
        "experience_score",
        "baseline_score",
        F.row_number()
        .over(Window.partitionBy(*_DROP_KEYS).orderBy(*order_by))
        .cast("long")
        .alias(RANK),
        "cause",
        "suspect",
        "exposed_sessions",
        "usual_cost",
        "explained_points",
    )


def _hour_bucket(timestamp: ColumnOrName) -> Column:
    return time_bucket_index(timestamp, HOUR).alias("hour")


def _to_signals(
    df: DataFrame,
    cause: str,
    join_key: str,
    severity: ColumnOrName,
    detail: ColumnOrName,
) -> DataFrame:
    signals = df.select(
        F.lit(cause),
        F.lit(join_key),
        join_key,
        "hour",
        column(severity),
        column(detail),
    )
    return signals.toDF("cause", "place_kind", "place", "hour", "severity", "detail")


def _hours_with_baseline(sessions: DataFrame) -> DataFrame:
    """Return hourly scores per application, with the mean and standard deviation across all of its sessions."""
    hourly = sessions.groupBy(*_DROP_KEYS).agg(
        F.count("*").alias("session_count"),
        exact_sum("score").alias("score_sum"),
        exact_sum(F.col("score") ** 2).alias("square_sum"),
    )
    # Each application has one row per hour, so the window partition size is bounded by the time range.
    count, score_sum, square_sum = (
        F.sum(name).over(Window.partitionBy("app_name"))
        for name in ("session_count", "score_sum", "square_sum")
    )
    variance = safe_divide(square_sum, count, 6) - safe_divide(score_sum, count, 6) ** 2
    return hourly.select(
        *_DROP_KEYS,
        "session_count",
        safe_divide("score_sum", "session_count", 1).alias("experience_score"),
        safe_divide(score_sum, count, 1).alias("baseline_score"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("deviation"),
    )


def _estimate_cause_impact(
    sessions: DataFrame, exposures: DataFrame, hourly: DataFrame, min_z_score: float
) -> DataFrame:
    """Estimate score loss per session (``cost``) and exposure rate (``usual_share``) by app, cause and severity.

    Sessions are stratified by their set of exposures. Each stratum is compared with the one that lacks only the
    exposure being estimated. If an exposure has no such control stratum, all unexposed sessions are the control.
    """
    exposure_sets = exposures.groupBy("session").agg(
        F.sort_array(F.collect_set(F.struct("cause", "severity"))).alias("troubles")
    )
    sessions = sessions.join(exposure_sets, "session", "left").withColumn(
        "troubles", F.coalesce("troubles", F.array())
    )
    strata = sessions.groupBy("app_name", "troubles")
    strata = materialize(
        strata.agg(
            F.count("*").alias("n"), exact_sum("score").cast("double").alias("points")
        )
    )
    totals = strata.groupBy("app_name").agg(
        F.sum("n").alias("all_n"), F.sum("points").alias("all_points")
    )
    stddevs = hourly.groupBy("app_name").agg(F.max("deviation").alias("deviation"))

    exposed = strata.withColumn("trouble", F.explode("troubles"))
    exposed = exposed.withColumn(
        "troubles", F.array_except("troubles", F.array("trouble"))
    ).select("*", "trouble.*")
    unexposed = strata.toDF("app_name", "troubles", "other_n", "other_points")
    pairs = exposed.join(unexposed, ["app_name", "troubles"], "left")

    def compare_to_control(
        control_count: Column, control_score_sum: Column
    ) -> tuple[Column, Column]:
        effect = F.try_divide(control_score_sum, control_count) - F.col(
            "points"
        ) / F.col("n")
        return effect, control_count / (F.col("n") + control_count) * F.col("n")

    effect, weight = compare_to_control(F.col("other_n"), F.col("other_points"))
    sums = (
        F.sum(weight).alias("weight"),
        F.sum("n").alias("n"),
        F.sum("points").alias("points"),
    )
    pooled = pairs.groupBy(*_CAUSE_KEYS).agg(
        (F.sum(effect * weight) / F.sum(weight)).alias("gap"), *sums
    )
    effect, weight = compare_to_control(
        F.col("all_n") - F.col("n"), F.col("all_points") - F.col("points")
    )
    effect, weight = F.round(F.coalesce("gap", effect), 2), F.coalesce("weight", weight)
    impact = (
        F.when(effect * F.sqrt(weight) >= min_z_score * F.col("deviation"), effect)
        .otherwise(0.0)
        .alias("cost")
    )
    cause_stats = pooled.join(totals, "app_name").join(stddevs, "app_name")
    return cause_stats.select(
        *_CAUSE_KEYS, impact, (F.col("n") / F.col("all_n")).alias("usual_share")
    )


def _attribute_drops(
    drops: DataFrame, exposures: DataFrame, impacts: DataFrame
) -> DataFrame:
    """Return the exposed session count, mean impact, top suspect and attributed points per drop and cause."""
    score_loss = (
        F.sum(F.col("baseline_score") - F.col("score"))
        .cast("decimal(18,4)")
        .alias("lost")
    )
    suspect = F.concat_ws(": ", "place", "detail").alias("suspect")
    by_suspect = exposures.join(drops, _DROP_KEYS).groupBy(
        *_CAUSE_KEYS, "hour", "session_count", suspect
    )
    by_cause = by_suspect.agg(F.count("*").alias("exposed"), score_loss).groupBy(
        *_CAUSE_KEYS, "hour", "session_count"
    )
    by_cause = by_cause.agg(
        F.sum("exposed").alias("exposed"),
        F.max(F.struct("lost", "suspect")).alias("prime"),
    )
    excess_exposure = F.greatest(
        F.col("exposed") / F.col("session_count") - F.col("usual_share"), F.lit(0.0)
    )
    return (
        by_cause.join(impacts, _CAUSE_KEYS)
        .groupBy(*_DROP_KEYS, "cause")
        .agg(
            F.sum("exposed").alias("exposed_sessions"),
            F.round(
                F.sum(F.col("cost") * F.col("exposed")) / F.sum("exposed"), 2
            ).alias("usual_cost"),
            F.max("prime")["suspect"].alias("suspect"),
            F.sum(F.col("cost") * excess_exposure).alias("claim"),
        )
    )
