"""Backfill point-in-time dashboard KPIs, using only the files delivered as of each date.

All dates are computed together by assigning each cleaned row a validity interval. Metrics are pre-aggregated per
interval before being exploded by day. Devices and issues have time-dependent state, so they get one row per day.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsgauge.dashboard.summary import SECTIONS
from opsgauge.functions.numbers import (
    exact_sum,
    huge_sum,
    mean_of_ratio_sums,
    mean_of_sums,
    total,
)
from opsgauge.functions.times import utc_midnight
from opsgauge.gold import devices, issues, network, versions
from opsgauge.gold.stamps import as_of_date_column, as_of_timestamp_column
from opsgauge.operators.documents import union_all
from opsgauge.operators.merge import clustered_by_day, latest_per_key
from opsgauge.plans.families import ENDPOINT, Family
from opsgauge.plans.layers import Layers
from opsgauge.settings import Settings
from opsgauge.silver.bookkeeping import RECENCY
from opsgauge.silver.steps import SILVER_STEPS
from opsgauge.sources.files import BATCH_DATE
from opsgauge.sources.warehouse import GOLD, Warehouse

HISTORY_TABLE = "kpi_history"
SNAPSHOT_DATE = "snapshot_date"

_DAY = "_day"
_FROM = "_first_day"
_TO = "_last_day"


def backfill_history(
    layers: Layers, warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Overwrite the KPI history for the inclusive date range and return the full history table."""
    if start_date > end_date:
        raise ValueError(f"{start_date} is after {end_date}")
    table = warehouse.table(GOLD, HISTORY_TABLE)
    daily_gold = _DailyGoldTables(layers, start_date, end_date)
    kpis = layers.per_family(daily_gold.indicators).select(
        SNAPSHOT_DATE, "family", "section", "indicator", "figure"
    )
    backfill_dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    table.replace_days(
        clustered_by_day(kpis, SNAPSHOT_DATE), SNAPSHOT_DATE, backfill_dates
    )
    return table.read()


class _PerDaySettings(Settings):
    """Settings that resolve ``today`` to each row's date, so existing expressions cover all dates at once."""

    @property
    def today(self) -> Column:
        return F.col(_DAY)

    @property
    def lookback_midnight(self) -> Column:
        return utc_midnight(F.date_sub(_DAY, self.lookback_days))


@dataclass(frozen=True)
class _DailyGoldTables:
    """Daily gold table snapshots over a date range, limited to the data the KPIs require."""

    layers: Layers
    first: date
    last: date

    @property
    def settings(self) -> Settings:
        return _PerDaySettings(**vars(self.layers.settings))

    def indicators(self, family: Family) -> DataFrame:
        """Compute a feed family's daily KPIs. Dates with no rows fall back to the KPIs of an empty table."""
        tables = (
            self._endpoint_tables()
            if family.label == ENDPOINT.label
            else self._network_tables()
        )
        date_spine = F.explode(F.sequence(F.lit(self.first), F.lit(self.last)))
        kpi_dfs = []
        for section, gold_df in tables.items():
            gold_df = gold_df.withColumn(_DAY, F.col(SNAPSHOT_DATE))
            compute_kpis = SECTIONS[section].report
            kpi_dfs.append(
                _listed(
                    compute_kpis(gold_df, self.settings, [_DAY]), section, has_rows=True
                )
            )
            kpi_dfs.append(
                _listed(
                    compute_kpis(gold_df.limit(0), self.settings).withColumn(
                        _DAY, date_spine
                    ),
                    section,
                )
            )
        grouped_kpis = union_all(kpi_dfs).groupBy(
            F.col(_DAY).alias(SNAPSHOT_DATE), "section", "indicator"
        )
        return grouped_kpis.agg(F.max_by("figure", "has_rows").alias("figure"))

    def _endpoint_tables(self) -> dict[str, DataFrame]:
        sessions = self._spans("app_sessions")
        snapshots = _explode_days(self._spans("endpoint_snapshots"))
        users = (
            _explode_days(
                sessions.select("app_name", "user_email", _FROM, _TO).distinct()
            )
            .drop(_FROM, _TO)
            .distinct()
        )
        sums = _aggregate_daily(
            sessions,
            ["app_name"],
            _partial_mean_aggregates("experience_score", "response_time_ms"),
        )
        apps = sums.unionByName(users, allowMissingColumns=True).groupBy(
            _DAY, "app_name"
        )
        apps = apps.agg(
            _mean_from_partials("experience_score", 1).alias("experience_score"),
            _mean_from_partials("response_time_ms", 0).alias("avg_response_time_ms"),
            F.count("user_email").alias("active_user_count"),
        )
        aggs = _partial_mean_aggregates("packet_loss_pct", "latency_ms") | {
            "anomalies": F.count_if("anomaly_flag")
        }
        segments = _aggregate_daily(
            self._spans("segment_flows"), network.SEGMENT_KEYS, aggs
        ).groupBy(_DAY, *network.SEGMENT_KEYS)
        segments = segments.agg(
            _mean_from_partials("packet_loss_pct", 3).alias("packet_loss_rate"),
            _mean_from_partials("latency_ms", 1).alias("avg_latency_ms"),
            network.availability(*_sum_partials("packet_loss_pct")),
            F.sum("anomalies").alias("anomaly_count"),
        )
        return self._with_health(apps, segments) | {
            "device_kpis": devices.endpoint_health(snapshots, self.settings),
            "issue_kpis": issues.issues_from_tickets(
                _explode_days(self._spans("tickets")), self.settings
            ),
            "sprawl_kpis": versions.os_version_sprawl(snapshots, self.settings, [_DAY]),
        }

    def _network_tables(self) -> dict[str, DataFrame]:
        app_keys = ["application_name", "application_group"]
        interface_keys = ["device_alias", "interface_alias"]
        aggs = _partial_mean_aggregates("experience_score", "avg_response_time_ms") | {
            "users": F.sum("successful_transactions")
        }
        apps = _aggregate_daily(
            self._spans("app_transactions"), app_keys, aggs
        ).groupBy(_DAY, *app_keys)
        apps = apps.agg(
            F.col("application_name").alias("app_name"),
            _mean_from_partials("experience_score", 1, mean_of_ratio_sums).alias(
                "experience_score"
            ),
            _mean_from_partials("avg_response_time_ms", 0, mean_of_ratio_sums).alias(
                "avg_response_time_ms"
            ),
            total("users").alias("active_user_count"),
        )
        aggs = {
            "congested": F.count_if("is_congested"),
            "samples": F.count("*"),
            "peak": F.max("peak_bytes_out"),
        }
        segments = _aggregate_daily(
            self._spans("interface_throughput"), interface_keys, aggs
        ).groupBy(_DAY, *interface_keys)
        segments = segments.agg(
            F.col("device_alias").alias("segment_id"),
            *network.interface_estimates(
                F.sum("congested"), F.sum("samples"), F.max("peak"), self.settings
            ),
            F.sum("congested").alias("anomaly_count"),
        )
        age_cols = SILVER_STEPS["network_inventory"].ages(self.settings)
        inventory = _explode_days(self._spans("network_inventory")).withColumns(
            age_cols
        )
        return self._with_health(apps, segments) | {
            "device_kpis": devices.network_device_health(
                inventory, None, self.settings, [_DAY]
            ),
            "issue_kpis": issues.issues_from_events(
                _explode_days(self._spans("network_events")), self.settings
            ),
            "sprawl_kpis": versions.inventory_version_sprawl(
                inventory, self.settings, [_DAY]
            ),
        }

    def _with_health(
        self, apps: DataFrame, segments: DataFrame
    ) -> dict[str, DataFrame]:
        settings = self.settings
        snapshot_cols = as_of_date_column(settings), as_of_timestamp_column(
            settings, "snapshot_hour"
        )
        apps = apps.withColumn(
            "health_status", settings.score_health("experience_score")
        )
        segments = segments.withColumn(
            "health_status", settings.loss_health("packet_loss_rate")
        )
        return {
            "app_kpis": apps.select("*", *snapshot_cols),
            "network_kpis": segments.select("*", *snapshot_cols),
        }

    def _spans(self, feed: str) -> DataFrame:
        """Return cleaned rows present in silver during the date range, with their first and last valid dates in it."""
        df = self.layers.history(feed).filter(F.col(BATCH_DATE) <= self.last)
        step = SILVER_STEPS[feed]
        df = df.withColumn(_FROM, F.greatest(BATCH_DATE, F.lit(self.first)))
        if not step.key:
            return df.withColumn(_TO, F.lit(self.last))
        surrogate_key = F.when(
            F.isnull(step.key) & F.lit(not step.null_is_key), F.col(RECENCY)
        )
        df = df.withColumn(
            "_delivery", F.struct(F.struct(step.key, surrogate_key).alias("key"), _FROM)
        )
        # Deduplication leaves at most one row per key per day, so the date range bounds the window partition size.
        key_window = Window.partitionBy("_delivery.key").orderBy(_FROM)
        df = latest_per_key(df, "_delivery", RECENCY, null_is_key=True)
        df = df.withColumn("_newest", F.max(RECENCY).over(key_window)).filter(
            F.col(RECENCY) == F.col("_newest")
        )
        return df.withColumn(
            _TO,
            F.coalesce(F.date_sub(F.lead(_FROM).over(key_window), 1), F.lit(self.last)),
        )


def _listed(kpis: DataFrame, section: str, has_rows: bool = False) -> DataFrame:
    kpi_cols = kpis.drop(_DAY).columns
    cast_df = kpis.withColumns({name: F.col(name).cast("double") for name in kpi_cols})
    label_cols = {"section": F.lit(section), "has_rows": F.lit(has_rows)}
    return cast_df.unpivot(_DAY, kpi_cols, "indicator", "figure").withColumns(
        label_cols
    )


def _explode_days(df: DataFrame) -> DataFrame:
    return df.withColumn(_DAY, F.explode(F.sequence(_FROM, _TO)))


def _aggregate_daily(
    df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    return _explode_days(
        df.groupBy(*keys, _FROM, _TO).agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
    )


def _partial_mean_aggregates(*col_names: str) -> dict[str, Column]:
    """Build the partial aggregates needed to compute the mean of each column."""
    agg_fns = {"exact": exact_sum, "huge": huge_sum, "count": F.count}
    return {
        f"{name}_{suffix}": agg_fn(name)
        for name in col_names
        for suffix, agg_fn in agg_fns.items()
    }


def _sum_partials(col_name: str) -> list[Column]:
    return [F.sum(f"{col_name}_{suffix}") for suffix in ("exact", "huge", "count")]


def _mean_from_partials(
    col_name: str, scale: int, mean_fn: Callable[..., Column] = mean_of_sums
) -> Column:
    return mean_fn(*_sum_partials(col_name), scale)
