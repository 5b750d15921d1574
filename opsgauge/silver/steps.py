"""Bronze-to-silver transformation steps for each feed."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame

from opsgauge.operators.merge import latest_by_day, latest_per_key, merge_latest
from opsgauge.session import temporary_scratch
from opsgauge.settings import Settings
from opsgauge.silver import endpoint, network
from opsgauge.silver.bookkeeping import RECENCY
from opsgauge.sources.files import BATCH_DATE
from opsgauge.sources.tables import Table


class Scope(Enum):
    """Refresh mode that controls how much bronze data a silver update reads."""

    STANDARD = "merge the newly landed days of keyed feeds, and rebuild the others"
    INCREMENTAL = "take only the newly landed days of every feed"
    REBUILD = "rebuild every feed, after rules have changed"


@dataclass(frozen=True)
class SilverStep:
    """A cleaning function, plus a merge key for feeds that send multiple records per entity."""

    clean: Callable[[DataFrame, Settings], DataFrame]
    key: str | None = None
    null_is_key: bool = False
    # Time-dependent columns. They would go stale if stored, so they are computed at read time.
    ages: Callable[[Settings], dict[str, Column]] = lambda _settings: {}

    def rows(self, bronze_df: DataFrame, settings: Settings) -> DataFrame:
        """Clean bronze rows and, for keyed feeds, keep the latest record per key."""
        cleaned_df = self.clean(bronze_df, settings)
        return (
            latest_per_key(cleaned_df, self.key, RECENCY, self.null_is_key)
            if self.key
            else cleaned_df
        )

    def read(self, silver: Table, settings: Settings) -> DataFrame:
        """Read the silver table and add its age columns as of the configured date."""
        return silver.read().withColumns(self.ages(settings))

    def update(
        self,
        bronze: Table,
        silver: Table,
        settings: Settings,
        scope: Scope = Scope.STANDARD,
    ) -> None:
        """Bring the silver table up to date with bronze.

        Silver checkpoints the last bronze version it processed, so an interrupted run can resume with the pending days.
        """
        bronze_version = bronze.version()
        silver_version = silver.version()
        age_columns = self.ages(settings)
        pending_days = bronze_version.days_after(silver_version.progress)
        partition_by_day = bool(self.key) or scope is Scope.INCREMENTAL
        if scope is Scope.REBUILD or not (
            partition_by_day and silver_version.day_column
        ):
            df = self.clean(bronze.read(), settings).drop(*age_columns)
            df = (
                latest_by_day(df, self.key, RECENCY, BATCH_DATE, self.null_is_key)
                if self.key
                else df
            )
            silver.overwrite(
                df, BATCH_DATE if partition_by_day else None, bronze_version.number
            )
        elif pending_days and self.key:
            history_df = self.clean(bronze.read(), settings).drop(*age_columns)
            with temporary_scratch(silver.spark):
                merge_latest(
                    silver,
                    history_df,
                    self.key,
                    RECENCY,
                    BATCH_DATE,
                    pending_days,
                    self.null_is_key,
                    bronze_version.number,
                )
        elif pending_days:
            cleaned_df = self.clean(bronze.read(pending_days), settings).drop(
                *age_columns
            )
            silver.replace_days(
                cleaned_df, BATCH_DATE, pending_days, bronze_version.number
            )


SILVER_STEPS = {
    "app_sessions": SilverStep(endpoint.clean_app_sessions, key="session_id"),
    "segment_flows": SilverStep(endpoint.clean_segment_flows),
    "endpoint_snapshots": SilverStep(
        endpoint.clean_endpoint_snapshots, key="device_id", ages=endpoint.snapshot_ages
    ),
    "dns_queries": SilverStep(endpoint.clean_dns_queries),
    "tickets": SilverStep(endpoint.clean_tickets, key="case_number"),
    "infra_alerts": SilverStep(endpoint.clean_infra_alerts, key="alert_id"),
    "network_events": SilverStep(
        network.clean_network_events, key="alert_key", null_is_key=True
    ),
    "device_metrics": SilverStep(network.clean_device_metrics),
    "ip_flows": SilverStep(network.clean_ip_flows),
    "app_transactions": SilverStep(network.score_app_transactions),
    "interface_throughput": SilverStep(network.clean_interface_throughput),
    "network_inventory": SilverStep(
        network.clean_network_inventory, ages=network.inventory_ages
    ),
}
