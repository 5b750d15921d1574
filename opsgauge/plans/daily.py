"""Daily incremental load of an existing warehouse, with a report of the rewritten tables and partitions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.numbers import total
from opsgauge.operators.documents import union_all
from opsgauge.plans.families import CORE_TABLES, Family
from opsgauge.plans.refresh import Refresh
from opsgauge.session import run_concurrently
from opsgauge.settings import Settings
from opsgauge.silver.steps import Scope
from opsgauge.sources.feeds import ENDPOINT_SNAPSHOTS
from opsgauge.sources.files import BATCH_DATE
from opsgauge.sources.warehouse import GOLD, SILVER, Warehouse


def run_daily(
    warehouse: Warehouse,
    family: Family,
    raw_root: str,
    settings: Settings,
    batch_dates: Collection[date] | None = None,
) -> DataFrame:
    """Ingest new and corrected batches, update silver incrementally, and refresh the warehouse's gold tables.

    Returns a report with one row per silver partition and per core gold table: row counts before and after, and whether
    this run rewrote it. Endpoint snapshots also get the non-compliant device count and total days since check-in.
    """
    job = Refresh(family, warehouse, settings)
    table_ids = [(SILVER, feed) for feed in job.feeds] + [
        (GOLD, name) for name in CORE_TABLES
    ]
    versions = {
        table_id: warehouse.table(*table_id).version().number for table_id in table_ids
    }
    # Each DataFrame is pinned to the table version it was read from, so these can be counted after the refresh.
    previous_dfs = {
        table_id: warehouse.read(*table_id)
        for table_id in table_ids
        if versions[table_id]
    }

    job.land(raw_root, batch_dates)
    job.clean(Scope.INCREMENTAL)
    job.aggregate(
        extra_tables=any(
            name in family.gold and name not in CORE_TABLES
            for name in warehouse.names(GOLD)
        )
    )

    def read_before_and_after(table_id: tuple[str, str]) -> DataFrame:
        layer, name = table_id
        day = F.col(BATCH_DATE) if layer == SILVER else F.lit(None).cast("date")
        is_rewritten = day.isNull() | day.isin(
            warehouse.table(*table_id).version().days_after(versions[table_id])
        )
        labels = {
            "layer": F.lit(layer),
            "table_name": F.lit(name),
            BATCH_DATE: day,
            "rewritten": is_rewritten,
        }
        label_cols = [value.alias(label) for label, value in labels.items()]
        snapshot_cols = (
            ["compliance_state", "days_since_checkin"]
            if name == ENDPOINT_SNAPSHOTS.name
            else []
        )
        current_df = job.silver(name) if layer == SILVER else warehouse.read(*table_id)
        dfs = [
            current_df.select(
                *label_cols, F.lit(True).alias("is_current"), *snapshot_cols
            )
        ]
        if table_id in previous_dfs:
            dfs.append(
                previous_dfs[table_id].select(
                    *label_cols, F.lit(False).alias("is_current")
                )
            )
        return union_all(dfs, allow_missing_columns=True)

    df = union_all(
        run_concurrently(warehouse.spark, read_before_and_after, table_ids),
        allow_missing_columns=True,
    )
    return df.groupBy("layer", "table_name", BATCH_DATE).agg(
        F.count_if(~F.col("is_current")).alias("rows_before"),
        F.count_if("is_current").alias("rows_after"),
        F.bool_or("rewritten").alias("rewritten"),
        *_snapshot_metrics(df),
    )


def _snapshot_metrics(df: DataFrame) -> list[Column]:
    metrics = {
        "non_compliant": F.count_if(F.col("compliance_state") == "NON_COMPLIANT"),
        "checkin_days": total("days_since_checkin"),
    }
    if "compliance_state" not in df.columns:
        return [F.lit(None).cast("long").alias(name) for name in metrics]
    is_snapshot_table = F.col("table_name") == ENDPOINT_SNAPSHOTS.name
    return [
        F.when(is_snapshot_table, value).alias(name) for name, value in metrics.items()
    ]
