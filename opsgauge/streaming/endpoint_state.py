"""Track each device's latest state from snapshots that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsgauge.session import materialize
from opsgauge.silver.bookkeeping import RECENCY
from opsgauge.silver.endpoint import clean_endpoint_snapshots
from opsgauge.sources.feeds import ENDPOINT_SNAPSHOTS
from opsgauge.sources.increments import KeyedTable
from opsgauge.sources.warehouse import GOLD
from opsgauge.streaming.runner import FileStream

STATE_TABLE = "endpoint_state"


def keep_endpoint_state(stream: FileStream) -> StreamingQuery:
    """Maintain one row per device. State is bounded by the device count, so it is kept in Spark's state store."""
    table = stream.warehouse.table(GOLD, STATE_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize replayed batches too, because Spark only commits a batch's state when it is evaluated.
        batch_df = materialize(batch_df, table.spark)
        if not table.has_reached(batch_id):
            KeyedTable(table, "device_id").upsert(batch_df, batch_id)

    snapshots = clean_endpoint_snapshots(
        stream.read_feed(ENDPOINT_SNAPSHOTS), stream.settings
    )
    return stream.start(
        "endpoint_state", endpoint_state(snapshots), process_batch, mode="update"
    )


def endpoint_state(snapshots: DataFrame) -> DataFrame:
    """Return each device's latest state and first-seen and last-compliant times. Accepts batch or streaming input."""
    latest = F.max_by(
        F.struct("event_timestamp", "compliance_state", "os_version", "health_score"),
        RECENCY,
    )
    compliant_at = F.when(
        F.col("compliance_state") == "COMPLIANT", F.col("event_timestamp")
    )
    return snapshots.groupBy("device_id").agg(
        F.min("event_timestamp").alias("first_seen"),
        latest["event_timestamp"].alias("last_seen"),
        *(
            latest[name].alias(name)
            for name in ("compliance_state", "os_version", "health_score")
        ),
        F.max(compliant_at).alias("last_compliant_at"),
        F.count("*").alias("snapshot_count"),
    )
