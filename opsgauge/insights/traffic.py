"""Top talkers and DNS latency percentiles."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.ladders import exact_match_classifier
from opsgauge.functions.numbers import percentiles
from opsgauge.operators.groups import join_group_aggregates
from opsgauge.sources.files import BATCH_DATE

_ROLLUP_LEVEL = exact_match_classifier({0: "server_day", 1: "server"}, "all")


def top_talkers(flows: DataFrame, min_share: Decimal = Decimal("0.005")) -> DataFrame:
    """Return the source addresses that send at least ``min_share`` of a segment type's bytes.

    Volumes are exact. Map-side partial aggregation limits the shuffle to one row per task and grouping key.
    """
    outbound = flows.filter(F.isnotnull("src_ip") & (F.col("bytes_out") > 0))
    volumes = outbound.groupBy("segment_type", "src_ip").agg(
        F.sum("bytes_out").alias("estimated_bytes")
    )
    totals = volumes.groupBy("segment_type").agg(
        F.sum("estimated_bytes").alias("total_bytes")
    )
    volumes_with_totals = join_group_aggregates(volumes, totals, "segment_type")
    return volumes_with_totals.filter(
        F.col("estimated_bytes") >= F.col("total_bytes") * min_share
    )


def dns_latency_percentiles(queries: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 response times per server and day, per server, and overall.

    The rank error is at most n / 2000 for a group of n queries.
    """
    rollup = queries.dropna(subset="response_ms").rollup("dns_server", BATCH_DATE)
    summary = rollup.agg(
        _ROLLUP_LEVEL(F.grouping_id()).alias("level"),
        F.count("*").alias("query_count"),
        percentiles("response_ms", 0.5, 0.95, 0.99, accuracy=2_000).alias("times"),
        F.max("response_ms").alias("max_ms"),
    )
    percentile_cols = [
        F.col("times")[index].alias(name)
        for index, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))
    ]
    return summary.select(
        "level", "dns_server", BATCH_DATE, "query_count", *percentile_cols, "max_ms"
    )
