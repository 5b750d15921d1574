"""Client traffic and network reachability following suspicious DNS lookups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsgauge.functions.numbers import total
from opsgauge.functions.times import (
    MINUTE,
    parse_syslog_time,
    time_bucket_index,
    add_seconds,
)
from opsgauge.operators.graph import nearest_origins
from opsgauge.operators.groups import tiled_join
from opsgauge.session import materialize
from opsgauge.sources.files import BATCH_DATE

_CLIENT_DOMAIN_KEYS = ["client_ip", "query_domain"]
_COVERAGE_GROUP_KEYS = ["client_ip", "watch"]
_TIME_BUCKET_KEYS = ["client_ip", "cell"]


def suspicious_dns_followup_flows(
    queries: DataFrame, ip_flows: DataFrame, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Aggregate public traffic sent within ``window_seconds`` after a lookup, per client and suspicious domain.

    Individual lookups are never joined to individual flows. Time is split into buckets of ``window_seconds``, which
    spreads a high-volume client over many tasks. Lookups are reduced to the intervals they cover in each bucket, and
    flows are pre-aggregated per second and per destination. Buckets still skewed on both sides use a tiled join.
    """
    lookups = materialize(_count_lookups_per_bucket(queries, window_seconds))
    lookup_summary = _with_coverage_group(lookups)
    lookups_with_group = lookups.join(
        lookup_summary.select(*_CLIENT_DOMAIN_KEYS, "watch"), _CLIENT_DOMAIN_KEYS
    )
    coverage = materialize(_covered_buckets(lookups_with_group, window_seconds))

    outbound = ip_flows.filter("is_public").withColumnsRenamed(
        {"src_ip": "client_ip", "event_timestamp": "sent_at"}
    )
    outbound = outbound.select(
        "client_ip",
        time_bucket_index("sent_at", window_seconds).alias("cell"),
        "sent_at",
        "dst_ip",
        "network_bytes",
    )
    outbound = materialize(outbound.join(coverage, _TIME_BUCKET_KEYS, "left_semi"))

    joined = lookup_summary.join(
        _sum_covered_traffic(coverage, outbound), _COVERAGE_GROUP_KEYS, "left"
    ).join(_count_destinations(coverage, outbound), _COVERAGE_GROUP_KEYS, "left")
    counts = (
        F.zeroifnull(name).alias(name)
        for name in ("flow_count", "total_bytes", "destination_count")
    )
    return joined.select(*_CLIENT_DOMAIN_KEYS, "lookup_count", "first_lookup", *counts)


def suspicious_host_reach(queries: DataFrame, flows: DataFrame) -> DataFrame:
    """Return addresses reachable in the flow graph from clients of suspicious domains, with minimum hop counts."""
    origins = queries.filter("is_suspicious").select(F.col("client_ip").alias("node"))
    edges = flows.select(
        F.col("src_ip").alias("source"), F.col("dst_ip").alias("target")
    )
    return nearest_origins(edges, origins).withColumnsRenamed(
        {"node": "address", "origin": "nearest_origin"}
    )


def _count_lookups_per_bucket(queries: DataFrame, window_seconds: int) -> DataFrame:
    lookup_time = parse_syslog_time("syslog_timestamp", BATCH_DATE).alias("asked_at")
    lookups = (
        queries.filter("is_suspicious")
        .select(*_CLIENT_DOMAIN_KEYS, lookup_time)
        .dropna(subset="asked_at")
    )
    return lookups.groupBy(
        *_CLIENT_DOMAIN_KEYS,
        time_bucket_index("asked_at", window_seconds).alias("cell")
    ).agg(
        F.count("*").alias("lookups"),
        F.min("asked_at").alias("first"),
        F.max("asked_at").alias("last"),
    )


def _with_coverage_group(lookups: DataFrame) -> DataFrame:
    """Summarize lookups per client and domain, adding a ``watch`` key that fingerprints the time they cover.

    Domains with identical coverage share a key, so traffic is aggregated only once even when malware generates
    thousands of domain names per second.
    """
    aggregates = F.sum("lookups").alias("lookup_count"), F.min("first").alias(
        "first_lookup"
    )
    return lookups.groupBy(*_CLIENT_DOMAIN_KEYS).agg(
        *aggregates, _time_fingerprint().alias("watch")
    )


def _time_fingerprint() -> Column:
    """Return an aggregate expression for a 128-bit hash of the ``first`` and ``last`` times of a group's buckets."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), "first", "last")).alias(half)
            for half in ("high", "low")
        )
    )


def _covered_buckets(lookups: DataFrame, window_seconds: int) -> DataFrame:
    """Return the coverage bounds for each coverage group and time bucket.

    A bucket is covered from its first lookup onward, and also until the previous bucket's last lookup window ends.
    """
    current_buckets = lookups.select(
        *_COVERAGE_GROUP_KEYS, "cell", F.col("first").alias("covered_from")
    )
    next_buckets = lookups.select(
        *_COVERAGE_GROUP_KEYS,
        (F.col("cell") + 1).alias("cell"),
        add_seconds("last", window_seconds).alias("covered_until")
    )
    grouped = current_buckets.unionByName(
        next_buckets, allowMissingColumns=True
    ).groupBy(*_COVERAGE_GROUP_KEYS, "cell")
    return grouped.agg(
        F.min("covered_from").alias("covered_from"),
        F.max("covered_until").alias("covered_until"),
    )


def _sum_covered_traffic(coverage: DataFrame, outbound: DataFrame) -> DataFrame:
    traffic_per_second = outbound.groupBy(*_TIME_BUCKET_KEYS, "sent_at").agg(
        F.count("*").alias("flows"), total("network_bytes").alias("bytes")
    )
    covered = tiled_join(coverage, traffic_per_second, _TIME_BUCKET_KEYS).filter(
        "sent_at >= covered_from OR sent_at <= covered_until"
    )
    return covered.groupBy(*_COVERAGE_GROUP_KEYS).agg(
        F.sum("flows").alias("flow_count"), F.sum("bytes").alias("total_bytes")
    )


def _count_destinations(coverage: DataFrame, outbound: DataFrame) -> DataFrame:
    """Count distinct destinations per coverage group.

    Destinations with the same contact times have the same coverage, so they are joined as one weighted representative.
    """
    contacts = outbound.dropna(subset="dst_ip").groupBy(*_TIME_BUCKET_KEYS, "dst_ip")
    contacts = contacts.agg(
        F.min("sent_at").alias("first"), F.max("sent_at").alias("last")
    )
    fingerprints = contacts.groupBy("client_ip", "dst_ip").agg(
        _time_fingerprint().alias("timetable")
    )
    representatives = fingerprints.groupBy("client_ip", "timetable")
    representatives = representatives.agg(
        F.min("dst_ip").alias("dst_ip"), F.count("*").alias("weight")
    )
    contacts = materialize(
        contacts.join(representatives.drop("timetable"), ["client_ip", "dst_ip"])
    )
    covered = tiled_join(coverage, contacts, _TIME_BUCKET_KEYS).filter(
        "last >= covered_from OR first <= covered_until"
    )
    destinations = covered.select(*_COVERAGE_GROUP_KEYS, "dst_ip", "weight").distinct()
    return destinations.groupBy(*_COVERAGE_GROUP_KEYS).agg(
        F.sum("weight").alias("destination_count")
    )
