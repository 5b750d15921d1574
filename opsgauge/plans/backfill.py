"""Backfill a warehouse by replaying an archive as daily files through the regular ingestion path."""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession

from opsgauge.plans.families import Family
from opsgauge.plans.refresh import Refresh, refresh
from opsgauge.session import run_concurrently, scratch_folder
from opsgauge.sources.archive import ARCHIVE_SETTINGS, Archive
from opsgauge.sources.feeds import FEEDS, Feed
from opsgauge.sources.files import Deliveries
from opsgauge.sources.warehouse import LAYERS, Warehouse

# A backfill that merges by key commits in this many batches, so an interruption loses only the current batch.
LOADS = 3


def replay_feeds(
    spark: SparkSession,
    archive_dir: str,
    feeds: Sequence[Feed],
    day_filter: Column | None = None,
) -> str:
    """Write archived feeds, optionally filtered by day, to shared storage as daily LZ4 files; return the root path."""
    archive = Archive(spark, archive_dir)
    raw_root = scratch_folder(spark, "raw")
    run_concurrently(
        spark,
        lambda feed: archive.replay(feed, raw_root, day_filter, compressed=True),
        feeds,
    )
    return raw_root


def backfill_family(
    spark: SparkSession,
    archive_dir: str,
    family: Family,
    stages: Collection[str] = LAYERS,
) -> Warehouse:
    """Replay all of a family's feeds and load the files into a new warehouse."""
    raw_root = replay_feeds(spark, archive_dir, family.feeds)
    return refresh(
        spark,
        family,
        raw_root,
        scratch_folder(spark, "warehouse"),
        ARCHIVE_SETTINGS,
        stages=stages,
    )


def backfill_silver(
    spark: SparkSession, archive_dir: str, family: Family, feed: str
) -> DataFrame:
    """Replay one feed, load it through bronze and return its stored silver table."""
    raw_root = replay_feeds(spark, archive_dir, [FEEDS[feed]])
    job = Refresh(family, Warehouse.scratch(spark), ARCHIVE_SETTINGS, [feed])
    days = Deliveries.find(spark, raw_root, feed).days
    for batch_dates in split_days(days, LOADS if family.silver[feed].key else 1):
        job.land(raw_root, batch_dates)
        job.clean()
    return job.silver(feed)


def split_days(days: Sequence[date], num_batches: int) -> list[Sequence[date]]:
    """Split days into at most ``num_batches`` contiguous batches of similar size. Always returns at least one batch."""
    num_batches = max(1, min(num_batches, len(days)))
    return [
        days[start:end]
        for start, end in pairwise(
            len(days) * i // num_batches for i in range(num_batches + 1)
        )
    ]
