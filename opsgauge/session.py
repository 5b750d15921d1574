"""Utilities for Spark sessions, the shared scratch directory and concurrent jobs."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsgauge.sources.filesystem import ScratchFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
# A task that writes to more partitions than this falls back to sorting its remaining rows.
MAX_OPEN_FILES = 64

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh runs dozens of plans and a stream reruns the same ones. These settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# In local mode, launching a Spark job for partition discovery only adds latency.
_LOCAL_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}

_folder_lock = threading.Lock()
_writers_lock = threading.Lock()
_unsorted_writers: Counter[SparkSession] = Counter()
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. Results are the same on any other Spark 4 session."""
    defaults = _SESSION_DEFAULTS | (
        _LOCAL_DEFAULTS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("opsgauge").config(
        map={**defaults, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that every executor can reach: ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset. It then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.mkdtemp(prefix="opsgauge-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return (
        f"{_temporary_folder.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate tables created in this context on exit. Results must be written elsewhere before then."""
    folder = ScratchFolder(spark, shared_folder(spark))
    token = _temporary_folder.set(folder.uri())
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        folder.remove()


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes avoid sorting and spilling rows.

    Spark only exposes this as a session-level config, so it is reference counted and unset when the last such write
    ends. A value already set by the caller is left unchanged.
    """
    with _writers_lock:
        manages_conf = (
            spark in _unsorted_writers
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if manages_conf:
            spark.conf.set(_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _unsorted_writers[spark] += 1
    try:
        yield
    finally:
        if manages_conf:
            with _writers_lock:
                _unsorted_writers[spark] -= 1
                if not _unsorted_writers[spark]:
                    del _unsorted_writers[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to the shared scratch directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, Parquet files
    allow downstream column pruning and give Spark accurate size statistics for choosing a join strategy.
    Pass ``spark`` to read a streaming micro-batch back in that session, where adaptive query execution is available.
    """
    spark = spark or df.sparkSession
    path = scratch_folder(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small list of rows, such as one per table. Missing keys become null.

    Converting through Arrow avoids the need for Python workers in downstream plans.
    """
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently, so that straggler tasks do not leave the cluster idle.

    On the first failure, pending jobs are cancelled. The exception is raised once running jobs have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
