"""Spark session configuration, shared scratch storage and concurrent job execution."""

import gc
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and cleanup, never results.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Unlike the default codec, zstd halves the size of hex keys, which make up most of a fact table.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Shorter steps write too little shuffle data to justify a garbage collection.
LONG_STEP_SECONDS = 15
# Spark's listeners briefly hold references to a finished job's plan, and therefore its shuffles.
LISTENER_SECONDS = 0.5


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and the cluster config override the SQL defaults."""
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    existing_conf = spark.conf.getAll
    for name, value in SQL_DEFAULTS.items():
        if name not in existing_conf:
            spark.conf.set(name, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder, named by `spark.checkpoint.dir`, that every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/shelfcast-{label}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared directory and read the result back.

    Unlike a checkpoint, the output is compressed and supports column pruning.
    """
    path = make_scratch_path(rows.sparkSession, label)
    with releasing_shuffles(rows.sparkSession):
        rows.write.options(**PARQUET_OPTIONS).option(
            "parquet.block.size", 32 << 20
        ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession, is_large: bool = False) -> Iterator[None]:
    """Trigger cleanup of unreferenced shuffle files after a long-running or large step.

    Spark only detects them during driver garbage collection, which runs every 30 minutes on an
    idle driver. Until then, shuffle files from every step accumulate on the executors' disks.
    """
    start = time.monotonic()
    try:
        yield
    finally:
        if is_large or time.monotonic() - start >= LONG_STEP_SECONDS:
            time.sleep(LISTENER_SECONDS)
            gc.collect()
            spark._jvm.java.lang.System.gc()


def observed(observation: Observation, timeout_seconds: float = 60) -> dict:
    """Return a finished action's metrics, or `{}` on timeout, as a busy driver can drop events."""
    metrics: dict = {}
    thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    thread.start()
    thread.join(timeout_seconds)
    return dict(metrics)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the SQL config to a new session and apply `settings`, leaving `spark` unchanged."""
    new_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if name in settings or new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lost blocks are recomputed from their lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `job` to a few items, one thread each, so that their Spark stages overlap."""
    items = list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run a few independent steps concurrently."""
    return map_concurrently(spark, lambda step: step(), steps)
