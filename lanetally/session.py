"""Spark session setup and concurrent job submission."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings do not affect results, so an externally created session also works.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column takes longer than planning the parsers.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates more classes than the default cache of 100 can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
TUNING_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffled reports are small but slow to parse; keep enough partitions to parse in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Allow AQE to coalesce the partitions of small cached batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM does not JIT-compile methods above this size, which the widest parsers would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit --conf`` override default tuning."""
    builder = SparkSession.builder.appName("lanetally")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()

    sc = spark.sparkContext
    tuning = dict(TUNING_SETTINGS)
    if is_local(sc.master):
        tuning["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
        # Listing years of date partitions on local disk is faster than starting a listing job.
        tuning["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "10000"
    for name, value in tuning.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(master: str) -> bool:
    """Return whether ``master`` runs Spark in local mode (a single JVM)."""
    return master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> list:
    """Run independent jobs concurrently in the caller's job group and return their results.

    Waits for all jobs to finish before raising the first failure.
    """
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        wrapped_jobs = (inheritable_thread_target(spark)(job) for job in jobs)
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
