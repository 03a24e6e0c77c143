"""Spark session setup and concurrency helpers. The settings only tune performance; any other session also works."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from graphlib import TopologicalSorter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Name = TypeVar("Name")
Result = TypeVar("Result")

_MAX_CONCURRENT_QUERIES = 8
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Timelines and partitioned writes are expensive per shuffled byte, so spread small shuffles across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A build compiles more stages than the default codegen cache holds, and refreshes and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Recording a call site for every Column makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A table partitioned by day has hundreds of directories, and Spark would otherwise run one listing task for each.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # The streams keep state for every key seen, so they need a disk-backed state store with changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under ``spark-submit``, set the master and resources in the submit command instead."""
    builder = SparkSession.builder.appName("slotflow").config(
        map={**RECOMMENDED_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind ``df`` to a copy of its session with ``settings`` applied, leaving other queries unaffected."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def map_concurrently(
    spark: SparkSession, action: Callable[[Name], Result], names: Iterable[Name]
) -> dict[Name, Result]:
    """Run a Spark action for each name concurrently, so that small jobs can use otherwise idle cores.

    All actions finish before the first error is raised. They inherit the caller's job group and tags, so
    cancelling by group or tag also cancels them.
    """
    if len(names := list(names)) < 2:
        return {name: action(name) for name in names}
    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}


def run_dag(
    spark: SparkSession,
    action: Callable[[Name], object],
    dependencies: Mapping[Name, Iterable[Name]],
) -> None:
    """Run actions like ``map_concurrently``, starting each once its dependencies have finished.

    Ready actions start in declaration order. No new actions start after a failure.
    """
    sorter = TopologicalSorter(dependencies)
    positions = {name: index for index, name in enumerate(dependencies)}
    sorter.prepare()
    ready: list[Name] = []
    running: dict[Future, Name] = {}
    with ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES) as pool:
        while sorter.is_active():
            ready = sorted([*ready, *sorter.get_ready()], key=positions.get)
            while ready and len(running) < _MAX_CONCURRENT_QUERIES:
                name = ready.pop(0)
                running[pool.submit(inheritable_thread_target(spark)(action), name)] = (
                    name
                )
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                future.result()
                sorter.done(running.pop(future))


def run_concurrently(spark: SparkSession, **actions: Callable[[], object]) -> None:
    """Run the given zero-argument actions concurrently using ``map_concurrently``."""
    map_concurrently(spark, lambda name: actions[name](), actions)
