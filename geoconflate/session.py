"""Spark session setup and configuration helpers for this library's jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Data can be heavily skewed toward one street or town, so split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs have many short stages, so cache more generated code and skip call-site capture when building plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

BACKLOG_BYTES_PER_PARTITION = 16 * 1024**2

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_LOW_MEMORY_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16"
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("geoconflate").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the cluster's default parallelism and the configured shuffle partition count."""
    shuffle_partitions = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


@contextmanager
def default_settings(spark: SparkSession, wanted: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily apply the `wanted` settings that are not already set on the session."""
    missing_conf = {
        key: value for key, value in wanted.items() if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


@contextmanager
def stream_state_settings(
    spark: SparkSession, backlog_bytes: int = 0
) -> Iterator[None]:
    """Apply state store defaults to streams started in this context, where the session has no explicit settings.

    State is kept in RocksDB, so it is bounded by executor disk rather than heap. It defaults to one partition
    per core: adaptive execution cannot resize it later, and Spark's default of 200 suits neither a laptop
    nor a cluster. A large backlog raises the partition count, even if shuffle partitions are set explicitly.
    Each executor then keeps many state stores open, so the write buffer size is reduced.
    """
    with default_settings(
        spark, {**_STATE_STORE_CONF, _SHUFFLE_PARTITIONS_KEY: get_parallelism(spark)}
    ):
        base_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        backlog_partitions = backlog_bytes // BACKLOG_BYTES_PER_PARTITION
        try:
            spark.conf.set(
                _SHUFFLE_PARTITIONS_KEY, max(base_partitions, backlog_partitions)
            )
            with default_settings(
                spark,
                (
                    _LOW_MEMORY_STATE_STORE_CONF
                    if backlog_partitions > base_partitions
                    else {}
                ),
            ):
                yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, base_partitions)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which shuffle files are deleted when a query ends instead of at garbage collection."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
