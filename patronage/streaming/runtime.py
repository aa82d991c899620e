"""Helpers for running streaming queries against a workspace."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronage.scratch import is_local_mode
from patronage.sources.workspace import Workspace

# Set to a duration such as "1 minute" to keep streams running instead of stopping once caught up.
INTERVAL_SETTING = "spark.patronage.stream.interval"

# Defaults applied to each query unless already set on the session.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_MAINTENANCE_INTERVAL_SECONDS = 300
_QUERY_START_LOCK = Lock()


def run(
    writer: DataStreamWriter,
    workspace: Workspace,
    name: str,
    maintenance_fn: Callable[[], None] = lambda: None,
) -> None:
    """Run a query from its workspace checkpoint until it terminates, propagating any query failure.

    ``maintenance_fn`` is called every few minutes while the query runs, and once more after it finishes.
    """
    interval = workspace.spark.conf.get(INTERVAL_SETTING, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = _start_query(
        workspace.spark,
        writer.option("checkpointLocation", workspace.checkpoint_path(name)),
    )
    try:
        while not query.awaitTermination(_MAINTENANCE_INTERVAL_SECONDS):
            maintenance_fn()
        maintenance_fn()
    finally:
        query.stop()


def write_stream_updates(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent."""
    run(
        stream.writeStream.outputMode("update").foreachBatch(write_batch),
        workspace,
        name,
    )


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with temporary session defaults. It copies the config at startup, so they are unset afterwards."""
    defaults = dict(STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 overloads a single machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _QUERY_START_LOCK:
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in missing_keys:
                spark.conf.set(key, defaults[key])
            return writer.start()
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
