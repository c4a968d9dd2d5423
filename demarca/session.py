"""A Spark session with the settings that the jobs are tuned for."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Keys can be skewed: one URL, release or boundary file can account for a large share of rows.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Published logs span many small directories; avoid one listing task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # The streaming queries never drop late rows, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A release check runs on the order of a hundred stages. Cache their generated code for the
    # next batch, and avoid rendering a verbose plan description after each stage.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    # Recording the call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. The jobs give the same results on any other session."""
    builder = SparkSession.builder.appName("demarca").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
