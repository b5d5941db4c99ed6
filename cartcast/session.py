"""SparkSession configuration tuned for these jobs. The settings affect performance only, not results."""

from pyspark import SparkConf
from pyspark.sql import SparkSession

SETTINGS = {
    # Avoid generating a single method too large to JIT-compile for wide feature stages.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A run generates a few hundred classes. Cache them all and reuse them across identical stages.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # On small datasets, formatting wide plans and capturing column call sites costs more than running the queries.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-key sketches are small enough to keep many in a hash table, so delay the fallback to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # Tables have one partition per day or model, few enough to list on the driver without a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Streaming queries keep state for every pair. Use RocksDB so that the state does not have to fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    conf = SparkConf().setAll([*SETTINGS.items(), *(overrides or {}).items()])
    builder = SparkSession.builder.appName("cartcast").config(conf=conf)
    return (builder.master(master) if master else builder).getOrCreate()
