"""Spark session helpers with defaults tuned for these jobs. Any other session also works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # A feature plan generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let each task write its year or month partitions concurrently to avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "20",
    # Spark never reads these optional statistics, and they add overhead for every value written.
    "spark.hadoop.parquet.size.statistics.enabled": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get(_SHUFFLE_PARTITIONS_KEY))


def compute_num_partitions(
    spark: SparkSession, num_rows: int, rows_per_partition: int
) -> int:
    """Return the partition count needed for ``num_rows``, at least the shuffle partition count."""
    return max(get_shuffle_partitions(spark), -(-num_rows // rows_per_partition))


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the launcher's setting."""
    builder = SparkSession.builder.appName("shelfcast")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_CONFIG, **(config or {})}).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark
