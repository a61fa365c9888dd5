"""SparkSession configuration tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits skewed partitions in joins and writes, and chooses broadcast joins from runtime size statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark fails to read Parquet files with nanosecond timestamps written by pandas.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # The jobs share many stages, which would be recompiled repeatedly with the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, compiling a generated class first queries the driver for each name it references.
    "spark.sql.artifact.isolation.enabled": "false",
    # Every AQE update regenerates the full plan description for the Spark UI, even though the UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "volmill",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession, using ``local_cores`` local threads if given, or else the spark-submit master."""
    conf = dict(SETTINGS)
    if local_cores:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(local_cores),
            LISTING_PARALLELISM_CONF: str(local_cores),
            OPEN_COST_CONF: "512k",
            # Batch jobs benefit more from GC throughput than from short pause times.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=conf | dict(settings or {}))
        .getOrCreate()
    )


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core, unless listing parallelism is already configured.

    By default Spark launches a task per file or directory, and task startup costs far more than the listing itself.
    """
    n_tasks = spark.conf.get(
        LISTING_PARALLELISM_CONF, str(spark.sparkContext.defaultParallelism)
    )
    return temporary_setting(spark, LISTING_PARALLELISM_CONF, n_tasks)


def batched_reading(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pack four times as many small files into each task, unless the file open cost is already set."""
    return temporary_setting(
        spark, OPEN_COST_CONF, spark.conf.get(OPEN_COST_CONF, "1m")
    )
