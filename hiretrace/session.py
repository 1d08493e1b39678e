"""SparkSession setup with tuned defaults, and a helper for running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    # Joins rely on AQE to split skewed partitions and to broadcast based on runtime sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # A search runs more small stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Pages are parsed in the scan task, so split even a small fetch log for parallelism.
    "spark.sql.files.openCostInBytes": "1m",
    # Rows contain full HTML pages, so the default batch size of 4096 can exhaust task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SPARK_CONF, **(settings or {})}).getOrCreate()


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``func`` to each item in a thread pool so that its Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
