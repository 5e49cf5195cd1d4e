"""SparkSession creation, configuration helpers and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Jobs run many short queries with repeated stages, so codegen is a large share of the runtime.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_session(conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource sizing are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("trayledger")
    return builder.config(map=_DEFAULT_SPARK_CONF | (conf or {})).getOrCreate()


def get_local_session(cores: int, memory: str = "8g") -> SparkSession:
    """Get or create a local-mode session with one shuffle partition per core."""
    return get_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": str(cores),
        }
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a limit.

    By default a batch of long strings can reach 64 MB, and an executor holds several copies of it
    off-heap. The limit is not reset, since a lazy DataFrame only reads it at execution time.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "2m")


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently[T](
    spark: SparkSession, jobs: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark jobs concurrently, so that small ones do not leave the cluster idle.

    Waits for all jobs, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
