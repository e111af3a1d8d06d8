"""Spark sessions tuned for these jobs. The settings do not affect job results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen exceeds that when
# casting 61 columns. This limit disables it for such stages, making them about twice as fast.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_JIT_BYTES = "8000"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and micro-batches reuse more generated classes than the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    _METHOD_LIMIT: _JIT_BYTES,
}


def create_cluster_session() -> SparkSession:
    """Get or create a session whose master and resources come from `spark-submit`."""
    return SparkSession.builder.appName("tenderlens").config(map=SETTINGS).getOrCreate()


def create_local_session(cores: int, memory: str = "4g") -> SparkSession:
    """Get or create a local session with one shuffle partition per core."""
    return (
        SparkSession.builder.appName("tenderlens")
        .master(f"local[{cores}]")
        .config(map=SETTINGS)
        .config("spark.driver.memory", memory)
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def wide_rows(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job that processes all lot columns to apply `hugeMethodLimit` if it is unset."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with default_setting(spark, _METHOD_LIMIT, _JIT_BYTES):
            return job(spark, *args, **kwargs)

    return wrapper
