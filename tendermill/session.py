"""SparkSession configuration and helpers for the library's jobs.

Results never depend on these settings, so the jobs can run in any session.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when not already set by the caller or the cluster.
DEFAULT_SETTINGS = {
    # Joins are structured so that adaptive query execution (AQE) can split a skewed key across tasks.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when the smaller side's partitions are below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Reports compress about 10x and are expensive to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # Lets one task write valid and rejected rows, or several table partitions, concurrently without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tendermill").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, DEFAULT_SETTINGS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session in the same application, copying the SQL settings but not the temporary views."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_default_settings(
    spark: SparkSession, df: DataFrame, settings: Mapping[str, str]
) -> DataFrame:
    """Bind `df` to a cloned session that uses `settings` as defaults, leaving concurrent jobs unaffected."""
    cloned_session = clone_session(spark)
    apply_default_settings(cloned_session, settings)
    # A union inherits the session of its left DataFrame.
    return cloned_session.range(0).drop("id").unionByName(df, allowMissingColumns=True)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], object]]
) -> list:
    """Run independent steps concurrently, so small stages do not leave executors idle, and return their results.

    Waits for all steps before returning or raising the first error in step order. Jobs inherit the caller's job group.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any `settings` that are not already set on the session, and return the applied keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
