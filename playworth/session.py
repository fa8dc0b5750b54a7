"""SparkSession setup for the CLI and a helper for running Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def job_session(job_name: str) -> SparkSession:
    """Start or join a session; master, sizing and ``spark.checkpoint.dir`` are the cluster's.

    Adaptive execution splits hot join keys and sizes broadcasts, so the jobs insist on it.
    """
    return (
        SparkSession.builder.appName(f"playworth {job_name}")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently in the caller's job group; return results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
