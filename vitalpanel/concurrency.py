"""Run independent Spark jobs concurrently so that small jobs share the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8


def run_concurrently[T](
    spark: SparkSession, funcs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run callables in a thread pool and return their results in input order.

    An exception is raised only after all callables have finished.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
    return [future.result() for future in futures]
