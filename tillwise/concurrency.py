"""Submit independent Spark actions concurrently, so that short jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(func, *args, **kwargs)`` for a thread pool. On exit, wait for all calls and propagate errors."""
    futures: list[Future] = []
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)

    def submit(func: Callable, *args, **kwargs) -> Future:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(func), *args, **kwargs
        )
        futures.append(future)
        return future

    try:
        yield submit
        for future in futures:
            future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Call ``func`` on every item concurrently and return the results in order."""
    with side_by_side(spark) as submit:
        futures = [submit(func, item) for item in items]
    return [future.result() for future in futures]
