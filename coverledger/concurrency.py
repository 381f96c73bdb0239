"""Run independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle.

Each thread inherits the caller's job group, so cancelling the caller also cancels the thread's
jobs. Its scratch directories are cleaned up together with the caller's.
"""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Item, Result](
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool and return the results in input order.

    If a call fails, the others still finish before its exception is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [_submit_with_context(pool, spark, work, item) for item in items]
    return [future.result() for future in futures]


@contextmanager
def meanwhile[Result](
    spark: SparkSession, work: Callable[..., Result], *arguments: object
) -> Iterator[Future[Result]]:
    """Run ``work`` in a background thread. On exit, wait for it and propagate any exception."""
    with ThreadPoolExecutor() as pool:
        future = _submit_with_context(pool, spark, work, *arguments)
        yield future
    future.result()


def _submit_with_context[Result](
    pool: ThreadPoolExecutor,
    spark: SparkSession,
    work: Callable[..., Result],
    *arguments: object,
) -> Future[Result]:
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(work), *arguments
    )
