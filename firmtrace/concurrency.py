"""Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Action = Callable[[], Any]


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[[Action], Future]]:
    """Yield a function that submits actions in the caller's job group and context. Wait for all of them on exit."""
    with ThreadPoolExecutor() as pool:
        yield lambda action: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )


def run_concurrently(spark: SparkSession, *actions: Action) -> list[Any]:
    """Run all actions concurrently and return their results in order."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
