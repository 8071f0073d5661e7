"""Run independent steps of a job concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently, so stragglers don't leave executors idle, and return their results.

    Their Spark jobs inherit the caller's job group and scheduler pool. If a step fails, its
    exception is raised after the other steps finish.
    """
    # Wrap each step separately, since a wrapper holds a single copy of Spark's local properties.
    wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
        return [future.result() for future in futures]
