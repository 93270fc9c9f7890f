"""Every runnable job by name, for the command line and for tests.

A job is a public function of the job modules that takes ``(spark, root)`` first
and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tendero.jobs import loads, reports, summaries


def _jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {name: f for name, f in inspect.getmembers(module, inspect.isfunction)
            if f.__module__ == module.__name__ and not name.startswith("_")
            and list(inspect.signature(f).parameters)[:2] == ["spark", "root"]
            and f.__annotations__.get("return") == "DataFrame"}


JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    **_jobs(reports), **_jobs(loads), **_jobs(summaries)}
