"""Registry of built-in queries. Each takes a session and a directory of input tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "operators.queries",
    "sources.queries",
    "plans.queries",
    "streaming.queries",
    "audits.queries",
    "analysis.queries",
    "models.queries",
    "operators.step_queries",
)


def queries() -> dict[str, Query]:
    modules = (import_module(f"rainroute.{name}") for name in _MODULES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
