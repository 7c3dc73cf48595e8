"""Every ready-made query, by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans",
    "operators",
    "sources",
    "functions",
    "audits",
    "trends",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of each area's ``queries`` module. Each takes a session and a folder."""
    modules = (import_module(f"mastwatch.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
