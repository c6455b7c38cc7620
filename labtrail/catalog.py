"""Registry of built-in queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "rules",
    "plans",
    "sinks",
    "quality",
    "mining",
    "reports",
    "models",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and a `LabData` directory, and is described by its docstring."""
    modules = [import_module(f"labtrail.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
