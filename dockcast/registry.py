"""Registry of predefined queries: the public functions taking ``(spark, data_dir)`` in each ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "search",
    "analytics",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions keyed by name, in package order."""
    modules = (
        importlib.import_module(f"dockcast.{package}.queries") for package in _PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
