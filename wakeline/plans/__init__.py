"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Each module has a companion `<module>_sql` with the equivalent DuckDB queries, where they can be expressed in SQL.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MODULES = (
    "preprocessing",
    "quality",
    "analytics",
    "store",
    "runs",
    "traffic",
    "tracks",
    "learning",
    "streams",
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries (the public functions of the modules in `MODULES`), keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in MODULES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
