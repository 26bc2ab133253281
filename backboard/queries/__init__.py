"""Predefined queries. Each takes ``(spark, data_dir)`` and runs over a folder of exported tables.

Queries that write data use a new folder under ``spark.checkpoint.dir`` and return the data read back
from it. Where a plain SQL equivalent exists, it is stored in ``sql/`` under the query's name.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "sending",
    "bronze",
    "silver",
    "gold",
    "dashboard",
    "audits",
    "analysis",
    "live",
    "learning",
    "drills",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
