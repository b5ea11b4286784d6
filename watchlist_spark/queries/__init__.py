"""Predefined queries that run every job and report against a directory of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Output files and tables go to
scratch space, so the data directory is never modified; the jobs in ``plans`` and ``streaming``
take explicit paths. Each module has a companion ``_sql`` module with the equivalent DuckDB SQL,
where the logic can be expressed in SQL. The tests compare the results of the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Modules scanned for query functions.
QUERY_MODULES = (
    "catalog",
    "extraction",
    "statements",
    "workflows",
    "drops",
    "loading",
    "uploads",
    "reports",
    "upkeep",
    "streams",
    "screening",
    "analysis",
)


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by function name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
