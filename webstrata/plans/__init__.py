"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``. To keep the output,
call the job directly or use the CLI.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all query functions in this package, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if not info.ispkg
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }
