"""Registry of named queries. Each query takes a Spark session and a folder of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailmart import plans

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of the `queries` modules under `plans` and `streaming`, keyed by name."""
    subpackages = [
        f"plans.{package.name}" for package in pkgutil.iter_modules(plans.__path__)
    ]
    modules = [
        importlib.import_module(f"trailmart.{subpackage}.queries")
        for subpackage in (*subpackages, "streaming")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
