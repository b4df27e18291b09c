"""Catalog of the library's built-in queries, keyed by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from creditloom import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all `queries` modules, keyed by name.

    Each function takes a SparkSession and an input directory.
    """
    submodules = pkgutil.iter_modules(plans.__path__, "creditloom.plans.")
    packages = [submodule.name for submodule in submodules if submodule.ispkg]
    modules = [
        import_module(f"{name}.queries") for name in (*packages, "creditloom.streaming")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
