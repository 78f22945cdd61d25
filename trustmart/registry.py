"""Registry of named queries: the public functions of each package's ``queries`` module.

Each query takes a SparkSession and a directory of input tables, and returns a DataFrame.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "models",
    "sources",
    "history",
    "quality",
    "incremental",
    "plans",
    "analytics",
    "ml",
    "steps",
)


def public_functions(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module``, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by name."""
    modules = [import_module(f"trustmart.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in public_functions(module).items()
    }
