"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger import queries

Query = Callable[[SparkSession, str], DataFrame]

_NON_QUERY_MODULES = ("catalog", "common")


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in this package's query modules, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(queries.__path__)
        if info.name not in _NON_QUERY_MODULES
    )
    modules = (
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    )
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
