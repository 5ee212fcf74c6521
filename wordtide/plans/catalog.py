"""Discovery of named queries and their reference SQL."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wordtide import plans

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("catalog", "inputs", "sql_parts")


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(plans.__path__))
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}")
        for name in module_names
        if name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
