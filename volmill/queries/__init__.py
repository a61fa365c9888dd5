"""Predefined queries over a folder of input tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a job does so in a temporary warehouse and returns the job's output as read back from storage.

Where a result can be expressed in SQL, a ``.sql`` file of the same name is stored next to the query. It is a simple
DuckDB reference implementation, not written for scale, that the tests compare the query against. A ``{name}``
placeholder in such a file expands to the named statement as a subquery.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def sql_statement(name: str) -> str:
    """Return the named SQL statement with its placeholders recursively expanded into subqueries."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{sql_statement(match[1])})", template
    )
