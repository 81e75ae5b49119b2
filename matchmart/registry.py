"""Registry of named queries, discovered from each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "quality", "audits", "analytics", "models", "streaming")


def discover_queries(*packages: str) -> dict[str, Query]:
    """Return the public query functions of the given packages (all by default), keyed by name."""
    modules = [
        import_module(f"matchmart.{name}.queries") for name in packages or PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
