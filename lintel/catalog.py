"""Registry of built-in queries, used by the CLI and the tests."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from lintel import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_Function = TypeVar("_Function", bound=Query)
_listed: dict[str, Query] = {}


def query(function: _Function) -> _Function:
    """Register a function taking ``(spark, data_dir)`` under its own name and return it unchanged."""
    _listed[function.__name__] = function
    return function


def queries() -> dict[str, Query]:
    """Import all job modules and return the functions registered with ``@query``, keyed by name."""
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(_listed)
