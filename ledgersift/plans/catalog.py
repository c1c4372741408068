"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from ledgersift.plans import (
    drift,
    evaluation,
    explain,
    features,
    models,
    preprocessing,
    profiling,
)

Queries = dict[str, Callable[..., DataFrame]]


def discover_queries(module: ModuleType) -> Queries:
    """Return the public functions defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def named_queries() -> Queries:
    """Return the queries from all query modules, keyed by name."""
    modules = (preprocessing, profiling, features, models, evaluation, explain, drift)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
