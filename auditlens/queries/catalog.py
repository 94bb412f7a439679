"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from auditlens.queries import (
    accounts,
    dashboard,
    database,
    estimates,
    explore,
    exports,
    findings,
    integrity,
    loading,
    logins,
    logs,
    network,
    overview,
    reports,
    schedule,
    timestamps,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    overview,
    schedule,
    exports,
    accounts,
    database,
    logins,
    network,
    timestamps,
    integrity,
    logs,
    explore,
    findings,
    estimates,
    dashboard,
    reports,
    loading,
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `module` whose first parameter is named `spark`."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


QUERIES = {
    name: query
    for module in _QUERY_MODULES
    for name, query in discover_queries(module).items()
}
