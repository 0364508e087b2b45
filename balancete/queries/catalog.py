"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balancete.queries import (
    claims,
    ledger,
    listings,
    loading,
    models,
    quality,
    registry,
    reports,
    search,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    listings,
    loading,
    reports,
    search,
    registry,
    claims,
    ledger,
    quality,
    models,
    streams,
    steps,
)

_PARSERS = {int: int, date: date.fromisoformat}


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    }


def parameters(query: Query) -> dict[str, object]:
    """Map a query's parameters to their defaults, excluding the session and folder."""
    _, _, *extra_parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in extra_parameters}


def parse_settings(query: Query, settings: Iterable[str]) -> dict[str, object]:
    """Parse strings such as ``year=2023`` into arguments, each cast to the type of its default."""
    defaults, arguments = parameters(query), {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{query.__name__} takes {list(defaults)}, but not {name!r}"
            )
        arguments[name] = _PARSERS.get(type(defaults[name]), str)(raw_value)
    return arguments
