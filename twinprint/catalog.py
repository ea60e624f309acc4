"""Registry of the jobs available to the CLI, keyed by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from twinprint.plans import (
    chemistry,
    clusters,
    hashing,
    history,
    lookups,
    preparation,
    profiling,
    replicas,
    runs,
    screens,
    updates,
)
from twinprint.streaming import jobs as streams

MODULES = (
    preparation,
    profiling,
    replicas,
    hashing,
    runs,
    clusters,
    lookups,
    screens,
    chemistry,
    history,
    updates,
    streams,
)


def jobs(
    modules: Iterable[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``spark`` first and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and function.__annotations__.get("return") is DataFrame
        and list(inspect.signature(function).parameters)[:1] == ["spark"]
        and not name.startswith("_")
    }
