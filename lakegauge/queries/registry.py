"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakegauge.queries import (
    crawls,
    estimates,
    inventory,
    learning,
    manifests,
    overlaps,
    privacy,
    profiles,
    structure,
)

QUERY_MODULES = (
    inventory,
    profiles,
    manifests,
    overlaps,
    structure,
    privacy,
    estimates,
    learning,
    crawls,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
