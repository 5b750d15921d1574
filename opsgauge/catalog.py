"""Discover query functions across packages and index them by name."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame

# Queries in these packages work on stored or archived layers. The others run jobs and require an archive.
LAYER_PACKAGES = ("opsgauge.gold", "opsgauge.dashboard", "opsgauge.insights")
PACKAGES = (
    "opsgauge.plans",
    "opsgauge.silver",
    *LAYER_PACKAGES,
    "opsgauge.workforce",
    "opsgauge.streaming",
)


def discover_queries(
    packages: Iterable[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in packages]
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
