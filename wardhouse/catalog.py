"""Job registry. Each job takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = [
    "plans",
    "landing",
    "staging",
    "models",
    "quality",
    "reports",
    "analytics",
    "incremental",
    "streaming",
    "estimation",
]


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's ``jobs`` module, keyed by name."""
    modules = [import_module(f"wardhouse.{package}.jobs") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
