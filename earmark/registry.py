"""Registry of the built-in queries available to the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "preparation",
    "marts",
    "quality",
    "reports",
    "engagement",
    "discovery",
    "models",
    "plans",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module by name. Each takes a SparkSession and a data folder."""
    modules = (import_module(f"earmark.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
