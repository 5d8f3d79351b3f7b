"""Discover the predefined queries in each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = (
    "sources",
    "plans",
    "warehouse",
    "reports",
    "vision",
    "analytics",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions that require only `spark` and `data_dir`, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        module = import_module(f"feedmart.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            required_params = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            if is_public and required_params == ["spark", "data_dir"]:
                queries[name] = function
    return queries
