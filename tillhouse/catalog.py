"""Query registry. Each query takes a SparkSession and a source location and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "star",
    "reports",
    "plans",
    "publish",
    "incremental",
    "quality",
    "analytics",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage's ``queries`` module, by name."""
    modules = (import_module(f"tillhouse.{package}.queries") for package in AREAS)
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
