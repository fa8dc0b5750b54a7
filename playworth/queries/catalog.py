"""Discover the named queries for lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playworth.queries import (
    audience,
    audits,
    clusters,
    compliance,
    economics,
    extraction,
    offers,
    predictions,
    reports,
    segmentation,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    audience,
    compliance,
    extraction,
    segmentation,
    clusters,
    offers,
    economics,
    reports,
    audits,
    streams,
    predictions,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
