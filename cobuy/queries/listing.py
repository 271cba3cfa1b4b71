"""Registry of the available analyses, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cobuy.queries import (
    assortment,
    customers,
    estimates,
    files,
    learning,
    maintenance,
    mining,
    patterns,
    rules,
    streams,
)

Analysis = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    files,
    maintenance,
    mining,
    patterns,
    rules,
    customers,
    streams,
    estimates,
    assortment,
    learning,
)


def get_all_analyses() -> dict[str, Analysis]:
    """Return every public function defined in the analysis modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
