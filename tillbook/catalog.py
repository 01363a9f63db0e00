"""Registry of the built-in queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook.analytics import queries as analytics
from tillbook.models import queries as models
from tillbook.plans import queries as plans
from tillbook.quality import queries as quality
from tillbook.sources import queries as sources
from tillbook.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the `queries` modules by name. Each takes a session and a data folder."""
    return {
        name: function
        for module in (sources, plans, quality, analytics, streaming, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
