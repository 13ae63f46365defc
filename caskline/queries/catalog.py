"""Discovery of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from caskline.queries import (
    cycles,
    editing,
    insights,
    loading,
    quality,
    reporting,
    revenue,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name, in definition order."""
    return {
        name: function
        for module in (
            cycles,
            loading,
            editing,
            reporting,
            quality,
            revenue,
            insights,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_description(query: Callable) -> str:
    """Return the first line of the query's docstring as its description."""
    return inspect.getdoc(query).splitlines()[0].replace("``", "`")
