"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lotledger.plans import audits, billing, boards, estimates, feeds, reports, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (feeds, billing, boards, audits, reports, estimates, streams)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
