"""Registry for looking up queries by name at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chaintally.queries import (
    audits,
    blocks,
    graphs,
    ledger,
    loading,
    lookups,
    mempool,
    models,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: func
    for module in (
        loading,
        blocks,
        ledger,
        audits,
        lookups,
        mempool,
        reports,
        graphs,
        streams,
        models,
    )
    for name, func in vars(module).items()
    if inspect.isfunction(func)
    and func.__module__ == module.__name__
    and not name.startswith("_")
}


def purpose(name: str) -> str:
    """Return the first line of the named query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
