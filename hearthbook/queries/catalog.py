"""Query lookup by name for the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hearthbook.queries import (
    bank_exports,
    curation,
    inspection,
    learned,
    loading,
    lookups,
    reconciliation,
    reports,
    sheet_files,
    sheets,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    *(bank_exports, sheet_files, sheets, loading, reconciliation, curation),
    *(lookups, reports, inspection, streams, learned),
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
