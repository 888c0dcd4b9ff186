"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattmix.queries import (
    cleaning,
    dashboard,
    ingestion,
    marts,
    metering,
    mix,
    models,
    plants,
    reports,
    revisions,
    streams,
)

_MODULES = (
    ingestion,
    cleaning,
    marts,
    reports,
    dashboard,
    revisions,
    mix,
    plants,
    metering,
    models,
    streams,
)

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
