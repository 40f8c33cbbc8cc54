"""Registry of all predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import (
    attribution,
    customers,
    estimates,
    exports,
    follow_up,
    products,
    revenue,
    runs,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        exports,
        runs,
        revenue,
        attribution,
        customers,
        products,
        follow_up,
        estimates,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
