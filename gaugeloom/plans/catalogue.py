"""Registry of all predefined queries, keyed by names such as ``climate.hourly_mean``."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.plans import citations, climate, traffic, web

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    f"{module.__name__.rpartition('.')[2]}.{name}": function
    for module in (climate, traffic, web, citations)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
