"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clicktill.queries import contacts, feeds, jobs, predictions, revenue, streams

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (feeds, contacts, revenue, jobs, streams, predictions)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
