"""Registry of built-in queries by name. Each takes a SparkSession and a table directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobgauge.analysis import queries as analysis
from jobgauge.loading import queries as loading
from jobgauge.models import queries as models
from jobgauge.plans import queries as plans
from jobgauge.streaming import queries as streaming

NAMED_QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, loading, analysis, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
