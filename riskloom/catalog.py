"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import (
    evaluation,
    ingest,
    monitoring,
    preparation,
    preprocessing,
    serving,
    steps,
    studies,
    training,
    tuning,
    warehouse,
)
from riskloom.streaming import replay

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    ingest,
    warehouse,
    steps,
    preparation,
    preprocessing,
    training,
    tuning,
    studies,
    evaluation,
    serving,
    monitoring,
    replay,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}
"""Public functions in the job modules with the signature ``(spark, data_dir)``."""
