"""Registry of the queries that run on a data folder, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trayledger.analytics import queries as analytics
from trayledger.audit import queries as audit
from trayledger.billing import queries as billing
from trayledger.models import queries as models
from trayledger.plans import queries as plans
from trayledger.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (billing, plans, audit, analytics, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
