"""Registry of named queries: functions in the query modules whose first parameters are `spark` and `data_dir`."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = (
    "playmart.plans.queries",
    "playmart.plans.steps",
    "playmart.audits.queries",
    "playmart.maintenance.queries",
    "playmart.matching.queries",
    "playmart.reports.queries",
    "playmart.discovery.queries",
    "playmart.models.queries",
    "playmart.streaming.queries",
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
