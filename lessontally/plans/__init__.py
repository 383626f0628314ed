"""Predefined queries that take ``(spark, data_dir)`` and return a DataFrame.

A plan passes the tables in ``data_dir`` to an operator, a job or a stream. Dates are keyword
arguments with defaults chosen for Q1 2024 data. Plans that write output use ``work_dir`` if given,
or a new directory under ``spark.checkpoint.dir`` otherwise.

If a plan can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds the equivalent DuckDB
query for the default arguments. The tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Discover all plans in this package and return them keyed by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                plans[name] = function
    return plans
