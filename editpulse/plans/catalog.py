"""Discover the available plans and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from editpulse import plans

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return every public ``(spark, data_dir)`` function defined in this package, keyed by name."""
    plans_by_name = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and parameters == ["spark", "data_dir"]:
                plans_by_name[name] = function
    return plans_by_name
