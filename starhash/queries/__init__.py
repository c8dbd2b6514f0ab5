"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries run on the raw input with default settings and write any output to a new directory under
``spark.checkpoint.dir``. Use ``starhash.plans.run.run_defaults`` to override the settings or
supply stored events. To keep the output tables, start a ``Run`` and call its jobs instead.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries by name, discovered from the public functions of the subpackages."""
    packages = [
        info.name
        for info in pkgutil.iter_modules(__path__, f"{__name__}.")
        if info.ispkg
    ]
    return {
        name: function
        for package in packages
        for name, function in vars(importlib.import_module(package)).items()
        if inspect.isfunction(function)
        and function.__module__ == package
        and name[0] != "_"
    }
