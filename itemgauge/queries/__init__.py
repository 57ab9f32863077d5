"""Predefined analyses of a question bank.

Each takes ``(spark, data_dir)``, where ``data_dir`` holds the bank's tables as ``<name>.parquet``,
and returns a DataFrame. Analyses that can be expressed in SQL have a matching ``*_SQL`` reference
query in DuckDB's dialect, and the tests compare the two. Analyses that run a whole job write its
output to the session's scratch directory; call the job in ``itemgauge.plans`` to keep the files.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Analysis = Callable[[SparkSession, str], DataFrame]


def discover_analyses() -> dict[str, Analysis]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = [
        importlib.import_module(module_info.name) for module_info in module_infos
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
