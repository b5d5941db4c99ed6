"""Predefined queries: functions of ``(spark, data_dir)`` that run one job or report on an input folder.

Queries that depend on the prediction day also accept ``as_of``. Intermediate tables are written to a new scratch folder
under ``spark.checkpoint.dir``; to keep them, call the job directly or use its CLI command. ``sql/`` contains DuckDB
implementations of most queries for cross-checking the results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartcast.plans.day import PredictionDay
from cartcast.sources.inputs import Inputs
from cartcast.sources.store import create_scratch_folder

PREDICTION_DAY = date(2014, 12, 19)


def prediction_day(
    spark: SparkSession, data_dir: str, as_of: date = PREDICTION_DAY
) -> PredictionDay:
    return PredictionDay(Inputs(spark, data_dir), as_of)


def saved(name: str, df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back as a downstream job would."""
    return create_scratch_folder(df.sparkSession).save(name, df, partition_by)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.ispkg
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
