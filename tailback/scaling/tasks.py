"""Helpers for distributing code and data to executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tailback.sources.folders import Location

_ROW_GROUP_BYTES = 128 * 2**20


def runs_in_tasks(function: Callable) -> Callable:
    """Pickle the function's module by value, so executors do not need to import this package.

    The function may use its own module and installed libraries, but no other tailback module.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


def has_too_few_row_groups(spark: SparkSession, path: str) -> bool:
    """Return whether a Parquet table is too small to provide one row group per core."""
    parallelism = spark.sparkContext.defaultParallelism
    num_files, size_bytes = Location(spark, path).files_and_bytes()
    return 0 < num_files < parallelism and size_bytes < parallelism * _ROW_GROUP_BYTES


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition by ``seq`` across all cores, for JSON work that costs more than the shuffle."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "seq")
