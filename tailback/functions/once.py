"""Helpers that prevent Spark from evaluating an expensive expression more than once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def with_column_no_inline(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column whose expression is not re-evaluated by downstream filters.

    Predicate pushdown inlines a projected expression into every filter, but stops at a generator.
    """
    return df.withColumn(name, expression).withColumn(name, explode(array(name)))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]
