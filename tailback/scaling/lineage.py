"""Intermediate results that survive executor loss, through shared storage or recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tailback.sources.folders import Location, get_shared_dir, new_work_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame that is read several times or must not change."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block. Spark recomputes lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class ScratchTables:
    """Temporary Parquet tables for iterative algorithms.

    Unlike a checkpoint, a written table gives the optimizer accurate size statistics, so
    estimation errors do not compound across iterations.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._root = Location(spark, new_work_dir(spark, prefix))
        self._tables = 0
        self._by_role: dict[str, Location] = {}

    def save(self, rows: DataFrame, role: str | None = None) -> DataFrame:
        """Write the rows and read them back, deleting any previous table with the same ``role``."""
        self._tables += 1
        table_dir = self._root / str(self._tables)
        rows.write.parquet(table_dir.path)
        if role is not None:
            if role in self._by_role:
                self._by_role[role].remove()
            self._by_role[role] = table_dir
        return self._spark.read.schema(rows.schema).parquet(table_dir.path)
