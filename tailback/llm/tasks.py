"""Helpers for running this package's Arrow and NumPy code in Spark tasks."""

import io
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tailback.llm.batches import BATCH_BYTES, iter_chunk_slices
from tailback.llm.columns import columns_except, expand_struct_once
from tailback.scaling.lineage import ScratchTables
from tailback.session import configured
from tailback.sources.folders import Location, new_work_dir

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


class StepMaterializer(ScratchTables):
    """Materializes the steps of a long job, letting Spark clean up shuffle files after each one."""

    def save(self, rows: DataFrame, role: str | None = None) -> DataFrame:
        with configured(rows.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
            return super().save(rows, role)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It may yield any number of batches."""
    _distribute_library(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def with_computed_columns(
    rows: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    input_col: str = "text",
    batch_size: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to bounded chunks of ``input_col``.

    Only the input column is sent to Python, and only once, regardless of how the result is used.
    """
    _distribute_library(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @arrow_udf(output_schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for chunk_slice in iter_chunk_slices(values, batch_size):
                columns = compute(values[chunk_slice])
                yield pa.StructArray.from_arrays(columns, output_schema.names).cast(
                    arrow_type
                )

    return rows.select(
        *columns_except(rows, output_schema.names),
        expand_struct_once(compute_udf(input_col)),
    )


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to executors via shared storage, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        zip_location = Location(spark, f"{new_work_dir(spark, 'library')}.zip")
        zip_location.create(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_location.uri)
    _contexts_with_library.add(spark.sparkContext)
