"""File-based tables with atomic, exactly-once batch writes.

A batch (``delivery`` in paths and method names) is a micro-batch or a daily load whose name is
stable across retries. Its rows are written to a hidden staging directory that is then renamed, so
readers never see a partial batch and a retry skips one that is already committed. Like Spark's own
checkpoints, this requires a file system with atomic renames.
"""

import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tailback.sources.folders import Location

_MANIFEST = "_manifest"


@contextmanager
def drafting(parent: Location, name: str) -> Iterator[Location]:
    """Yield a hidden staging directory and rename it to ``parent/name`` on success."""
    staging_dir = parent / f"_draft-{uuid.uuid4().hex}"
    try:
        yield staging_dir
        staging_dir.move_to(parent / name)
    except Exception:
        staging_dir.remove()
        raise


class AppendTable:
    """An append-only table with one ``delivery=<name>`` partition per batch.

    Any Spark job can read it as an ordinary partitioned table, and multiple jobs may append to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Collection[str] = (),
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by

    def has(self, batch_name: str) -> bool:
        return (self._root / f"delivery={batch_name}").exists()

    def deliveries(self) -> list[str]:
        partitions = (name.partition("=") for name in self._root.names())
        return [name for key, _, name in partitions if key == "delivery"]

    def append(self, rows: DataFrame, batch_name: str) -> None:
        """Append the rows, unless this batch is already committed."""
        if not self.has(batch_name):
            with drafting(self._root, f"delivery={batch_name}") as staging_dir:
                writer = rows.select(*self._schema.names).write
                writer.partitionBy(*self._partition_by).parquet(staging_dir.path)

    def read(self, batch_name: str | None = None) -> DataFrame:
        """Read the whole table, or a single batch if one is given."""
        folder = (
            self._root if batch_name is None else self._root / f"delivery={batch_name}"
        )
        if not folder.exists():
            return empty_dataframe(self._spark, self._schema)
        df = self._spark.read.schema(self._schema).parquet(folder.path)
        return df.select(*self._schema.names)


@dataclass(frozen=True)
class Manifest:
    """A table version's schema, partition directories (``<version>/period=<n>``) and metadata."""

    schema: str
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def folders_of(self, periods: Collection[int] | None) -> list[str]:
        return [
            path
            for path in self.folders
            if periods is None or period_of(path) in periods
        ]


class VersionedTable:
    """A single-writer table that supports appends, full overwrites and partition overwrites.

    Each batch adds a ``<number>_<batch_name>`` directory with the partitions it changes and a
    manifest of all current partitions, so a reader opens one manifest regardless of table history.
    ``period`` is the partition expression; an update rewrites only the affected partitions.

    A writer deletes its own superseded directories one batch later, giving readers time to finish.
    It never deletes directories from earlier runs; ``outdated`` lists those.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, period: Column | None = None
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._blank = Manifest(schema)
        self.period = period
        self._own_folders: set[str] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table for reading, using the schema in its latest manifest."""
        root = Location(spark, path)
        if not (versions := _list_versions(root)):
            raise FileNotFoundError(f"{path} is no versioned table")
        return cls(spark, path, _manifest(root / versions[-1]).schema)

    def exists(self) -> bool:
        return bool(_list_versions(self._root))

    def has(self, batch_name: str) -> bool:
        return any(
            _parse_batch_name(version) == batch_name
            for version in _list_versions(self._root)
        )

    def manifest(self) -> Manifest:
        return self._latest(_list_versions(self._root))

    def periods_of(self, rows: DataFrame) -> set[int]:
        """Collect the rows' distinct periods. Periods are time ranges, so the result is small."""
        return {row[0] for row in rows.select(self.period).distinct().collect()}

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the latest version of the given partitions, or of the whole table."""
        return self._read(self.manifest().folders_of(periods))

    def read_delivery(self, batch_name: str) -> DataFrame:
        """Read the rows written by one batch."""
        versions = _list_versions(self._root)
        return self._read([v for v in versions if _parse_batch_name(v) == batch_name])

    def replace(
        self,
        rows: DataFrame,
        batch_name: str | None = None,
        periods: Collection[int] | None = None,
        order: Collection[str] = (),
        notes: Callable[[DataFrame], dict] | None = None,
    ) -> None:
        """Overwrite ``periods`` (default: all) with ``rows``, unless the batch is already committed.

        If ``periods`` is empty, the rows are appended. Files are sorted by ``order``, and ``notes``
        computes manifest metadata from the written rows.
        """
        versions = _list_versions(self._root)
        if batch_name in map(_parse_batch_name, versions):
            return
        previous = self._latest(versions)
        version_number = int(versions[-1].partition("_")[0]) + 1 if versions else 1
        version = f"{version_number:010d}_{batch_name or uuid.uuid4().hex}"
        rows = rows.select(*self._schema.names)
        if self.period is None:
            rows = rows.withColumn("period", lit(0))
        else:
            rows = rows.withColumn("period", self.period).hint("rebalance", "period")
        with drafting(self._root, version) as staging_dir:
            sorted_df = rows.sortWithinPartitions("period", *order)
            sorted_df.write.partitionBy("period").parquet(staging_dir.path)
            written = {
                f"{version}/{name}"
                for name in staging_dir.names()
                if name.startswith("period=")
            }
            folders = (
                set(previous.folders) - set(previous.folders_of(periods)) | written
            )
            staged = [
                folder.replace(version, staging_dir.name, 1) for folder in written
            ]
            metadata = notes(self._read(staged)) if notes else {}
            updated = Manifest(
                previous.schema, sorted(folders), previous.notes | metadata
            )
            (staging_dir / _MANIFEST).create_text(json.dumps(asdict(updated)))
        self._own_folders |= {version, *written}
        for folder in self._own_folders - _referenced_paths(
            [*versions[-1:], version], [previous, updated]
        ):
            (self._root / folder).remove()
            self._own_folders.remove(folder)

    def outdated(self) -> list[str]:
        """List paths that the last two versions do not reference and that are safe to delete."""
        versions = _list_versions(self._root)
        referenced = _referenced_paths(
            versions[-2:], [_manifest(self._root / v) for v in versions[-2:]]
        )
        unreferenced = [version for version in versions if version not in referenced]
        for version in referenced.intersection(versions):
            names = (
                name
                for name in (self._root / version).names()
                if name.startswith("period=")
            )
            unreferenced += {f"{version}/{name}" for name in names} - referenced
        return [(self._root / folder).path for folder in sorted(unreferenced)]

    def _latest(self, versions: list[str]) -> Manifest:
        return _manifest(self._root / versions[-1]) if versions else self._blank

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(f"{self._root.path}/{folder}" for folder in folders))


def period_of(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _list_versions(root: Location) -> list[str]:
    return [name for name in root.names() if re.match(r"\d{10}_", name)]


def _parse_batch_name(version: str) -> str:
    return version.partition("_")[2]


def _manifest(version: Location) -> Manifest:
    return Manifest(**json.loads((version / _MANIFEST).read_text()))


def _referenced_paths(versions: list[str], manifests: list[Manifest]) -> set[str]:
    """Return the versions, their manifests' partition directories and those directories' parents."""
    folders = {folder for manifest in manifests for folder in manifest.folders}
    return {*versions, *folders, *(folder.partition("/")[0] for folder in folders)}


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
