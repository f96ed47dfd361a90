"""Paths on any Hadoop-compatible file system, and the cluster's shared working directory."""

import tempfile
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the default file system."""
        return self._files.makeQualified(self._path).toUri().toString()

    def is_on_local_file_system(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def files_and_bytes(self) -> tuple[int, int]:
        """Return the file count and total size in bytes, including subdirectories."""
        if not self.exists():
            return 0, 0
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def set_time(self, epoch_ms: int) -> None:
        """Set the modification time."""
        self._files.setTimes(self._path, epoch_ms, -1)

    def move_to(self, target: "Location") -> None:
        """Rename to a path that does not exist yet."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete recursively. Use only on paths the caller created during this run."""
        self._files.delete(self._path, True)

    def read(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read().decode()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self.path}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors can reach.

    Only a session on a single machine may name no folder at all; it gets a temporary one.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tailback-"))
    return configured_dir or sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_dir = f"tailback-{spark.sparkContext.applicationId}"
    return f"{get_shared_dir(spark)}/{app_dir}/{prefix}-{uuid.uuid4().hex}"
