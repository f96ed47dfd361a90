"""Builders for small test inputs. Times are offsets in ms from ``T0``, a UTC midnight."""

import json
from itertools import count
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tailback.sources.channels import TableChannel
from tailback.streaming.runner import Run
from tests.awkward_data import SCHEMAS, write_table

T0 = 1_704_067_200_000


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))
    )


def reading(at: int, v: float, segment: int = 1, **others) -> dict:
    """Build a reading equivalent to six vehicles, enough for its window to qualify for a warning."""
    defaults = {"grade": "gradeTwo", "q": 21_600.0, "k": 40.0}
    return defaults | {"segment_id": segment, "event_ms": T0 + at, "v": v} | others


def readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a DataFrame of segment readings, with ``seq`` assigned in list order."""
    return make_dataframe(
        spark, "segment_readings", [{"seq": seq} | row for seq, row in enumerate(rows)]
    )


def messages(spark: SparkSession, payloads: list[str | None]) -> DataFrame:
    rows = [
        {"seq": seq, "received_at": T0 * 1000, "payload": payload}
        for seq, payload in enumerate(payloads)
    ]
    return make_dataframe(spark, "reading_messages", rows)


def reading_json(at: int, v: float = 50.0, segment: int = 1, **others) -> str:
    defaults = {
        "segmentId": segment,
        "grade": "gradeTwo",
        "q": 21_600.0,
        "v": v,
        "k": 40.0,
    }
    return json.dumps(defaults | {"timestamp": T0 + at} | others)


def crossing_json(
    at: int, speed: float = 10.0, vehicles: int = 11, intersection: int = 1
) -> str:
    fields = {
        "intersectionId": intersection,
        "avgSpeed": speed,
        "vehicleCount": vehicles,
    }
    return json.dumps(fields | {"timestamp": T0 + at})


def warning_json(
    at: int = 0, level: str | None = "risky", segment: int = 1, **others
) -> str:
    segment_fields = {
        "segmentId": segment,
        "grade": "gradeTwo",
        "avgSpeed": 25.0,
        "totalVehicles": 6.0,
    }
    window_fields = {
        "windowStart": T0 + at,
        "windowEnd": T0 + at + 10_000,
        "level": level,
    }
    return json.dumps(segment_fields | window_fields | others)


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[0] for row in df.orderBy(*order_by or [name]).select(name).collect()]


def tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def read_output_lines(output_dir: str) -> list[str]:
    """Return the sorted lines of all Spark part files under a directory."""
    files = Path(output_dir).rglob("part-*")
    return sorted(line for file in files for line in file.read_text().splitlines())


class StreamFixture:
    """A message log that tests append to one file at a time, and the ``Run`` that reads it."""

    def __init__(self, base_dir: Path):
        self._folder = base_dir / "inbox"
        self._folder.mkdir()
        self._seq, self._files = count(1), count(1)
        self.run = Run(TableChannel(str(self._folder)), str(base_dir / "progress"))

    def deliver(self, *payloads: str | None, received: int = 0) -> None:
        self.deliver_rows(
            [(next(self._seq), (T0 + received) * 1000, payload) for payload in payloads]
        )

    def deliver_rows(self, rows: list[tuple]) -> None:
        """Write rows to a new file atomically, since a running query may be polling the directory."""
        temp_path = self._folder / "_draft"
        write_table(temp_path, "reading_messages", rows)
        temp_path.rename(self._folder / f"{next(self._files)}.parquet")
