"""Warning history storage: partitioned by date, bucketed by segment, and replicated over JDBC."""

import re
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    isnull,
    lit,
    pmod,
    struct,
    to_json,
    unix_date,
    xxhash64,
)

from tailback.functions.times import DAY_MS, warning_date
from tailback.scaling.ordering import with_increasing_ids, with_row_numbers
from tailback.sources.stores import VersionedTable, period_of
from tailback.sources.tables import WARNING_HISTORY, write_table

_SEGMENT_SORT_COLUMNS = ("segment_id", "warning_time", "warning_id")


class HistoryTable:
    """Warning history partitioned by UTC date and sorted by segment, with one writer at a time.

    The consumer appends to it, maintenance rewrites changed partitions, and lookups read it. In
    addition to the history columns, each row stores the ``seq`` of its source message, if any.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        day = unix_date(warning_date())
        self._table = VersionedTable(
            spark, path, f"seq bigint, {WARNING_HISTORY.schema}", day
        )

    def exists(self) -> bool:
        return self._table.exists()

    def last_id(self) -> int:
        """Return the highest ID ever stored, or 0. Reads only the manifest."""
        return self._table.manifest().notes.get("last_id", 0)

    def take_over(self, history: DataFrame) -> None:
        """Bootstrap the table from an existing history, keeping its IDs. Later calls are no-ops."""
        if self._table.manifest().notes.get("taken_over"):
            return
        if self.exists():
            raise ValueError("this history has rows of its own, whose ids could clash")
        self._write(_with_null_seq(history), None, (), taken_over=True)

    def append(
        self, df: DataFrame, batch_id: str, max_rows: int, above: int = 0
    ) -> None:
        """Append at most ``max_rows`` rows, skipping a replay of the last committed batch.

        New IDs increase with ``seq`` and are greater than both ``above`` and all previous IDs.
        """
        if self._table.manifest().notes.get("last_delivery") == batch_id:
            return
        order_cols = ["seq", "window_start", "segment_id"]
        above = max(self.last_id(), above)
        with_ids = with_increasing_ids(df, order_cols, "warning_id", above, max_rows)
        self._write(with_ids, batch_id, (), last_delivery=batch_id)

    def update_to(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which is read twice and should be materialized.

        Only date partitions that changed or span multiple batch directories are rewritten.
        """
        existing = self._table.read()
        changed_digests = self._digests(existing) ^ self._digests(
            df.select(*existing.columns)
        )
        dir_counts = Counter(map(period_of, self._table.manifest().folders))
        days = {day for day, *_ in changed_digests} | {
            day for day in dir_counts if dir_counts[day] > 1
        }
        if days:
            self._write(df.where(self._table.period.isin(*days)), None, days)

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read all rows, or only those appended by the given batch."""
        df = (
            self._table.read()
            if batch_id is None
            else self._table.read_delivery(batch_id)
        )
        return df.select("*", warning_date())

    def between(self, after: datetime, until: datetime) -> DataFrame:
        """Read rows with ``after < warning_time <= until``, pruning other date partitions."""
        first_day, last_day = (
            int(bound.timestamp() * 1000 // DAY_MS) for bound in (after, until)
        )
        in_range = (col("warning_time") > after) & (col("warning_time") <= until)
        return (
            self._table.read(range(first_day, last_day + 1))
            .where(in_range)
            .select("*", warning_date())
        )

    def list_of(self, segment_id: int) -> DataFrame:
        """Return a segment's rows, numbered oldest first. Parquet statistics skip most data."""
        return _with_list_position(
            self._table.read().where(col("segment_id") == segment_id).drop("seq")
        )

    def _write(
        self, df: DataFrame, batch_id: str | None, days: Collection[int], **metadata
    ) -> None:
        def build_metadata(written_df: DataFrame) -> dict:
            return metadata | {"last_id": max(self.last_id(), last_id(written_df))}

        self._table.replace(df, batch_id, days, _SEGMENT_SORT_COLUMNS, build_metadata)

    def _digests(self, df: DataFrame) -> set[tuple]:
        """Return a (day, row count, checksum) tuple for each date partition."""
        # Serialize to JSON first: the hash skips nulls, so it cannot tell which column was null.
        checksum = bit_xor(xxhash64(to_json(struct(*df.columns)), "warning_time"))
        return set(df.groupBy(self._table.period).agg(count("*"), checksum).collect())


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read the history, including ``seq``, from a ``HistoryTable`` or a plain Parquet table."""
    table = HistoryTable(spark, path)
    if table.exists():
        return table.read().drop("warning_date")
    return _with_null_seq(WARNING_HISTORY.read(spark, path))


@dataclass(frozen=True)
class BucketedHistoryTable:
    """A copy of the history, hash-bucketed by segment and sorted by segment within each bucket.

    A lookup reads one bucket and uses Parquet statistics to skip the other segments in it.
    """

    spark: SparkSession
    path: str

    def rebuild(self, history: DataFrame, num_buckets: int = 16) -> None:
        """Rewrite the table, encoding the bucket count in the partition column name for lookups."""
        partition_col = f"bucket_of_{num_buckets}"
        df = history.withColumn(
            partition_col, _segment_bucket(col("segment_id"), num_buckets)
        )
        write_table(
            _range_partition_and_sort(df, partition_col), self.path, partition_col
        )

    def rows_of(self, segment_id: int) -> DataFrame:
        target_id = lit(segment_id).cast("long")
        df = self.spark.read.schema(WARNING_HISTORY.schema).parquet(self.path)
        # An empty history has no buckets.
        if match := re.fullmatch(r"bucket_of_(\d+)", df.columns[-1]):
            partition_col = match[0]
            num_buckets = int(match[1])
            df = df.where(
                col(partition_col) == _segment_bucket(target_id, num_buckets)
            ).drop(partition_col)
        return df.where(col("segment_id") == target_id)

    def list_of(self, segment_id: int) -> DataFrame:
        """Return a segment's rows, numbered oldest first in ``list_position``."""
        return _with_list_position(self.rows_of(segment_id))


@dataclass(frozen=True)
class JdbcHistoryTable:
    """A copy of the history in an existing table of a JDBC database.

    Its columns are a 64-bit ``id``, ``segment_id``, ``grade``, ``avg_speed``, ``total_vehicles``,
    ``window_start``, ``window_end``, ``level`` and ``warning_time``. ``options``, including
    credentials, are passed to Spark's JDBC source.
    """

    url: str
    table: str = "warnings"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    _NAMES = (("warning_id", "id"), ("warning_level", "level"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the database table and conform it to the history schema."""
        jdbc_df = spark.read.load(format="jdbc", **self._connection())
        renamed = jdbc_df.withColumnsRenamed(
            {db_name: name for name, db_name in self._NAMES}
        )
        return WARNING_HISTORY.conform(renamed)

    def last_id(self, spark: SparkSession) -> int:
        """Return the highest ID, pushing the aggregation down to the database."""
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        columns = spark.read.load(format="jdbc", **self._connection()).columns
        id_col = dialect.quoteIdentifier(
            next(name for name in columns if name.lower() == "id")
        )
        query_options = {
            "dbtable": f"(SELECT MAX({id_col}) AS highest FROM {self.table}) ids"
        }
        return int(
            spark.read.load(
                format="jdbc", **self._connection() | query_options
            ).first()[0]
            or 0
        )

    def copy(self, df: DataFrame) -> None:
        """Idempotently insert the history rows that are missing from the database.

        If an ID already belongs to another warning, raise ``ValueError`` rather than skip the row.
        """
        min_id, max_id = df.agg(F.min("warning_id"), F.max("warning_id")).first()
        if min_id is None:
            return
        existing = self.read(df.sparkSession).where(
            col("warning_id").between(min_id, max_id)
        )
        natural_key = struct("segment_id", "window_start")
        existing_keys = existing.select("warning_id", natural_key.alias("theirs"))
        joined = df.join(existing_keys, "warning_id", "left")
        if not joined.where(col("theirs") != natural_key).isEmpty():
            raise ValueError(
                f"another writer of {self.table} took ids from {min_id} to {max_id}"
            )
        missing = WARNING_HISTORY.conform(joined.where(isnull("theirs")))
        renamed = missing.withColumnsRenamed(dict(self._NAMES))
        renamed.write.save(format="jdbc", mode="append", **self._connection())

    def _connection(self) -> dict[str, str]:
        return {"url": self.url, "dbtable": self.table, **self.options}


def last_id(history: DataFrame) -> int:
    """Return the highest warning ID, floored at 0 so that new IDs are unused and positive."""
    return max(history.agg(F.max("warning_id")).first()[0] or 0, 0)


def _with_null_seq(history: DataFrame) -> DataFrame:
    return WARNING_HISTORY.conform(history).select(
        lit(None).cast("long").alias("seq"), "*"
    )


def _with_list_position(df: DataFrame) -> DataFrame:
    return with_row_numbers(df, ["warning_time", "warning_id"], "list_position")


def _segment_bucket(segment_id: Column, num_buckets: int) -> Column:
    return pmod(F.hash(segment_id), lit(num_buckets))


def _range_partition_and_sort(df: DataFrame, partition_col: str) -> DataFrame:
    """Range-partition and sort to limit files per folder and evenly split hot dates or segments."""
    order_cols = [partition_col, *_SEGMENT_SORT_COLUMNS]
    return df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
