"""Global running aggregates and row numbers without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from tailback.scaling.lineage import materialize

# The 64-bit sort key is split into three radix digits, so no group exceeds 2**22 rows.
_DIGIT_BITS = (20, 22, 22)
# monotonically_increasing_id stores the row index within a partition in this many low bits.
ROW_BITS = 33


def with_preceding_max(
    df: DataFrame, order_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum ``value_col`` over all rows with a lower ``order_col``, which must be unique.

    Rows whose sort keys share their leading bits form one window partition. The maximum over
    earlier partitions is computed recursively from one aggregated row per partition.
    """
    return _with_preceding_max(df, order_col, value_col, output_col, _DIGIT_BITS)


def _with_preceding_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    output_col: str,
    digit_bits: tuple[int, ...],
) -> DataFrame:
    preceding = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    if len(digit_bits) == 1:
        return df.withColumn(output_col, F.max(value_col).over(preceding))
    group_col = f"group_{len(digit_bits)}"
    # A non-nullable join key needs no null filter, so both uses of the group maxima share one scan.
    grouped = df.withColumn(
        group_col, shiftright(coalesce(order_col, lit(0)), digit_bits[0])
    )
    group_max = grouped.groupBy(group_col).agg(F.max(value_col).alias(value_col))
    prefix_max = _with_preceding_max(
        group_max, group_col, value_col, output_col, digit_bits[1:]
    ).select(group_col, output_col)
    local_max = grouped.withColumn(
        "within", F.max(value_col).over(preceding.partitionBy(group_col))
    )
    combined = local_max.join(prefix_max, group_col).withColumn(
        output_col, greatest("within", output_col)
    )
    return combined.drop(group_col, "within")


def with_row_numbers(
    df: DataFrame, order_cols: list[str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers by sorting range partitions and adding their offsets."""
    sorted_df = _range_partition_and_sort(df, order_cols)
    indexed = materialize(
        sorted_df.withColumns(
            {"range": spark_partition_id(), output_col: row_index_in_partition()}
        )
    )
    preceding = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offset = coalesce(F.sum("count").over(preceding), lit(0)).alias("offset")
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    offsets = broadcast(indexed.groupBy("range").count().select("range", offset))
    row_number = col("offset") + col(output_col) + 1
    return indexed.join(offsets, "range").select(
        *df.columns, row_number.alias(output_col)
    )


def with_increasing_ids(
    df: DataFrame, order_cols: list[str], output_col: str, above: int, most_rows: int
) -> DataFrame:
    """Assign unique IDs that increase in sort order, with gaps, to at most ``most_rows`` rows.

    Each range partition reserves ``most_rows`` IDs, so no task needs another's row count. The IDs
    depend on the partitioning, so write the result once and read it back for further use.
    """
    first_id = spark_partition_id().cast("long") * most_rows + above + 1
    return _range_partition_and_sort(df, order_cols).withColumn(
        output_col, first_id + row_index_in_partition()
    )


def row_index_in_partition() -> Column:
    """Return a row's 0-based index within its partition, always below ``2**ROW_BITS``."""
    return monotonically_increasing_id().bitwiseAND(2**ROW_BITS - 1)


def _range_partition_and_sort(df: DataFrame, order_cols: list[str]) -> DataFrame:
    return df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
