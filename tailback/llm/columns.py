"""Column expressions shared by several operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    log2,
    replace,
    sequence,
    size,
    split,
    try_element_at,
    when,
    xxhash64,
)

ROW_KEY_TYPE = "struct<id: long, content: long>"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def words_of(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Literal replacement is faster than a regex."""
    for whitespace in "\t\n\v\f\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def characters_of(text: Column) -> Column:
    return array_remove(split(text, ""), "")


def row_key() -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated."""
    return F.struct("doc_id", xxhash64("text")).cast(ROW_KEY_TYPE)


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case."""
    excluded = {name.lower() for name in names}
    escaped = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped]


def row_as_struct(df: DataFrame, output_cols: Iterable[str] = ()) -> Column:
    """Pack the input into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*columns_except(df, output_cols)).alias("row")


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct into columns without downstream filters recomputing it."""
    return inline(array(struct))


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""

    def step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(
            try_element_at(sorted_array, candidate) < value, candidate
        ).otherwise(count)

    top_bit = log2(size(sorted_array) + 0.5).cast("int")
    return aggregate(sequence(greatest(top_bit, lit(0)), lit(0)), lit(0), step)
