"""Tests that exact arithmetic matches Python's Decimal and Fraction."""

import math
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tailback.functions.exact import Ratio, exact_sum, to_micros

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
measures = st.floats(-1e12, 1e12, exclude_min=True, exclude_max=True)
seventh_decimals = st.integers(-(10**10), 10**10).map(lambda n: n / 10**7)


@few_examples
@given(st.lists(measures | seventh_decimals, min_size=50, max_size=200))
@example([0.0000005, -0.0000005, 19.9999995, 0.1 + 0.2, 999_999_999_999.9999, -0.0])
def test_micros_match_decimal_rounding_and_sum_exactly(spark, values):
    expected = [
        int(Decimal(repr(value)).scaleb(6).quantize(1, ROUND_HALF_UP))
        for value in values
    ]
    df = spark.createDataFrame(pa.table({"x": values})).select(
        to_micros(col("x")).alias("x")
    )
    assert [row.x for row in df.collect()] == expected
    assert df.agg(exact_sum(col("x"))).first()[0] == sum(expected)


@few_examples
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**12), 10**12),
            st.sampled_from([1, 3, 200, 1000, 36 * 10**8]),
        ),
        min_size=50,
        max_size=200,
    )
)
@example([(2675, 1000), (-125, 1000), (7, 10), (1005 * 10**15 - 1, 10**18), (29, 100)])
def test_ratio_comparison_and_rounding_match_fractions(spark, pairs):
    df = spark.createDataFrame(pa.table(list(zip(*pairs)), names=["top", "bottom"]))
    ratio = Ratio.of(col("top"), col("bottom"))
    threshold = Fraction(7, 10)
    expected = [
        (
            math.floor(value * 100 + Fraction(1, 2)) / 100,
            value < threshold,
            value > threshold,
        )
        for value in (Fraction(*pair) for pair in pairs)
    ]
    assert df.select(ratio.rounded(), ratio < 0.7, ratio > 0.7).collect() == expected
