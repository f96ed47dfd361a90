"""Exact fixed-point arithmetic on measurements with six decimal places.

Floating-point sums depend on the order of their terms, so a window right at a threshold could be
classified differently between runs. Measurements are therefore summed as integer millionths, and
means are kept as fractions until they are compared or displayed.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, rint, shiftright, when

MICROS_PER_UNIT = 1_000_000
INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_LOW_BITS = 30


def to_micros(value: Column) -> Column:
    """Convert a double (magnitude < 1e12) to integer millionths, rounding half away from zero."""
    scaled = value * float(MICROS_PER_UNIT)
    nearest = rint(scaled)
    # The decimal cast is several times slower, so use it only for near-ties and very large values.
    use_fast_path = (F.abs(scaled) < 1e15) & (F.abs(scaled - nearest) < 0.25)
    scaled_decimal = value.cast("decimal(18,6)") * MICROS_PER_UNIT
    return when(use_fast_path, nearest.cast("long")).otherwise(
        scaled_decimal.cast("long")
    )


def exact_sum(micros: Column) -> Column:
    """Sum ``to_micros`` values into an exact decimal, for up to eight billion rows per group.

    Summing the high and low bits as separate longs is over three times as fast as summing decimals.
    """
    high_sum = F.sum(shiftright(micros, _LOW_BITS))
    low_sum = F.sum(micros.bitwiseAND(2**_LOW_BITS - 1))
    return high_sum.cast(INTEGER_DECIMAL_TYPE) * 2**_LOW_BITS + low_sum


@dataclass(frozen=True, eq=False)
class Ratio:
    """An exact fraction of two integer-valued columns. The denominator must be positive."""

    numerator: Column
    denominator: Column

    @classmethod
    def of(cls, numerator: Column | int, denominator: Column | int = 1) -> "Ratio":
        return cls(
            lit(numerator).cast(INTEGER_DECIMAL_TYPE),
            lit(denominator).cast(INTEGER_DECIMAL_TYPE),
        )

    def __mul__(self, other: "Ratio | float") -> "Ratio":
        other_num, other_den = _as_integer_ratio(other)
        return Ratio(
            _multiply(self.numerator, other_num), _multiply(self.denominator, other_den)
        )

    def __lt__(self, other: "Ratio | float") -> Column:
        other_num, other_den = _as_integer_ratio(other)
        return _multiply(self.numerator, other_den) < _multiply(
            self.denominator, other_num
        )

    def __gt__(self, other: "Ratio | float") -> Column:
        other_num, other_den = _as_integer_ratio(other)
        return _multiply(self.numerator, other_den) > _multiply(
            self.denominator, other_num
        )

    def unrounded(self) -> Column:
        """Return the value as a double."""
        return self.numerator.cast("double") / self.denominator.cast("double")

    def rounded(self) -> Column:
        """Return the value as a double rounded to two decimals, ties toward positive infinity."""
        # Find the two adjacent hundredths in floating point, then pick one by exact comparison.
        lower = floor(self.unrounded() * 100)
        midpoint = Ratio.of(lower.cast(INTEGER_DECIMAL_TYPE) * 2 + 1, 200)
        return (lower.cast("double") + (~(self < midpoint)).cast("int")) / 100


def _as_integer_ratio(value: Ratio | float) -> tuple[Column, Column] | tuple[int, int]:
    """Return the numerator and denominator. Floats use their decimal form, so 0.7 is 7/10."""
    fraction = value if isinstance(value, Ratio) else Fraction(str(value))
    return fraction.numerator, fraction.denominator


def _multiply(value: Column, factor: Column | int) -> Column:
    """Multiply by ``factor``, skipping a literal 1, which Spark won't optimize out for decimals."""
    return value if isinstance(factor, int) and factor == 1 else value * factor
