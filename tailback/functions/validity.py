"""Validation predicates for readings.

*Valid* values are those the warning jobs can process, including detector fault codes.
*Plausible* values also exclude the fault codes, for statistics that describe real traffic.
Every check is a simple range filter, so it is pushed down to the Parquet scan and rejects null
and NaN.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, when

TIME_LIMIT_MS = 10**13
MEASURE_LIMIT = 1e12

# Detectors report a fault as a negative number or as one of these codes.
SPEED_FAULT_CODE = 255
DENSITY_FAULT_CODE = 999
COUNT_FAULT_CODE = 2_147_483_647


def is_valid_time(col_name: str = "event_ms") -> Column:
    return _is_in_range(col_name, TIME_LIMIT_MS)


def is_valid_measure(col_name: str) -> Column:
    return (col(col_name) > -MEASURE_LIMIT) & (col(col_name) < MEASURE_LIMIT)


def valid_segment_reading(prefix: str = "") -> Column:
    """Check whether a segment reading is valid. Use ``prefix`` for fields inside a struct."""
    has_required_fields = isnotnull(f"{prefix}segment_id") & isnotnull(f"{prefix}grade")
    valid_flow, valid_speed, valid_density = (
        is_valid_measure(prefix + name) for name in ("q", "v", "k")
    )
    return (
        has_required_fields
        & is_valid_time(f"{prefix}event_ms")
        & valid_flow
        & valid_speed
        & valid_density
    )


def valid_intersection_reading(prefix: str = "") -> Column:
    """Check whether an intersection reading is valid. Use ``prefix`` for fields inside a struct."""
    has_required_fields = isnotnull(f"{prefix}intersection_id") & isnotnull(
        f"{prefix}vehicle_count"
    )
    return (
        has_required_fields
        & is_valid_time(f"{prefix}event_ms")
        & is_valid_measure(f"{prefix}avg_speed")
    )


def is_plausible_speed() -> Column:
    return _is_in_range("v", SPEED_FAULT_CODE)


def is_plausible_density() -> Column:
    return _is_in_range("k", DENSITY_FAULT_CODE)


def is_plausible_count() -> Column:
    return _is_in_range("vehicle_count", COUNT_FAULT_CODE)


def has_plausible_measures() -> Column:
    """Check whether a segment reading's flow, speed and density are all free of fault codes."""
    return (
        _is_in_range("q", MEASURE_LIMIT) & is_plausible_speed() & is_plausible_density()
    )


def is_valid_density_sample() -> Column:
    return col("segment_id").isNotNull() & is_valid_time() & is_plausible_density()


def positive_or_null(col_name: str) -> Column:
    """Return the column's value if it is positive, otherwise null."""
    return when(col(col_name) > 0, col(col_name))


def _is_in_range(col_name: str, upper_bound: float) -> Column:
    return (col(col_name) >= 0) & (col(col_name) < upper_bound)
