"""Congestion rules. All comparisons are strict and use exact, unrounded values."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tailback.config import IntersectionThresholds, SegmentThresholds
from tailback.functions.exact import MICROS_PER_UNIT, Ratio

# Congestion levels for segment windows, and the fixed text of intersection warnings.
NORMAL = "normal"
RISKY = "risky"
SEVERE = "severe"
INTERSECTION_WARNING_TEXT = "拥堵预警"

# Flow is in vehicles per hour, and each reading represents one second of traffic.
SECONDS_PER_HOUR = 3600


def mean_speed(prefix: str = "") -> Ratio:
    """Compute a window's mean speed from ``speed_sum``, which is in millionths."""
    return Ratio.of(
        col(f"{prefix}speed_sum"), col(f"{prefix}readings") * MICROS_PER_UNIT
    )


def total_vehicles(prefix: str = "") -> Ratio:
    """Compute a window's vehicle count from ``flow_sum``, which is in millionths."""
    return Ratio.of(col(f"{prefix}flow_sum"), SECONDS_PER_HOUR * MICROS_PER_UNIT)


@dataclass(frozen=True, eq=False)
class Measures:
    """Window metrics used by the segment rules. ``previous_speed`` may be null."""

    speed: Ratio
    vehicles: Ratio
    previous_speed: Ratio

    @classmethod
    def of_window(cls, prefix: str = "") -> "Measures":
        """Build the metrics from ``segment_windows`` columns, each prefixed with ``prefix``."""
        return cls(
            mean_speed(prefix), total_vehicles(prefix), mean_speed(f"{prefix}prev_")
        )

    def scaled(self, speed_factor: Ratio | int, vehicle_factor: Ratio) -> "Measures":
        """Rescale the metrics so the same thresholds apply to other roads or window lengths."""
        return Measures(
            self.speed * speed_factor,
            self.vehicles * vehicle_factor,
            self.previous_speed * speed_factor,
        )


class Signs(NamedTuple):
    """Boolean flags comparing a window with each threshold. These are the rules' only inputs."""

    is_busy: Column
    is_heavy: Column
    is_crawling: Column
    is_slow: Column
    has_slowed_down: Column

    @classmethod
    def of(cls, measures: Measures, thresholds: SegmentThresholds) -> "Signs":
        speed = measures.speed
        previous_speed = measures.previous_speed
        return cls(
            is_busy=measures.vehicles > thresholds.min_vehicles,
            is_heavy=measures.vehicles > thresholds.heavy_vehicles,
            is_crawling=speed < thresholds.severe_speed,
            is_slow=speed < thresholds.slow_speed,
            has_slowed_down=(speed < previous_speed * thresholds.drop_ratio)
            & (previous_speed > thresholds.drop_from_speed)
            & (speed > thresholds.drop_to_speed),
        )

    def level(self) -> Column:
        """Return the congestion level: ``severe``, ``risky`` or ``normal``."""
        levels = [when(condition, level) for _, level, condition in self._rules()]
        return coalesce(when(self.is_busy, coalesce(*levels)), lit(NORMAL))

    def rule_name(self) -> Column:
        """Return the name of the rule that sets the level, or null for a normal window."""
        names = [when(condition, name) for name, _, condition in self._rules()]
        return when(self.is_busy, coalesce(*names))

    def _rules(self) -> list[tuple[str, str, Column]]:
        """Return the (name, level, condition) of each rule for a busy road, in priority order."""
        return [
            ("low_speed", SEVERE, self.is_crawling),
            ("high_volume", SEVERE, self.is_slow & self.is_heavy),
            ("slow", RISKY, self.is_slow),
            ("speed_drop", RISKY, self.has_slowed_down),
        ]


def segment_level(measures: Measures, thresholds: SegmentThresholds) -> Column:
    return Signs.of(measures, thresholds).level()


def intersection_is_congested(thresholds: IntersectionThresholds) -> Column:
    """Return whether an intersection window has both a high vehicle count and a low mean speed."""
    return (col("vehicle_count") > thresholds.min_vehicles) & (
        mean_speed() < thresholds.slow_speed
    )


def is_warning_level(level_col: str = "level") -> Column:
    """Return whether the level is exactly ``severe`` or ``risky``."""
    return col(level_col).isin(SEVERE, RISKY)


def level_counts(level_col: str = "level") -> list[Column]:
    """Return ``severe`` and ``risky`` aggregates that count the rows with exactly that level."""
    return [count_if(col(level_col) == level).alias(level) for level in (SEVERE, RISKY)]
