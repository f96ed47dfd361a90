"""Congestion thresholds and window settings, with their defaults."""

from dataclasses import dataclass


@dataclass(frozen=True)
class SegmentThresholds:
    """Thresholds for the segment rules. Speeds are in km/h, volumes in vehicles per window."""

    min_vehicles: float = 5
    heavy_vehicles: float = 10
    severe_speed: float = 20
    slow_speed: float = 30
    # A sudden slowdown requires a previous speed above drop_from_speed and a current speed above
    # drop_to_speed but below drop_ratio times the previous speed.
    drop_ratio: float = 0.7
    drop_from_speed: float = 30
    drop_to_speed: float = 20


@dataclass(frozen=True)
class IntersectionThresholds:
    """Thresholds for the intersection rule, in km/h and vehicles per window."""

    min_vehicles: float = 10
    slow_speed: float = 20


@dataclass(frozen=True)
class Windowing:
    """Settings for epoch-aligned tumbling event-time windows.

    In streaming jobs, a window stays open for ``delay_ms`` after its end. A window is compared with
    the previous one only if the gap between them is at most ``max_gap_ms``. If
    ``wall_clock_expiry_ms`` is set, a streaming job also evicts a window's speed from state that
    long after closing the window, in processing time. This only matters when the stream stalls.
    """

    length_ms: int = 10_000
    delay_ms: int = 5_000
    max_gap_ms: int = 10_000
    wall_clock_expiry_ms: int | None = None

    def __post_init__(self) -> None:
        if self.length_ms <= 0 or self.delay_ms < 0 or self.max_gap_ms < 0:
            raise ValueError(
                f"length must be positive, delay and gap not negative: {self}"
            )

    @property
    def reach_ms(self) -> int:
        """The maximum lookback from a window's start to the start of its previous window."""
        return self.length_ms * (1 + self.max_gap_ms // self.length_ms)


@dataclass(frozen=True)
class Settings:
    """All configurable settings for the warning jobs."""

    segment: SegmentThresholds = SegmentThresholds()
    intersection: IntersectionThresholds = IntersectionThresholds()
    window: Windowing = Windowing()


DEFAULT_SETTINGS = Settings()
