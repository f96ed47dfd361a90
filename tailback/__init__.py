"""Road congestion warnings and traffic analytics on Apache Spark."""

from tailback.config import (
    IntersectionThresholds,
    SegmentThresholds,
    Settings,
    Windowing,
)
from tailback.session import build_session

__all__ = [
    "IntersectionThresholds",
    "SegmentThresholds",
    "Settings",
    "Windowing",
    "build_session",
]
