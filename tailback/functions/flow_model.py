"""The linear speed-density model (Greenshields, 1935) and the standard road grades.

Speed decreases linearly from the free-flow speed ``v_free`` on an empty road to zero at the
jam density ``k_jam``. Flow is speed times density.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when

from tailback.functions.exact import Ratio


class RoadGrade(NamedTuple):
    name: str
    road_class: str
    v_free: int


# The known road grades with their default free-flow speeds (km/h), and the default jam density
# (vehicles per km per lane).
EXPRESSWAY = RoadGrade("gradeOne", "expressway", 80)
ARTERIAL = RoadGrade("gradeTwo", "arterial", 60)
SECONDARY = RoadGrade("gradeThree", "secondary", 40)
ROAD_GRADES = (EXPRESSWAY, ARTERIAL, SECONDARY)
DEFAULT_K_JAM = 150


def road_class(grade_col: Column) -> Column:
    return coalesce(
        *(when(grade_col == grade.name, grade.road_class) for grade in ROAD_GRADES)
    )


def default_v_free(grade_col: Column) -> Column:
    return coalesce(
        *(when(grade_col == grade.name, grade.v_free) for grade in ROAD_GRADES)
    )


def speed(k: Column, v_free: Column, k_jam: Column) -> Column:
    """Return the speed at density ``k``, clamped to zero above the jam density."""
    return greatest(v_free * (1 - k / k_jam), lit(0.0))


def exact_speed(k: Ratio, v_free: Column, k_jam: Column) -> Ratio:
    """Return the exact speed for ``k <= k_jam``. ``v_free`` and ``k_jam`` must be integers."""
    scaled_k_jam = k.denominator * k_jam
    return Ratio((scaled_k_jam - k.numerator) * v_free, scaled_k_jam)


def capacity(v_free: Column, k_jam: Column) -> Column:
    """Return the maximum flow, reached at half the jam density."""
    return v_free.cast("double") * k_jam / 4
